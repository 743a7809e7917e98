"""Results do not depend on the session time zone; live figures follow files arriving on disk.

Export files here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartlens.plans import exports, topic
from cartlens.schemas import SCORED
from cartlens.sources import exports as ex
from cartlens.streaming import jobs
from cartlens.streaming import report as live

HEADER = "window_start,user_id,user_session,cart_count,view_count,total_cart_value,propensity_score,processed_at"


def _instants(df):
    cols = [
        F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c)
        for c, t in df.dtypes
    ]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_results_are_the_same_in_any_session_time_zone(spark, sf0001):
    queries = [topic.detect_abandonment, topic.late_event_audit, exports.throughput_by_second,
               exports.abandonment_report, exports.scan_latest_exports]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = [_instants(job(spark, sf0001)) for job in queries]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        elsewhere = [_instants(job(spark, sf0001)) for job in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere


def _write(folder: str, name: str, lines: list[str], stamp: int) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join([HEADER, *lines]) + "\n")
    os.utime(path, (stamp, stamp))


def _line(i: int, value: float, score: int) -> str:
    return f"2024-03-01T10:00:00.000Z,u{i},s{i},2,5,{value},{score},2024-03-01T10:00:{i:02d}.000Z"


def test_live_report_and_totals_follow_arriving_files(spark):
    base = tempfile.mkdtemp(prefix="cartlens-live-", dir="/tmp")
    folder = os.path.join(base, "exports")
    os.makedirs(folder)
    _write(folder, "part-0.csv", [_line(1, 600.0, 80), _line(2, 20.0, 40)], 1_700_000_000)
    _write(folder, "part-1.csv", [_line(3, 700.0, 75)], 1_700_000_010)

    def run_once():
        files = live.stream_export_folder(spark, folder)
        live.start_report_refresh(files, f"{base}/report", available_now=True).awaitTermination()
        manifest = spark.read.format("binaryFile").load(folder).select("path").where(
            ~F.col("path").endswith("part-2.csv")
        )
        files = live.stream_export_folder(spark, folder)
        live.start_live_totals(files, manifest, f"{base}/totals", available_now=True).awaitTermination()
        return (
            live.latest_figures(spark, f"{base}/report").collect()[0],
            live.latest_totals(spark, f"{base}/totals").collect()[0],
        )

    figures, totals = run_once()
    assert (figures.abandonment_count, figures.whale_count, figures.file_count) == (3, 2, 2)
    assert totals.abandonment_count == 3 and totals.revenue_at_risk == 1320.0

    _write(folder, "part-2.csv", [_line(4, 1000.0, 90)], 1_700_000_020)
    figures, totals = run_once()
    batch = exports.report_from_files(ex.read_export_folder(spark, folder)).collect()[0]
    assert figures == batch
    assert figures.abandonment_count == 4 and figures.file_count == 3
    assert totals.abandonment_count == 3, "an uncommitted file never enters the totals"


def test_live_figures_of_an_empty_folder_are_the_empty_report(spark):
    base = tempfile.mkdtemp(prefix="cartlens-empty-", dir="/tmp")
    folder = os.path.join(base, "exports")
    os.makedirs(folder)
    files = live.stream_export_folder(spark, folder)
    live.start_report_refresh(files, f"{base}/report", available_now=True).awaitTermination()
    row = live.latest_figures(spark, f"{base}/report").collect()[0]
    assert (row.abandonment_count, row.revenue_at_risk, row.file_count, row.latency_seconds) == (0, 0.0, 0, None)
    manifest = spark.createDataFrame([], "path string")
    files = live.stream_export_folder(spark, folder)
    live.start_live_totals(files, manifest, f"{base}/totals", available_now=True).awaitTermination()
    totals = live.latest_totals(spark, f"{base}/totals").collect()[0]
    assert (totals.abandonment_count, totals.revenue_at_risk, totals.whale_count) == (0, 0.0, 0)


def _sink_folder(spark, base: str):
    """A folder that the CSV sink writes, and a function that commits one more cart to it."""
    source, folder = f"{base}/scored", f"{base}/exports"

    def commit(i: int, value: float) -> None:
        time = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
        row = (time, f"u{i}", f"s{i}", 2, 5, value, 80, time)
        spark.createDataFrame([row], SCORED).write.mode("append").parquet(source)
        rows = spark.readStream.schema(SCORED).parquet(source)
        jobs.write_csv_stream(rows, folder, f"{base}/sink", available_now=True).awaitTermination()

    return folder, commit


def test_live_totals_follow_the_sink_log_and_the_dashboard_every_file(spark):
    """A file committed after the start counts in the totals, a stray one only in the dashboard."""
    base = tempfile.mkdtemp(prefix="cartlens-sink-", dir="/tmp")
    folder, commit = _sink_folder(spark, base)
    commit(1, 100.0)
    totals = live.start_live_totals(
        live.stream_export_folder(spark, folder, committed=True), None, f"{base}/totals", trigger="0 seconds"
    )
    try:
        totals.processAllAvailable()
        assert live.latest_totals(spark, f"{base}/totals").collect()[0].revenue_at_risk == 100.0
        commit(2, 50.0)
        _write(folder, "part-stray.csv", [_line(3, 7.0, 80)], 1_700_000_000)
        totals.processAllAvailable()
    finally:
        totals.stop()
    assert live.latest_totals(spark, f"{base}/totals").collect()[0].revenue_at_risk == 150.0

    files = live.stream_export_folder(spark, folder)
    live.start_report_refresh(files, f"{base}/report", available_now=True).awaitTermination()
    figures = live.latest_figures(spark, f"{base}/report").collect()[0]
    assert figures.revenue_at_risk == 157.0
    batch = exports.report_from_files(ex.csv_files(ex.read_export_folder(spark, folder))).collect()[0]
    assert figures == batch


def test_live_tables_are_replaced_and_old_versions_deleted(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="cartlens-tables-", dir="/tmp")
    folder = os.path.join(base, "exports")
    os.makedirs(folder)
    for i in range(4):
        _write(folder, f"part-{i}.csv", [_line(i, 600.0 if i == 0 else 10.0, 80)], 1_700_000_000 + i)
    monkeypatch.setattr(live, "KEPT_VERSIONS", 2)
    spec = live.ReportSpec(latest_files=3)
    files = live.stream_export_folder(spark, folder, max_files_per_trigger=1)
    live.start_report_refresh(
        files, f"{base}/tables", tables=live.all_tables, spec=spec, available_now=True
    ).awaitTermination()
    tables = live.latest_tables(spark, f"{base}/tables", tables=live.all_tables, spec=spec)
    assert tables["engagement_points"].count() == 3
    assert tables["rank_whales"].count() == 0, "the only whale's file is no longer among the newest"
    for name in (*tables, "state"):
        kept = [d for d in os.listdir(f"{base}/tables/{name}") if d.startswith("batch_id=")]
        assert sorted(kept) == ["batch_id=2", "batch_id=3"]


def test_archive_adds_each_file_once(spark):
    from cartlens.sources.archive import archive_exports, read_archive

    base = tempfile.mkdtemp(prefix="cartlens-archive-", dir="/tmp")
    folder = os.path.join(base, "exports")
    os.makedirs(folder)
    archive = f"{base}/archive"
    _write(folder, "part-0.csv", [_line(1, 1.0, 80), _line(1, 1.0, 80)], 1_700_000_000)
    _write(folder, "part-1.csv", [], 1_700_000_001)
    for _ in range(2):
        archive_exports(ex.read_export_folder(spark, folder), archive)
        assert read_archive(spark, archive).count() == 2, "repeated rows stay, a repeated run adds none"
    assert len(os.listdir(f"{archive}/rows")) == 1
    _write(folder, "part-2.csv", [_line(2, 5.0, 80)], 1_700_000_002)
    archive_exports(ex.read_export_folder(spark, folder), archive)
    # A run that broke off has rows but no list of files.
    read_archive(spark, archive).write.partitionBy("day").parquet(f"{archive}/rows/run=broken")
    rows = read_archive(spark, archive)
    assert sorted(r.total_cart_value for r in rows.collect()) == [1.0, 1.0, 5.0]
    assert {str(r.day) for r in rows.collect()} == {"2024-03-01"}
