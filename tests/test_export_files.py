"""Export folders built here: empty, damaged, newest-N, repeats and the commit log.

File contents are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cartlens.operators import report
from cartlens.plans.exports import report_from_files
from cartlens.schemas import BINARY_FILE
from cartlens.sources import exports as ex

HEADER = "window_start,user_id,user_session,cart_count,view_count,total_cart_value,propensity_score,processed_at"
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def line(i: int, value: str = "600.00", score: int = 80, user: str | None = None) -> str:
    uid = user if user is not None else f"u{i}"
    return f"2024-03-01T10:00:00.000Z,{uid},s{i},2,5,{value},{score},2024-03-01T10:{i % 60:02d}:00.000Z"


def files_df(spark, files):
    rows = [
        (path, T0 + dt.timedelta(seconds=k), len(body), body)
        for k, (path, body) in enumerate((p, b.encode() if isinstance(b, str) else b) for p, b in files)
    ]
    return spark.createDataFrame(rows, BINARY_FILE)


def test_empty_folder_gives_empty_rows_and_a_zero_report(spark):
    files = spark.createDataFrame([], BINARY_FILE)
    assert ex.scan_latest_exports(files).count() == 0
    row = report_from_files(files).collect()[0]
    assert (row.abandonment_count, row.revenue_at_risk, row.whale_count, row.file_count) == (0, 0.0, 0, 0)
    assert row.latency_seconds is None
    assert report.cart_value_histogram(ex.scan_exports(files)).count() == 0
    assert [r.n for r in report.segment_counts(ex.scan_exports(files)).collect()] == [0, 0, 0]


def test_damaged_files_keep_only_good_lines(spark):
    files = files_df(
        spark,
        [
            ("/x/zero.csv", ""),
            ("/x/header.csv", HEADER + "\n"),
            ("/x/good.csv", "\n".join([HEADER, line(1), line(2), ""])),
            ("/x/cut.csv", "\n".join([HEADER, line(3), line(4)[:30]])),
            ("/x/semi.csv", "\n".join([HEADER.replace(",", ";"), line(5).replace(",", ";")])),
            ("/x/junk.csv", b"\xa3\x1d\xe8O\xb1j" + ("\n".join([HEADER, line(6)])).encode()),
            ("/x/quoted.csv", "\n".join([HEADER, line(7, user='""'), line(8, value="")])),
            ("/x/bad_fields.csv", "\n".join([HEADER, line(9, value="abc"), line(10).replace(",2,5,", ",2.5,5,"),
                                            "2024-02-30T10:00:00.000Z,u,s,1,1,1.0,40,2024-03-01T10:00:00.000Z",
                                            line(11) + ",extra"])),
            ("/x/notes.txt", "\n".join([HEADER, line(12)])),
        ],
    )
    rows = {(r.path.split("/")[-1], r.user_id, r.total_cart_value) for r in ex.scan_exports(files).collect()}
    assert rows == {
        ("good.csv", "u1", 600.0),
        ("good.csv", "u2", 600.0),
        ("cut.csv", "u3", 600.0),
        ("junk.csv", "u6", 600.0),
        ("quoted.csv", "", 600.0),
        ("quoted.csv", "u8", None),
    }
    counts = {r.path.split("/")[-1]: r.good_lines for r in ex.orphan_export_files(
        files, spark.createDataFrame([], "path string")).collect()}
    assert counts["good.csv"] == 2 and counts["zero.csv"] == 0 and counts["semi.csv"] == 0
    assert counts["notes.txt"] == 0


def test_newest_100_of_105_files(spark):
    files = files_df(spark, [(f"/x/f{i:03d}.csv", "\n".join([HEADER, line(i)])) for i in range(105)])
    rows = ex.scan_latest_exports(files).collect()
    assert len(rows) == 100
    assert {r.user_id for r in rows} == {f"u{i}" for i in range(5, 105)}
    listing = ex.with_file_count(ex.list_exports(files)).collect()
    assert {r.file_count for r in listing} == {105}
    ranks = ex.latest_exports(files).orderBy("rank").collect()
    assert ranks[0].path == "/x/f104.csv" and ranks[-1].rank == 100


def test_header_only_newest_files_keep_their_slots(spark):
    bodies = [(f"/x/f{i:03d}.csv", "\n".join([HEADER, line(i)])) for i in range(102)]
    bodies += [(f"/x/f{i:03d}.csv", HEADER + "\n") for i in range(102, 105)]
    assert ex.scan_latest_exports(files_df(spark, bodies)).count() == 97


def test_equal_times_rank_by_path(spark):
    rows = [(f"/x/{name}.csv", T0, 1, b"h") for name in ("b", "a", "c")]
    files = spark.createDataFrame(rows, BINARY_FILE)
    ranked = [r.path for r in ex.latest_exports(files, 2).orderBy("rank").collect()]
    assert ranked == ["/x/a.csv", "/x/b.csv"]


def test_repeated_rows_and_the_commit_log(spark):
    same = "\n".join([HEADER, line(1)])
    files = files_df(spark, [("/x/a.csv", same), ("/x/b.csv", same), ("/x/orphan.csv", same)])
    assert ex.scan_exports(files).count() == 3
    manifest = spark.createDataFrame([("/x/a.csv",), ("/x/b.csv",), ("/x/missing.csv",)], "path string")
    committed = ex.committed_exports(files, manifest).collect()
    assert sorted(r.path for r in committed) == ["/x/a.csv", "/x/b.csv"]
    orphans = ex.orphan_export_files(files, manifest).collect()
    assert [(r.path, r.good_lines) for r in orphans] == [("/x/orphan.csv", 1)]


def test_histogram_edges_and_single_value(spark):
    rows = [(f"/x/f{i}.csv", "\n".join([HEADER, line(i, value=v)])) for i, v in enumerate(["0", "50", "100", "100"])]
    hist = {r.bin: (r.bin_lo, r.bin_hi, r.n) for r in
            report.cart_value_histogram(ex.scan_exports(files_df(spark, rows))).collect()}
    assert hist == {1: (0.0, 2.0, 1), 26: (50.0, 52.0, 1), 50: (98.0, 100.0, 2)}
    one = [("/x/one.csv", "\n".join([HEADER, line(1, value="7.5"), line(2, value="7.5")]))]
    single = report.cart_value_histogram(ex.scan_exports(files_df(spark, one))).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.n) for r in single] == [(1, 7.5, 7.5, 2)]


def test_segments_whales_and_freshness(spark):
    scores = [0, 1, 50, 51, 75, 76, 100, 101]
    rows = [(f"/x/f{i}.csv", "\n".join([HEADER, line(i, score=s)])) for i, s in enumerate(scores)]
    scanned = ex.scan_exports(files_df(spark, rows))
    labels = {r.propensity_score: r.segment for r in report.with_segment(scanned).collect()}
    assert labels == {0: None, 1: "cold", 50: "cold", 51: "warm", 75: "warm", 76: "hot", 100: "hot", 101: None}
    seg = {r.segment: r.n for r in report.segment_counts(scanned).collect()}
    assert seg == {"cold": 2, "warm": 2, "hot": 2}
    whales = report.whale_summary(scanned).collect()[0]
    assert whales.whale_count == 4
    hot = report.recoverable_revenue(scanned).collect()[0][0]
    assert hot == 1200.0
    now = dt.datetime(2024, 3, 1, 10, 0, 30, tzinfo=dt.timezone.utc)
    assert report.output_freshness(scanned, now).collect()[0][0] == 0.0


def test_folder_read_through_binary_file_source(spark):
    folder = tempfile.mkdtemp(prefix="cartlens-exports-", dir="/tmp")
    for i in range(3):
        path = os.path.join(folder, f"part-{i}.csv")
        with open(path, "w") as f:
            f.write("\n".join([HEADER, line(i)]) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    files = ex.read_export_folder(spark, folder)
    assert ex.scan_latest_exports(files, 2).count() == 2
    assert report_from_files(files).collect()[0].file_count == 3


def test_union_and_dashboard_tables(spark):
    a = ex.scan_exports(files_df(spark, [("/x/a.csv", "\n".join([HEADER, line(1)]))]))
    b = ex.scan_exports(files_df(spark, [("/x/b.csv", "\n".join([HEADER, line(1)]))])).drop("processed_at")
    both = ex.union_exports([a, b])
    assert both.count() == 2
    assert both.where("processed_at IS NULL").count() == 1
    tables = report.dashboard_tables(a)
    assert set(tables) >= {"headline", "segment_counts", "rank_whales", "cart_value_histogram"}
    assert tables["headline"].collect()[0].abandonment_count == 1
