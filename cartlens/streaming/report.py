"""Live dashboard figures as export files arrive.

``start_report_refresh`` recomputes the dashboard's headline row, or all its tables,
every 2 seconds over the files seen so far (the newest 100 of them, like the
dashboard), keeping only that listing and a file count between batches.
``start_live_totals`` keeps complete running totals over every committed file
instead; its only state is one aggregate row in the checkpoint, so totals survive
a restart and never fall.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.config import DEFAULT_REPORT, REPORT_NOW, ReportSpec
from cartlens.operators.report import dashboard_tables, headline_aggregates
from cartlens.schemas import BINARY_FILE
from cartlens.sources import exports as ex

REFRESH_TRIGGER = "2 seconds"

# The running totals over every committed export row.
TOTALS = ("abandonment_count", "revenue_at_risk", "recoverable_revenue", "whale_count", "whale_value")


def stream_export_folder(
    spark: SparkSession,
    folder: str,
    *,
    committed: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New CSV files of the export folder as a stream, oldest modification time first.

    Every file counts, as in the dashboard. With ``committed``, a folder that a Spark
    file sink writes gives only the files in the sink's log, as the log grows.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder if committed else f"{folder.rstrip('/')}/*{ex.CSV_SUFFIX}")


def read_file_bodies(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The chosen files with their bodies, read straight from storage."""
    if not paths:
        return spark.createDataFrame([], BINARY_FILE)
    return spark.read.format("binaryFile").load(paths).select(*BINARY_FILE.fieldNames())


LISTING = "path string, modificationTime timestamp, length bigint"

# Versions of the live tables that stay for readers who are still at an older one.
KEPT_VERSIONS = 10


def headline_table(
    rows: DataFrame, file_count: int, now: _dt.datetime, spec: ReportSpec
) -> dict[str, DataFrame]:
    """The dashboard's headline row alone."""
    from cartlens.plans.exports import headline_with_count

    return {"abandonment_report": headline_with_count(rows, file_count, now=now, spec=spec)}


def all_tables(
    rows: DataFrame, file_count: int, now: _dt.datetime, spec: ReportSpec
) -> dict[str, DataFrame]:
    """The headline row and the tables behind the dashboard's charts."""
    shown = ("segment_counts", "engagement_points", "throughput_by_second", "rank_whales", "cart_value_histogram")
    tables = dashboard_tables(rows, now=now, spec=spec)
    return headline_table(rows, file_count, now, spec) | {name: tables[name] for name in shown}


def start_report_refresh(
    files: DataFrame,
    work_dir: str,
    *,
    tables: Callable[[DataFrame, int, _dt.datetime, ReportSpec], dict[str, DataFrame]] = headline_table,
    read_bodies: Callable[[SparkSession, list[str]], DataFrame] = read_file_bodies,
    now: _dt.datetime | None = REPORT_NOW,
    spec: ReportSpec = DEFAULT_REPORT,
    trigger: str = REFRESH_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Refresh the dashboard's ``tables`` over the files that have arrived so far.

    The state is bounded whatever the folder's size: the listing of the
    newest ``spec.latest_files`` files and the running count of CSV files.
    Each micro-batch merges its new files into that listing (the newest n of
    the old newest n and the new files are the newest n of all), reads the
    bodies of only those files with ``read_bodies``, and writes each table
    to ``work_dir/<name>/batch_id=N``. The state follows in
    ``work_dir/state/batch_id=N`` and makes the version current. A retried batch
    overwrites its own folders, so it counts nothing twice, and a restarted query
    continues from the last batch it finished. Versions that this query wrote are
    deleted once :data:`KEPT_VERSIONS` newer ones stand.

    ``now`` is the time that ages are measured at; None takes the clock at each refresh.
    """
    n = spec.latest_files
    if not n:
        raise ValueError("the live report needs latest_files; start_live_totals covers every file")
    written: list[list[str]] = []

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        listing, count = _previous_listing(spark, work_dir, batch_id)
        arrived = ex.csv_files(batch).select("path", "modificationTime", "length")
        merged = listing.unionByName(arrived)
        order = [F.col("modificationTime").desc(), F.col("path").asc()]
        top = merged.orderBy(*order).limit(n).collect()
        count += arrived.count()
        rows = ex.parse_export_files(read_bodies(spark, [r.path for r in top])).persist()
        clock = now or _dt.datetime.now(_dt.timezone.utc)
        folders = []
        for name, table in tables(rows, count, clock, spec).items():
            folders.append(f"{work_dir}/{name}/batch_id={batch_id}")
            table.write.mode("overwrite").parquet(folders[-1])
        rows.unpersist()
        seen = [(r.path, r.modificationTime, r.length, count) for r in top] or [(None, None, None, count)]
        state = spark.createDataFrame(seen, LISTING + ", file_count bigint")
        folders.append(f"{work_dir}/state/batch_id={batch_id}")
        state.write.mode("overwrite").parquet(folders[-1])
        written.append(folders)
        if len(written) > KEPT_VERSIONS:
            delete_folders(spark, written.pop(0))

    # Bodies are read for the newest files alone, so the stream itself carries none.
    listing = files.select("path", "modificationTime", "length")
    writer = listing.writeStream.foreachBatch(refresh).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger
    )
    return writer.start()


def delete_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that the caller has written itself."""
    context = spark.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def _newest_version(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The highest ``batch_id`` among the rows under ``folder`` (below ``before`` if given)."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if before is not None:
        rows = rows.where(F.col("batch_id") < F.lit(before))
    return rows.agg(F.max("batch_id")).collect()[0][0]


def _previous_listing(spark: SparkSession, work_dir: str, batch_id: int) -> tuple[DataFrame, int]:
    """The newest files and the file count that the last batch before this one left."""
    last = _newest_version(spark, f"{work_dir}/state", before=batch_id)
    if last is None:
        return spark.createDataFrame([], LISTING), 0
    state = spark.read.parquet(f"{work_dir}/state/batch_id={last}")
    count = state.agg(F.max("file_count")).collect()[0][0]
    return state.where(F.col("path").isNotNull()).select("path", "modificationTime", "length"), count


def latest_tables(
    spark: SparkSession,
    work_dir: str,
    *,
    tables: Callable[[DataFrame, int, _dt.datetime, ReportSpec], dict[str, DataFrame]] = headline_table,
    now: _dt.datetime = REPORT_NOW,
    spec: ReportSpec = DEFAULT_REPORT,
) -> dict[str, DataFrame]:
    """The tables of the most recent refresh; before any file arrives, those of an empty folder."""
    none_yet = ex.parse_export_files(spark.createDataFrame([], BINARY_FILE))
    empty = tables(none_yet, 0, now, spec)
    last = _newest_version(spark, f"{work_dir}/state")
    if last is None:
        return empty
    return {name: spark.read.parquet(f"{work_dir}/{name}/batch_id={last}") for name in empty}


def latest_figures(
    spark: SparkSession,
    work_dir: str,
    *,
    now: _dt.datetime = REPORT_NOW,
    spec: ReportSpec = DEFAULT_REPORT,
) -> DataFrame:
    """The headline row of the most recent refresh."""
    return latest_tables(spark, work_dir, now=now, spec=spec)["abandonment_report"]


def summarise_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dashboard table: its number of rows and the value it shows, if any."""
    values = {
        "abandonment_report": "revenue_at_risk",
        "segment_counts": "value",
        "engagement_points": "total_cart_value",
        "rank_whales": "total_cart_value",
    }
    none = F.lit(None).cast("double")
    rows = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            (F.coalesce(F.sum(values[name]), F.lit(0.0)) if name in values else none).alias("value"),
        )
        for name, table in tables.items()
    ]
    return ex.union_exports(rows)


def live_totals(
    files: DataFrame, manifest: DataFrame | None = None, spec: ReportSpec = DEFAULT_REPORT
) -> DataFrame:
    """Running totals of every committed export row, as a streaming aggregate.

    A stream of a sink's ``committed`` files needs no ``manifest``. A stored table of
    files does; its manifest is as fixed as the table.
    """
    rows = ex.scan_exports(files if manifest is None else ex.committed_files(files, manifest))
    aggs = headline_aggregates(spec)
    return rows.agg(*[aggs[n].alias(n) for n in TOTALS])


def start_live_totals(
    files: DataFrame,
    manifest: DataFrame | None,
    work_dir: str,
    *,
    trigger: str = REFRESH_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the totals in the checkpoint and write the complete row after each batch."""
    totals = f"{work_dir}/totals"
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{totals}/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(written[-1])
        if len(written) > KEPT_VERSIONS:
            delete_folders(batch.sparkSession, [written.pop(0)])

    writer = (
        live_totals(files, manifest)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger
    )
    return writer.start()


def latest_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The complete totals row of the most recent batch; zeros before any file arrives."""
    last = _newest_version(spark, f"{work_dir}/totals")
    if last is None:
        empty = ex.scan_exports(spark.createDataFrame([], BINARY_FILE))
        aggs = headline_aggregates(DEFAULT_REPORT)
        return empty.agg(*[aggs[n].alias(n) for n in TOTALS])
    return spark.read.parquet(f"{work_dir}/totals/batch_id={last}")
