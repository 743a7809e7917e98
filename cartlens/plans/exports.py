"""Dashboard jobs over the scorer's export folder.

The dashboard reads the newest 100 export files; its figures can therefore
fall as newer files arrive. The ``committed_*`` jobs read every file in the
sink's commit log instead, for totals that only grow and that ignore the
leftovers of failed or retried writes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_REPORT, REPORT_NOW, ReportSpec
from cartlens.operators import report, summaries
from cartlens.plans.tables import export_files, record_side_table, sink_manifest
from cartlens.sources import exports as ex
from cartlens.sources.archive import archive_exports as add_to_archive
from cartlens.sources.archive import read_archive
from cartlens.streaming.jobs import shared_folder

LATEST = DEFAULT_REPORT.latest_files


def list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's CSV files with time, size and the file count on every row."""
    return ex.with_file_count(ex.list_exports(export_files(spark, data_dir)))


def latest_exports(spark: SparkSession, data_dir: str, n: int | None = LATEST) -> DataFrame:
    """The ``n`` newest CSV files with their rank, 1 for the newest."""
    return ex.latest_exports(export_files(spark, data_dir), n)


def scan_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines of every export file, repeats kept."""
    return ex.scan_exports(export_files(spark, data_dir))


def scan_latest_exports(spark: SparkSession, data_dir: str, n: int | None = LATEST) -> DataFrame:
    """The dashboard's input: good lines of the ``n`` newest files."""
    return ex.scan_latest_exports(export_files(spark, data_dir), n)


def committed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good lines of every file in the commit log."""
    return ex.committed_exports(export_files(spark, data_dir), sink_manifest(spark, data_dir))


def orphan_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files missing from the commit log, with how many lines a folder read would keep."""
    return ex.orphan_export_files(export_files(spark, data_dir), sink_manifest(spark, data_dir))


def segment_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dashboard row with its segment: cold (0, 50], warm (50, 75], hot (75, 100]."""
    return report.with_segment(scan_latest_exports(spark, data_dir))


def abandonment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many abandoned carts the newest export files report (rows, repeats included)."""
    return report.abandonment_count(scan_latest_exports(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value of the abandoned carts in the newest export files."""
    return report.revenue_at_risk(scan_latest_exports(spark, data_dir))


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of the hot-segment carts, the revenue judged recoverable."""
    return report.recoverable_revenue(scan_latest_exports(spark, data_dir))


def output_freshness(
    spark: SparkSession, data_dir: str, now: _dt.datetime = REPORT_NOW
) -> DataFrame:
    """Age in seconds of the newest export row at ``now``: output freshness, not event delay."""
    return report.output_freshness(scan_latest_exports(spark, data_dir), now)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pie: rows, share and value per segment, every segment present."""
    return report.segment_counts(scan_latest_exports(spark, data_dir))


def committed_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment pie over every committed export file: shares that do not move as files age out."""
    return report.segment_counts(committed_exports(spark, data_dir))


def throughput_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows per second-of-minute of their processing time."""
    return report.throughput_by_second(scan_latest_exports(spark, data_dir))


def whale_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of the high-value carts (value >= 500 and score >= 75)."""
    return report.whale_summary(scan_latest_exports(spark, data_dir))


def whale_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value carts, all columns."""
    return report.whale_carts(scan_latest_exports(spark, data_dir))


def rank_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high-value carts by value, largest first."""
    return report.rank_whales(scan_latest_exports(spark, data_dir))


def hot_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-segment carts, all columns."""
    return report.hot_carts(scan_latest_exports(spark, data_dir))


def engagement_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: views against cart value, with score and cart count."""
    return report.engagement_points(scan_latest_exports(spark, data_dir))


def cart_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart values in 50 equal-width bins from the least to the greatest."""
    return report.cart_value_histogram(
        scan_latest_exports(spark, data_dir), DEFAULT_REPORT.histogram_bins
    )


def headline_with_count(
    rows: DataFrame,
    file_count,
    *,
    now: _dt.datetime = REPORT_NOW,
    spec: ReportSpec = DEFAULT_REPORT,
) -> DataFrame:
    """The headline row over scored rows, with a file count (a number or a scalar Column)."""
    count = file_count if isinstance(file_count, Column) else F.lit(file_count).cast("bigint")
    return report.headline_figures(rows, now=now, spec=spec).withColumn("file_count", count)


def report_from_files(
    files: DataFrame,
    *,
    now: _dt.datetime = REPORT_NOW,
    spec: ReportSpec = DEFAULT_REPORT,
) -> DataFrame:
    """The dashboard's headline row over a folder of export files.

    Lists the CSV files, reads only the newest ``spec.latest_files`` of them
    (all when None), skips bad files and lines, and counts every CSV file.
    An empty folder gives a row of zeros with a null latency.
    """
    if spec.latest_files:
        rows = ex.scan_latest_exports(files, spec.latest_files)
    else:
        rows = ex.scan_exports(files)
    file_count = ex.list_exports(files).agg(F.count(F.lit(1))).scalar()
    return headline_with_count(rows, file_count, now=now, spec=spec)


def abandonment_report(
    spark: SparkSession, data_dir: str, now: _dt.datetime = REPORT_NOW
) -> DataFrame:
    """The dashboard job: headline figures over the newest 100 export files."""
    return report_from_files(export_files(spark, data_dir), now=now)


def committed_report(
    spark: SparkSession, data_dir: str, now: _dt.datetime = REPORT_NOW
) -> DataFrame:
    """Headline figures over every committed file: totals that cannot fall."""
    files = ex.committed_files(export_files(spark, data_dir), sink_manifest(spark, data_dir))
    rows = ex.scan_exports(files)
    file_count = files.agg(F.count(F.lit(1))).scalar()
    return report.headline_figures(rows, now=now).withColumn("file_count", file_count)


def archive_exports(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Compact the committed export files into one table by day; return each day's figures.

    Give the same ``archive`` folder each time to add only the files that are new since.
    """
    folder = archive or shared_folder(spark, "archive")
    files = ex.committed_files(export_files(spark, data_dir), sink_manifest(spark, data_dir))
    add_to_archive(files, folder)
    return report.revenue_by_day(read_archive(spark, folder))


def export_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's real delay per day, from the end of a cart's window to its export."""
    return report.export_delay_by_day(committed_exports(spark, data_dir))


def cart_value_percentiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Typical and high cart values of the last 7 and 28 days, from daily summaries written to ``table``."""
    days = summaries.daily_cart_values(committed_exports(spark, data_dir))
    return summaries.cart_value_percentiles(record_side_table(days, "daily-cart-values", table))
