"""Where the jobs find their input: one Parquet table per name in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens.sources.event_log import read_event_log_table
from cartlens.sources.exports import read_export_table
from cartlens.sources.sinks import write_side_table
from cartlens.sources.topic import read_topic_dump
from cartlens.streaming.jobs import shared_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Session setting: how many partitions to spread each input table over before it is
#: parsed. Unset, tables are parsed as they are stored, without a shuffle. It helps where
#: a table is one small file, which a single task would parse.
INPUT_PARTITIONS = "spark.cartlens.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` over as many partitions as the session's setting says, if it says so."""
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw event log, one text row per line."""
    return spread(read_event_log_table(spark, table_path(data_dir, "shop_events")))


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream topic's records."""
    return spread(read_topic_dump(spark, table_path(data_dir, "topic_messages")))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's export folder as a binary file listing."""
    return spread(read_export_table(spark, table_path(data_dir, "export_files")))


def sink_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export sink's commit log, one row per committed file."""
    return spark.read.parquet(table_path(data_dir, "sink_manifest"))


def record_side_table(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``rows`` written as a table, to a new shared folder unless ``path`` is given, and read from it."""
    spark = rows.sparkSession
    target = path or f"{shared_folder(spark, name)}/{name}"
    write_side_table(rows, target)
    return spark.read.parquet(target)
