"""The four programs of the pipeline, wired from sources to sinks.

- ``producer``: event log (CSV) -> the first ``limit`` lines -> JSON messages -> topic.
- ``detector``: topic -> abandoned carts of each closed window -> CSV folder.
- ``scorer``: topic -> scored abandoned carts every 5 seconds -> CSV export folder.
- ``dashboard``: export folder -> the dashboard's tables over the newest 100 files, once
  or (``live_dashboard``) as files arrive.

The topic is a Kafka cluster when ``bootstrap_servers`` is given, and
otherwise a folder of Parquet files in the Kafka record layout, which the
producer writes and the stream jobs read as new files arrive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.config import DEFAULT_REPORT, PRODUCER_LIMIT, TOPIC, ReportSpec
from cartlens.operators import report
from cartlens.operators.ordering import first_by_key
from cartlens.schemas import TOPIC_RECORD
from cartlens.sources import exports as ex
from cartlens.sources.event_log import encode_messages, read_event_log_csv
from cartlens.sources.sinks import publish_to_kafka
from cartlens.sources.topic import stream_topic_dump, subscribe
from cartlens.streaming import jobs
from cartlens.streaming.report import (
    all_tables,
    read_file_bodies,
    start_report_refresh,
    stream_export_folder,
)


def topic_records(messages: DataFrame, topic: str = TOPIC, first_offset: int = 0) -> DataFrame:
    """Messages as topic records: no key, the partition they were written from, dense offsets.

    Offsets count from ``first_offset`` within each partition in write order, as a
    broker assigns them; the timestamp is the send time.
    """
    partition = F.spark_partition_id()
    offset = F.monotonically_increasing_id() - F.shiftleft(partition.cast("bigint"), 33)
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        (offset + F.lit(first_offset)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).select(*TOPIC_RECORD.fieldNames())


def next_offset(spark: SparkSession, topic_folder: str) -> int:
    """The first offset that no partition of the topic folder has used; 0 for a new folder."""
    try:
        records = spark.read.schema(TOPIC_RECORD).parquet(topic_folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = records.agg(F.max("offset")).collect()[0][0]
    return 0 if last is None else last + 1


def producer(
    spark: SparkSession,
    log_path: str,
    *,
    bootstrap_servers: str | None = None,
    topic_folder: str | None = None,
    topic: str = TOPIC,
    limit: int | None = PRODUCER_LIMIT,
) -> int:
    """Publish the first ``limit`` lines of the CSV log (all when None); returns the count sent.

    The count is observed while the messages are written, not by a second pass.
    """
    if not (bootstrap_servers or topic_folder):
        raise ValueError("give bootstrap_servers or topic_folder")
    log = read_event_log_csv(spark, log_path)
    sent = Observation("sent")
    messages = encode_messages(first_by_key(log, "log_line", limit)).observe(
        sent, F.count(F.lit(1)).alias("messages")
    )
    if bootstrap_servers:
        publish_to_kafka(messages, bootstrap_servers, topic)
    else:
        records = topic_records(messages, topic, next_offset(spark, topic_folder))
        records.write.mode("append").parquet(topic_folder)
    return sent.get["messages"]


def _records(
    spark: SparkSession,
    bootstrap_servers: str | None,
    topic_folder: str | None,
    topic: str,
    batch_limit: int | None,
) -> DataFrame:
    """The topic as a stream of at most ``batch_limit`` messages (a folder: files) a micro-batch."""
    if bootstrap_servers:
        limit = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else None
        return subscribe(spark, bootstrap_servers, topic, options=limit)
    if topic_folder:
        return stream_topic_dump(spark, topic_folder, max_files_per_trigger=batch_limit)
    raise ValueError("give bootstrap_servers or topic_folder")


def detector(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    topic_folder: str | None = None,
    topic: str = TOPIC,
    batch_limit: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the detector; it runs micro-batches back to back until stopped."""
    records = _records(spark, bootstrap_servers, topic_folder, topic, batch_limit)
    return jobs.start_detector(records, output, checkpoint, available_now=available_now)


def scorer(
    spark: SparkSession,
    output: str,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    topic_folder: str | None = None,
    topic: str = TOPIC,
    batch_limit: int | None = None,
    trigger: str = jobs.SCORER_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the scorer; it fires a micro-batch every ``trigger`` until stopped."""
    records = _records(spark, bootstrap_servers, topic_folder, topic, batch_limit)
    return jobs.start_scorer(records, output, checkpoint, trigger=trigger, available_now=available_now)


def dashboard(
    spark: SparkSession,
    export_folder: str,
    *,
    now: _dt.datetime | None = None,
    spec: ReportSpec = DEFAULT_REPORT,
) -> dict[str, DataFrame]:
    """The dashboard's tables over the newest export files; ``now`` defaults to the clock.

    The file count in the headline row counts every CSV file of the folder.
    """
    clock = now or _dt.datetime.now(_dt.timezone.utc)
    files = ex.read_export_folder(spark, export_folder)
    if spec.latest_files:
        # Spark's file source opens every listed file before a filter on its path applies.
        chosen = ex.latest_paths(files, spec.latest_files)
        rows = ex.parse_export_files(read_file_bodies(spark, chosen))
    else:
        rows = ex.scan_exports(files)
    tables = report.dashboard_tables(rows, now=clock, spec=spec)
    file_count = ex.list_exports(files).agg(F.count(F.lit(1))).scalar()
    tables["headline"] = tables["headline"].withColumn("file_count", file_count)
    return tables


def live_dashboard(spark: SparkSession, export_folder: str, tables_folder: str) -> StreamingQuery:
    """Keep all dashboard tables current in ``tables_folder``, every 2 seconds while files arrive."""
    files = stream_export_folder(spark, export_folder)
    return start_report_refresh(files, tables_folder, tables=all_tables, now=None)
