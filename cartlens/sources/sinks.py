"""Sinks: the clickstream topic and validation side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.config import PRODUCER_KAFKA_OPTIONS, TOPIC


def publish_to_kafka(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str = TOPIC,
    *,
    options: dict[str, str] | None = None,
) -> None:
    """Send every message to the topic without a key, in gzip batches of up to 64 KiB.

    Each Spark task flushes its producer before it finishes, so a task that
    is interrupted and retried sends its messages again rather than losing
    them. Needs the ``spark-sql-kafka-0-10`` package on the classpath.
    """
    writer = messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
    merged = {**PRODUCER_KAFKA_OPTIONS, **(options or {})}
    for key, value in merged.items():
        writer = writer.option(key, value)
    writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()


def write_side_table(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Record a validation table (quarantined messages or lines, late events) as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)
