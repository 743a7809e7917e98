"""The shop's event log: one text row per CSV line, and its messages for the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import LOG_FIELDS
from cartlens.schemas import EVENT_LOG, EVENT_LOG_CSV


def read_event_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV log with its header, every field as text, fields taken by header name.

    No type is inferred. Columns may come in any order; other columns are
    ignored and a missing one reads as null. ``log_line`` is an id that rises
    in file order within each file (Spark splits a file into ordered ranges),
    which is the only order a distributed CSV scan can offer.
    """
    rows = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    present = set(rows.columns)
    fields = [
        F.col(f"`{name}`") if name in present else F.lit(None).cast(EVENT_LOG_CSV[name].dataType).alias(name)
        for name in LOG_FIELDS
    ]
    return rows.select(F.monotonically_increasing_id().alias("log_line"), *fields)


def read_event_log_table(spark: SparkSession, path: str) -> DataFrame:
    """The log already stored as a table of text columns with ``log_line``."""
    return spark.read.schema(EVENT_LOG).parquet(path)


def as_text(field: str) -> Column:
    """A log field with null read as the empty CSV field it was."""
    return F.coalesce(F.col(field), F.lit("")).alias(field)


def scan_event_log(log: DataFrame) -> DataFrame:
    """One row per line with every field as exact text and nulls as ``""``."""
    return log.select("log_line", *[as_text(f) for f in LOG_FIELDS])


def message_body() -> Column:
    """The producer's JSON object of a line's nine text fields, nulls sent as ``""``."""
    return F.to_json(F.struct(*[as_text(f) for f in LOG_FIELDS]))


def encode_messages(log: DataFrame) -> DataFrame:
    """The producer's message for each line: a JSON object of the nine text fields.

    Empty or null fields are sent as ``""`` so no JSON null appears; text is
    unchanged. Messages carry no key.
    """
    return log.select("log_line", message_body().alias("value"))
