"""Schemas of the inputs and outputs, declared so that no read infers them."""

from __future__ import annotations

from pyspark.sql import types as T

from cartlens.config import EXPORT_COLUMNS, LOG_FIELDS, MESSAGE_FIELDS

# One event-log line as text, with its position in the log.
EVENT_LOG = T.StructType(
    [T.StructField("log_line", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in LOG_FIELDS]
)

# The CSV event log itself: a header and nine text columns.
EVENT_LOG_CSV = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])

# A record as the Kafka source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The fixed JSON payload schema.
PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])

# A file as the binaryFile source lists it.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# One scored cart, as the scorer exports it and the report reads it.
SCORED = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("total_cart_value", T.DoubleType()),
        T.StructField("propensity_score", T.IntegerType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)
assert tuple(f.name for f in SCORED.fields) == EXPORT_COLUMNS

# Export rows with the file they came from.
EXPORT_ROW = T.StructType([T.StructField("path", T.StringType())] + SCORED.fields)

# One abandoned cart, as the detector exports it.
ABANDONED = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("cart_count", T.LongType()),
    ]
)
