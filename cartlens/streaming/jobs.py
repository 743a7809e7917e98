"""The detector, the scorer and whale alerts as Structured Streaming queries.

They reuse the batch transforms with the watermark switched on: the state
store keeps each (window, user, session) group until the watermark (the
latest event time seen, minus 10 minutes) reaches the window's end, then
the group is emitted once in append mode and dropped from state. Rows for
windows that are already closed are discarded (see
``numRowsDroppedByWatermark`` in the query progress, or
:func:`cartlens.operators.audit.late_events` for a record of them).

Offsets, window state and the file sink's commit log live under the
checkpoint folder, so a restarted query resumes where it stopped and the
output folder never holds a row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.config import DEFAULT_RULES, DEFAULT_WINDOW, ScoreRules, WindowSpec, Whales
from cartlens.functions.scoring import is_whale
from cartlens.operators import scoring, windows
from cartlens.sources.topic import parse_messages

# The scorer's micro-batch interval.
SCORER_TRIGGER = "5 seconds"

# Text layout of timestamps in the CSV exports: 2024-03-01T10:00:00.000Z.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Text goes out as it is: outer spaces stay, and a quote is doubled, as the report's parser reads it.
CSV_TEXT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, under the cluster's checkpoint folder.

    The root is ``spark.checkpoint.dir`` (or the context's checkpoint
    folder), which a cluster points at storage every executor shares.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/cartlens/{job}-{uuid.uuid4().hex}"


def detector(records: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Abandoned carts of a stream of topic records, emitted as windows close."""
    return windows.detect_abandonment(parse_messages(records), window=window, watermark=True)


def scorer(
    records: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """Scored abandoned carts of a stream; ``processed_at`` is each micro-batch's time."""
    return scoring.score_abandonment(
        parse_messages(records), rules=rules, window=window, watermark=True
    )


def scorer_without_copies(
    records: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """The scorer with messages of equal bytes counted once, however often they were delivered.

    A copy falls into the same window as its original, so a message's digest is kept until its
    window closes and no longer.
    """
    digest = F.struct(F.sha2("raw", 256), F.length("raw")).alias("message")
    placed = windows.in_windows(parse_messages(records), window=window, watermark=True).select(
        "window", digest, *windows.GROUP_KEYS, "event_type", "price_value"
    )
    features = windows.window_features(placed.dropDuplicates(["window", "message"]))
    return scoring.score_features(windows.filter_abandoned(features), rules=rules)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Window features that a stopped scorer or detector still holds, read from its checkpoint.

    The checkpoint is only read, so the job can resume from it. State holds a group's
    aggregates in the order of the features.
    """
    kinds = "struct<cart_count:bigint,view_count:bigint,purchase_count:bigint,total_cart_value:double>"
    held = spark.read.format("statestore").load(checkpoint)
    return held.select(
        F.col("key.window.start").alias("window_start"),
        F.col("key.window.end").alias("window_end"),
        *[F.col(f"key.{name}") for name in windows.GROUP_KEYS],
        F.col("value").cast(kinds).alias("features"),
    ).select("window_start", "window_end", *windows.GROUP_KEYS, "features.*")


def whale_alerts(
    records: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
    whales: Whales = Whales(),
) -> DataFrame:
    """Scored carts with value and score both at or above the whale bounds."""
    scored = scorer(records, rules=rules, window=window)
    return scored.where(is_whale(F.col("total_cart_value"), F.col("propensity_score"), whales))


def write_csv_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append result rows to CSV part files with a header, committed through the sink's log.

    With neither ``trigger`` nor ``available_now`` the query runs
    micro-batches back to back until stopped. ``available_now`` processes
    what has arrived, including the batch without data that closes windows,
    then stops: the mode for backfills and tests.
    """
    writer = (
        df.writeStream.format("csv")
        .outputMode("append")
        .option("header", "true")
        .option("timeZone", "UTC")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .options(**CSV_TEXT)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# Read as null only where no text can match, so that an empty field (what the
# sink writes for null) is null and a quoted "" (an empty string) stays "".
_NEVER = "\u0000"


def watermark_drops(query: StreamingQuery) -> list[tuple[int, str | None, int]]:
    """Rows each recent micro-batch dropped as late: (batch id, watermark, rows dropped).

    Read from the query's progress reports, which Spark keeps for the last
    ``spark.sql.streaming.numRecentProgressUpdates`` batches.
    """
    out = []
    for progress in query.recentProgress:
        dropped = sum(op.get("numRowsDroppedByWatermark", 0) for op in progress.get("stateOperators", []))
        watermark = (progress.get("eventTime") or {}).get("watermark")
        out.append((progress["batchId"], watermark, dropped))
    return out


def read_csv_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows a CSV file sink has committed; uncommitted part files are ignored.

    Nulls and empty strings come back as they were written: the sink writes
    null as an empty field and the empty string as ``""``.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("timeZone", "UTC")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .options(**CSV_TEXT)
        .option("multiLine", "true")  # a quoted id may hold a line break
        .option("nullValue", _NEVER)
        .csv(path)
    )


def start_detector(
    records: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: WindowSpec = DEFAULT_WINDOW,
    available_now: bool = False,
) -> StreamingQuery:
    """The detector job: back-to-back micro-batches into the abandonment folder."""
    return write_csv_stream(
        detector(records, window=window), output, checkpoint, available_now=available_now
    )


def start_scorer(
    records: DataFrame,
    output: str,
    checkpoint: str,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
    trigger: str = SCORER_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """The scorer job: a micro-batch every 5 seconds into the export folder."""
    return write_csv_stream(
        scorer(records, rules=rules, window=window),
        output,
        checkpoint,
        trigger=trigger,
        available_now=available_now,
    )


def start_whale_alerts(
    records: DataFrame,
    output: str,
    checkpoint: str,
    *,
    trigger: str = SCORER_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Append an alert for each whale cart when its window closes."""
    return write_csv_stream(
        whale_alerts(records), output, checkpoint, trigger=trigger, available_now=available_now
    )

