"""Validation tables: what the stream jobs would drop or double-count silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_WINDOW, MESSAGE_FIELDS, WindowSpec
from cartlens.functions.money import price_float
from cartlens.functions.time import parse_event_time, utc_day, window_end, window_start_of
from cartlens.operators.lineage import cut_lineage
from cartlens.operators.scoring import score_abandonment
from cartlens.schemas import PAYLOAD


def quarantine_messages(parsed: DataFrame) -> DataFrame:
    """Messages that can never count toward a window, with the reason.

    ``unparsed``: the value is null, not JSON or not a complete JSON object.
    ``bad_time``: the object parsed but its event time is missing or invalid.
    A message with a valid time is never listed, whatever its type or price.
    """
    reason = F.when(~F.col("parsed"), F.lit("unparsed")).otherwise(F.lit("bad_time"))
    return parsed.where(F.col("event_ts").isNull()).select(
        "partition", "offset", reason.alias("reason"), "raw"
    )


def message_mismatches(lines: DataFrame) -> DataFrame:
    """Fields of each line that its ``message`` does not carry through unchanged.

    ``lines`` holds the log's text fields and the message sent for them. The
    message is parsed with the consumer's seven-field schema; one row per
    line and field whose text differs, or whose event time or price parses
    differently on the two sides: (log_line, field, sent, received).
    """
    payload = F.from_json("message", PAYLOAD)
    got = {f: payload.getField(f) for f in MESSAGE_FIELDS}
    checks = [(f, F.col(f), got[f]) for f in MESSAGE_FIELDS] + [
        ("event_ts", parse_event_time("event_time").cast("string"), parse_event_time(got["event_time"]).cast("string")),
        ("price_value", price_float("price").cast("string"), price_float(got["price"]).cast("string")),
    ]
    pairs = F.array(
        *[F.struct(F.lit(name).alias("field"), a.alias("sent"), b.alias("received")) for name, a, b in checks]
    )
    differing = F.filter(pairs, lambda p: ~p["sent"].eqNullSafe(p["received"]))
    return lines.select("log_line", F.explode(differing).alias("d")).select(
        "log_line", "d.field", "d.sent", "d.received"
    )


def quarantine_log_lines(log: DataFrame) -> DataFrame:
    """Event-log lines whose time gives no instant, with the time text unchanged."""
    return log.where(parse_event_time("event_time").isNull()).select("log_line", "event_time")


# Broadcast the digests of repeated values only below this many (about 20 MB).
MAX_BROADCAST_DIGESTS = 500_000


def redeliveries(records: DataFrame, *, max_broadcast: int = MAX_BROADCAST_DIGESTS) -> DataFrame:
    """Message values held by two or more messages, with the first copy's coordinates.

    Values are compared as exact bytes, in two steps so that the topic's
    payloads are not shuffled to find the few that repeat. First a narrow
    key (SHA-256 digest and length, 36 bytes a message) is counted; only
    messages whose key occurs twice or more are candidates. The candidates
    are then grouped by their exact bytes, so two values that merely share a
    digest still count apart. The candidate keys are broadcast when a
    bounded count proves them few, and joined with a shuffle otherwise.

    A value shared by a third of the topic (a heartbeat, say) is one group:
    both aggregates reduce it per input partition before their shuffle.
    """
    valued = records.where(F.col("value").isNotNull()).select(
        "value",
        "timestamp",
        "partition",
        "offset",
        F.sha2(F.col("value"), 256).alias("digest"),
        F.length("value").alias("size"),
    )
    # Written once: both the size check and the join use it.
    repeated = cut_lineage(
        valued.groupBy("digest", "size")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("digest", "size")
    )
    small = repeated.limit(max_broadcast + 1).count() <= max_broadcast
    keys = F.broadcast(repeated) if small else repeated
    candidates = valued.join(keys, ["digest", "size"], "left_semi")
    first = F.min(F.struct("timestamp", "partition", "offset"))
    grouped = (
        candidates.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
        .where(F.col("copies") >= 2)
    )
    return grouped.select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        F.col("value").cast("string").alias("value"),
        "copies",
    )


# Arrival times are summed per slot of this many seconds to find where late events can be.
ARRIVAL_SLOT = 60


def late_arrivals(
    parsed: DataFrame,
    *,
    window: WindowSpec = DEFAULT_WINDOW,
    chunks: int | None = None,
) -> DataFrame:
    """The rows of :func:`late_events` with each message's ``timestamp``.

    The running maximum over the whole topic is found without sorting the topic.
    First each minute of arrivals gives its earliest and latest event time, and a
    running maximum over these few rows tells what was seen before each minute.
    Only minutes that can hold a late event are then looked at, and in them only
    messages that may be late or that raise the maximum. These are cut into
    ``chunks`` contiguous, evenly sized pieces, however many share one minute; a
    prefix maximum over pieces and one within each piece settle them. The narrow rows
    are written once at first, so that messages are parsed once, and before and after
    the cut, so that every step sees the same.
    """
    spark = parsed.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["timestamp", "partition", "offset"]
    delay = F.expr(f"INTERVAL {window.watermark_seconds} SECONDS")

    def end_of_window(time: str) -> Column:
        return window_end(window_start_of(time, window.size_seconds), window.size_seconds)

    slot = F.floor(F.unix_seconds("timestamp") / ARRIVAL_SLOT)
    timed = cut_lineage(parsed.where(F.col("event_ts").isNotNull()).select(*order, "event_ts", slot.alias("slot")))
    earlier = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (
        timed.groupBy("slot")
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
        .withColumn("seen_before", F.max("last").over(earlier))
        .withColumn("reach", F.greatest("seen_before", "last") - delay)
        .where(end_of_window("first") <= F.col("reach"))
        .select("slot", "seen_before", "reach")
    )
    raises = F.col("seen_before").isNull() | (F.col("event_ts") > F.col("seen_before"))
    undecided = cut_lineage(
        timed.join(slots, "slot")
        .where(raises | (end_of_window("event_ts") <= F.col("reach")))
        .select(*order, "event_ts", "seen_before")
    )
    arrivals = cut_lineage(
        undecided.repartitionByRange(n, *order).withColumn("chunk", F.spark_partition_id())
    )
    chunk_max = arrivals.groupBy("chunk").agg(F.max("event_ts").alias("chunk_max"))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("chunk", F.max("chunk_max").over(before).alias("prior_max"))
    within = Window.partitionBy("chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    latest_seen = F.greatest("seen_before", "prior_max", F.max("event_ts").over(within))
    return (
        arrivals.join(F.broadcast(prior), "chunk")
        .withColumn("watermark", latest_seen - delay)
        .select(*order, "event_ts", end_of_window("event_ts").alias("window_end"), "watermark")
        .where(F.col("window_end") <= F.col("watermark"))
    )


def late_events(
    parsed: DataFrame,
    *,
    window: WindowSpec = DEFAULT_WINDOW,
    chunks: int | None = None,
) -> DataFrame:
    """Messages a watermark of ``window.watermark`` drops, judged one message at a time.

    Messages are taken in arrival order (timestamp, partition, offset). A
    message is late when the latest event time of all earlier messages,
    minus the watermark delay, is at or past the end of its window.
    """
    return late_arrivals(parsed, window=window, chunks=chunks).drop("timestamp")


def late_corrections(parsed: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """What a stream's scored export lacks or has wrong for its late events.

    One row per scored cart to ``withdraw`` or to ``add``, with the cart's columns but for its
    processing time. Only windows, users and sessions with a late event are scored again.
    """
    place = ["partition", "offset"]
    late = cut_lineage(late_events(parsed, window=window).select(*place))
    group = ["slot", "user_id", "user_session"]
    slot = window_start_of("event_ts", window.size_seconds)
    events = parsed.where(F.col("event_ts").isNotNull()).select(
        *place, slot.alias("slot"), "event_ts", "event_type", "user_id", "user_session", "price_value"
    )
    # Nulls are values of their own here, and a struct equals one with the same nulls.
    keyed = events.withColumn("group", F.struct(*group)).drop("slot")
    touched = keyed.join(late, place, "left_semi").select("group").distinct()
    again = cut_lineage(keyed.join(touched, "group", "left_semi"))
    exported, true = (
        score_abandonment(rows, window=window).drop("processed_at")
        for rows in (again.join(late, place, "left_anti"), again)
    )
    changes = [("withdraw", exported.exceptAll(true)), ("add", true.exceptAll(exported))]
    parts = [rows.select(F.lit(name).alias("change"), "*") for name, rows in changes]
    return parts[0].union(parts[1])


def message_account(parsed: DataFrame, late: DataFrame) -> DataFrame:
    """What became of the messages of each UTC day: unparsed, without a time, late or on time.

    ``late`` holds one row with a ``timestamp`` per late message. Copies count each time.
    """
    unusable = F.col("event_ts").isNull()
    counts = parsed.groupBy(utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(unusable & ~F.col("parsed")).alias("unparsed"),
        F.count_if(unusable & F.col("parsed")).alias("bad_time"),
    )
    late_counts = late.groupBy(utc_day("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    late_count = F.coalesce("n", F.lit(0))
    on_time = F.col("messages") - F.col("unparsed") - F.col("bad_time") - late_count
    return counts.join(late_counts, "day", "left").select(
        "day", "messages", "unparsed", "bad_time", late_count.alias("late"), on_time.alias("on_time")
    )
