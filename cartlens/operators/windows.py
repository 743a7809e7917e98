"""Per-window features and the abandonment test.

All counts and the cart value come out of one grouping on
(window, user_id, user_session): a partial aggregate on every input
partition, one shuffle on the group key, a final aggregate. A busy user does
not make a hot group, because the window is part of the key, and the partial
aggregate collapses repeated keys before the shuffle anyway.

The same transform serves batch and Structured Streaming: with
``watermark=True`` it declares the event-time watermark, so a stream keeps
each window in the state store until the watermark passes its end and then
emits it once (append mode).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.config import CART, DEFAULT_WINDOW, PURCHASE, VIEW, WindowSpec

GROUP_KEYS = ("user_id", "user_session")


def in_windows(
    events: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW, watermark: bool = False
) -> DataFrame:
    """Events with a time, each with its ``window``; with ``watermark``, one is declared for a stream."""
    timed = events.where(F.col("event_ts").isNotNull())
    if watermark:
        timed = timed.withWatermark("event_ts", window.watermark)
    return timed.withColumn("window", F.window("event_ts", window.size))


def window_features(
    events: DataFrame,
    *,
    value_col: str = "price_value",
    value_type: str = "double",
    window: WindowSpec = DEFAULT_WINDOW,
    watermark: bool = False,
    more: dict[str, Column] | None = None,
) -> DataFrame:
    """Count carts, views and purchases and sum cart value per window, user and session.

    ``events`` needs ``event_ts``, ``event_type``, ``user_id``, ``user_session``
    and ``value_col``. Events with a null ``event_ts`` belong to no window.
    Event types match as exact text; other types count nowhere but still
    make their group exist. The cart value sums ``value_col`` over cart events,
    skipping nulls, while every other event adds 0, so it is null only when
    all events of the group are carts without a price. ``more`` adds aggregates
    of the group's events by name. Events that :func:`in_windows` has placed are taken as they are.
    """
    more = more or {}
    timed = events if "window" in events.columns else in_windows(events, window=window, watermark=watermark)
    kind = F.col("event_type")
    cart_value = F.when(kind == F.lit(CART), F.col(value_col).cast(value_type)).otherwise(
        F.lit(0).cast(value_type)
    )
    grouped = timed.groupBy("window", *GROUP_KEYS).agg(
        F.count_if(kind == F.lit(CART)).alias("cart_count"),
        F.count_if(kind == F.lit(VIEW)).alias("view_count"),
        F.count_if(kind == F.lit(PURCHASE)).alias("purchase_count"),
        F.sum(cart_value).alias("total_cart_value"),
        *[column.alias(name) for name, column in more.items()],
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *GROUP_KEYS,
        "cart_count",
        "view_count",
        "purchase_count",
        "total_cart_value",
        *more,
    )


def is_abandoned() -> Column:
    """True for a group with at least one cart and no purchase in the same window."""
    return (F.col("cart_count") >= 1) & (F.col("purchase_count") == 0)


def filter_abandoned(features: DataFrame) -> DataFrame:
    """Groups with at least one cart and no purchase in the same window."""
    return features.where(is_abandoned())


def project_abandoned(features: DataFrame) -> DataFrame:
    """The detector's export columns."""
    return features.select("window_start", "window_end", *GROUP_KEYS, "cart_count")


def detect_abandonment(
    events: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW, watermark: bool = False
) -> DataFrame:
    """Abandoned carts: windows whose session added to cart and bought nothing."""
    features = window_features(events, window=window, watermark=watermark)
    return project_abandoned(filter_abandoned(features))
