"""Small daily summaries that combine over any span of days without the rows behind them.

A day's shoppers become a distinct-count sketch and its cart values a quantile sketch.
Each has a few kilobytes at most, however busy the day, so a span of any length is read from
one row per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.time import utc_day

#: Registers of the distinct count, as a power of two: a standard error of 0.8%.
DISTINCT_BITS = 14
#: Size parameter of the quantile sketch: a rank error of about 0.1%.
QUANTILE_SIZE = 3200


def daily_shoppers(events: DataFrame) -> DataFrame:
    """(day, shoppers): one mergeable sketch of each UTC day's distinct users."""
    named = events.where(F.col("event_ts").isNotNull() & (F.col("user_id") != F.lit("")))
    sketch = F.hll_sketch_agg("user_id", F.lit(DISTINCT_BITS))
    return named.groupBy(utc_day("event_ts").alias("day")).agg(sketch.alias("shoppers"))


def daily_cart_values(carts: DataFrame) -> DataFrame:
    """(day, carts, cart_values): the number of carts with a value, and a mergeable sketch of these."""
    valued = carts.where(F.col("total_cart_value").isNotNull())
    sketch = F.call_function("kll_sketch_agg_double", F.col("total_cart_value"), F.lit(QUANTILE_SIZE))
    return valued.groupBy(utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("carts"), sketch.alias("cart_values")
    )


def over_spans(days: DataFrame, spans: tuple[int, ...], merges: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per day of ``days``, with its columns merged over the spans of days that end with it.

    ``merges`` names the aggregate for each column; the result for a span of 7 days is called
    ``<column>_7``. A day's row goes to each day that it counts for.
    """
    age = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    reached = days.select(F.col("day").alias("from_day"), age, *merges)
    merged = reached.groupBy(F.date_add("from_day", F.col("age")).alias("day")).agg(
        F.min("age").alias("least"),
        *[
            merge(F.when(F.col("age") < span, F.col(name))).alias(f"{name}_{span}")
            for span in spans
            for name, merge in merges.items()
        ],
    )
    return merged.where("least = 0").drop("least")


def active_shoppers(days: DataFrame) -> DataFrame:
    """Distinct shoppers in the 1, 7 and 28 days up to each day of ``daily_shoppers``."""
    merged = over_spans(days, (1, 7, 28), {"shoppers": F.hll_union_agg})
    names = {1: "shoppers_1_day", 7: "shoppers_7_days", 28: "shoppers_28_days"}
    return merged.select(
        "day", *[F.hll_sketch_estimate(f"shoppers_{n}").cast("double").alias(name) for n, name in names.items()]
    )


def cart_value_percentiles(days: DataFrame) -> DataFrame:
    """Carts and their median and 95% value in the 7 and 28 days up to each of ``daily_cart_values``."""

    def merge(sketches: Column) -> Column:
        return F.call_function("kll_merge_agg_double", sketches)

    def point(span: int, share: float) -> Column:
        return F.call_function("kll_sketch_get_quantile_double", F.col(f"cart_values_{span}"), F.lit(share))

    merged = over_spans(days, (7, 28), {"carts": F.sum, "cart_values": merge})
    columns = [
        column
        for span in (7, 28)
        for column in (
            F.col(f"carts_{span}").alias(f"carts_{span}_days"),
            point(span, 0.5).alias(f"median_{span}_days"),
            point(span, 0.95).alias(f"p95_{span}_days"),
        )
    ]
    return merged.select("day", *columns)
