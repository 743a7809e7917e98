"""Dashboard tables computed from scored-cart rows.

Every headline figure comes from one global aggregate (partial per
partition, one tiny final merge), so a report over any number of rows moves
one row per partition. Sums skip nulls and are 0 when nothing qualifies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import (
    DEFAULT_REPORT,
    DEFAULT_WINDOW,
    REPORT_NOW,
    ReportSpec,
    Segments,
    Whales,
    WindowSpec,
)
from cartlens.functions.scoring import in_segment, is_hot, is_whale, segment
from cartlens.functions.time import second_of_minute, seconds_between, utc_day, window_end

VALUE = "total_cart_value"
SCORE = "propensity_score"


def _sum0(x: Column) -> Column:
    return F.coalesce(F.sum(x), F.lit(0.0)).cast("double")


def latency(now: _dt.datetime, latest: Column) -> Column:
    """Seconds from the newest ``processed_at`` to ``now``, at least 0; null without rows."""
    age = seconds_between(F.lit(now).cast("timestamp"), latest)
    return F.when(age < F.lit(0.0), F.lit(0.0)).otherwise(age)


def headline_aggregates(spec: ReportSpec = DEFAULT_REPORT) -> dict[str, Column]:
    """The dashboard's figures as aggregate expressions over scored rows."""
    value = F.col(VALUE)
    whale = is_whale(value, F.col(SCORE), spec.whales)
    return {
        "abandonment_count": F.count(F.lit(1)),
        "revenue_at_risk": _sum0(value),
        "recoverable_revenue": _sum0(F.when(is_hot(F.col(SCORE), spec.segments), value)),
        "latest_processed_at": F.max("processed_at"),
        "whale_count": F.count_if(whale),
        "whale_value": _sum0(F.when(whale, value)),
    }


def headline_figures(
    rows: DataFrame, *, now: _dt.datetime = REPORT_NOW, spec: ReportSpec = DEFAULT_REPORT
) -> DataFrame:
    """One row: count, revenue at risk, recoverable revenue, latency, whales."""
    aggs = headline_aggregates(spec)
    figures = rows.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return figures.select(
        "abandonment_count",
        "revenue_at_risk",
        "recoverable_revenue",
        latency(now, F.col("latest_processed_at")).alias("latency_seconds"),
        "whale_count",
        "whale_value",
    )


def abandonment_count(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("abandonment_count"))


def revenue_at_risk(rows: DataFrame) -> DataFrame:
    return rows.agg(_sum0(F.col(VALUE)).alias("revenue_at_risk"))


def recoverable_revenue(rows: DataFrame, segments: Segments = Segments()) -> DataFrame:
    hot = is_hot(F.col(SCORE), segments)
    return rows.agg(_sum0(F.when(hot, F.col(VALUE))).alias("recoverable_revenue"))


def output_freshness(rows: DataFrame, now: _dt.datetime = REPORT_NOW) -> DataFrame:
    """Age of the newest row at ``now``: output freshness, not event-to-output delay."""
    return rows.agg(latency(now, F.max("processed_at")).alias("latency_seconds"))


def with_segment(rows: DataFrame, segments: Segments = Segments()) -> DataFrame:
    return rows.withColumn("segment", segment(F.col(SCORE), segments))


def segment_rows(rows: DataFrame, label: str, segments: Segments = Segments()) -> DataFrame:
    """Rows of one segment, all columns kept."""
    return rows.where(in_segment(F.col(SCORE), label, segments))


def hot_carts(rows: DataFrame, segments: Segments = Segments()) -> DataFrame:
    return segment_rows(rows, segments.hot, segments)


def segment_counts(rows: DataFrame, segments: Segments = Segments()) -> DataFrame:
    """Rows, share and value per segment; every segment appears, empty ones with 0.

    One conditional aggregate gives all segments in a single row, which
    ``stack`` turns into one row per segment: no join and no window.
    """
    score, value = F.col(SCORE), F.col(VALUE)
    aggs = []
    for i, label in enumerate(segments.labels):
        inside = in_segment(score, label, segments)
        aggs.append(F.count_if(inside).alias(f"n{i}"))
        aggs.append(_sum0(F.when(inside, value)).alias(f"v{i}"))
    wide = rows.agg(*aggs)
    k = len(segments.labels)
    total = sum((F.col(f"n{i}") for i in range(1, k)), F.col("n0"))
    wide = wide.withColumn("total", total)
    args = ", ".join(f"'{label}', n{i}, v{i}" for i, label in enumerate(segments.labels))
    long = wide.selectExpr(f"stack({k}, {args}) as (segment, n, value)", "total")
    share = F.when(F.col("total") > 0, F.col("n") / F.col("total"))
    return long.select("segment", "n", share.cast("double").alias("share"), "value")


def throughput_by_second(rows: DataFrame) -> DataFrame:
    """Rows per second-of-minute of ``processed_at``; minutes and hours merge."""
    sec = second_of_minute(F.col("processed_at")).alias("sec")
    return rows.groupBy(sec).agg(F.count(F.lit(1)).alias("n")).where(F.col("sec").isNotNull())


def whale_carts(rows: DataFrame, whales: Whales = Whales()) -> DataFrame:
    return rows.where(is_whale(F.col(VALUE), F.col(SCORE), whales))


def whale_summary(rows: DataFrame, whales: Whales = Whales()) -> DataFrame:
    whale = is_whale(F.col(VALUE), F.col(SCORE), whales)
    return rows.agg(
        F.count_if(whale).alias("whale_count"),
        _sum0(F.when(whale, F.col(VALUE))).alias("whale_value"),
    )


def rank_whales(rows: DataFrame, whales: Whales = Whales()) -> DataFrame:
    """Whales by cart value, largest first, with no limit.

    Ties are ordered by the row's other columns so the order is repeatable.
    """
    return whale_carts(rows, whales).select(
        "user_id", VALUE, SCORE, "cart_count"
    ).orderBy(F.col(VALUE).desc(), F.col("user_id").asc_nulls_last(), F.col(SCORE).desc(), "cart_count")


def engagement_points(rows: DataFrame) -> DataFrame:
    """Scatter data: one point per row."""
    return rows.select("user_id", "view_count", VALUE, SCORE, "cart_count")


def cart_value_histogram(rows: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from the least to the greatest value; the greatest falls in the last.

    Rows are first counted by value, so that they are read once: the bounds, one scalar
    subquery, and the bins both come from these counts. The subquery uses the counts
    too, as only the same shuffle serves both.
    """
    values = (
        rows.where(F.col(VALUE).isNotNull())
        .groupBy(F.col(VALUE).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("held"))
    )
    value = F.when(F.col("held") > 0, F.col("v"))
    bounds = values.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("v") - lo) / width).cast("int") + F.lit(1)
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    counts = values.groupBy(b.alias("bin")).agg(F.sum("held").alias("n"))
    bin_lo = F.when(hi == lo, lo).otherwise(lo + (F.col("bin") - F.lit(1)) * width)
    bin_hi = F.when(hi == lo, lo).otherwise(lo + F.col("bin") * width)
    return counts.select(
        F.col("bin").cast("int").alias("bin"),
        bin_lo.cast("double").alias("bin_lo"),
        bin_hi.cast("double").alias("bin_hi"),
        "n",
    )


def score_distribution(scored: DataFrame) -> DataFrame:
    """Rows per propensity score that occurs."""
    return scored.groupBy(SCORE).agg(F.count(F.lit(1)).alias("n"))


def scored_report(scored: DataFrame, spec: ReportSpec = DEFAULT_REPORT) -> DataFrame:
    """Headline figures with per-segment counts, straight from scored rows."""
    score, value = F.col(SCORE), F.col(VALUE)
    whale = is_whale(value, score, spec.whales)
    seg = spec.segments
    return scored.agg(
        F.count(F.lit(1)).alias("abandonment_count"),
        _sum0(value).alias("revenue_at_risk"),
        _sum0(F.when(is_hot(score, seg), value)).alias("recoverable_revenue"),
        *[F.count_if(in_segment(score, label, seg)).alias(f"{label}_count") for label in seg.labels],
        F.count_if(whale).alias("whale_count"),
        _sum0(F.when(whale, value)).alias("whale_value"),
    )


def export_delay_by_day(rows: DataFrame, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Per UTC day of export, the delay from the end of a cart's window to its export, in seconds.

    The median and the 95th percentile are delays that occur: the smallest that 50%
    or 95% of the day's rows do not exceed. Rows are counted per delay, and a running
    count over whole seconds of delay finds the second that holds each percentile;
    only within it are single delays ranked. No task sorts the rows of a day.
    """
    delay = F.unix_micros("processed_at") - F.unix_micros(window_end("window_start", window.size_seconds))
    delays = (
        rows.select(utc_day("processed_at").alias("day"), delay.alias("delay"))
        .groupBy("day", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("second", F.floor(F.col("delay") / 1_000_000))
    )
    day = Window.partitionBy("day")
    running = day.orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = (
        delays.groupBy("day", "second")
        .agg(F.sum("n").alias("in_second"), F.max("delay").alias("longest"))
        .select(
            "day",
            "second",
            (F.sum("in_second").over(running) - F.col("in_second")).alias("before"),
            F.sum("in_second").over(day).alias("carts"),
            F.max("longest").over(day).alias("max_delay"),
        )
    )
    ranked = Window.partitionBy("day", "second").orderBy("delay")
    reached = F.col("before") + F.sum("n").over(ranked)

    def percentile(percent: int) -> Column:
        enough = F.col("reached") * 100 >= F.col("carts") * percent
        return F.min(F.when(enough, F.col("delay"))) / 1_000_000

    return (
        delays.join(seconds, ["day", "second"])
        .withColumn("reached", reached)
        .groupBy("day")
        .agg(
            F.max("carts").alias("carts"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            (F.max("max_delay") / 1_000_000).alias("max_delay"),
        )
    )


def revenue_by_day(rows: DataFrame, segments: Segments = Segments()) -> DataFrame:
    """Per day, the carts, the files they come from, and their total and hot-segment value."""
    value = F.col(VALUE)
    per_file = rows.groupBy("day", "path").agg(
        F.count(F.lit(1)).alias("n"),
        _sum0(value).alias("value"),
        _sum0(F.when(is_hot(F.col(SCORE), segments), value)).alias("hot_value"),
    )
    return per_file.groupBy("day").agg(
        F.sum("n").alias("carts"),
        F.count(F.lit(1)).alias("file_count"),
        F.sum("value").alias("revenue_at_risk"),
        F.sum("hot_value").alias("recoverable_revenue"),
    )


def dashboard_tables(
    rows: DataFrame, *, now: _dt.datetime = REPORT_NOW, spec: ReportSpec = DEFAULT_REPORT
) -> dict[str, DataFrame]:
    """Every table the dashboard shows, keyed by name, over the same scored rows.

    Each value is a lazy DataFrame; callers that show several of them may
    persist ``rows`` first so the export files are read once.
    """
    return {
        "headline": headline_figures(rows, now=now, spec=spec),
        "segment_counts": segment_counts(rows, spec.segments),
        "engagement_points": engagement_points(rows),
        "throughput_by_second": throughput_by_second(rows),
        "whale_summary": whale_summary(rows, spec.whales),
        "rank_whales": rank_whales(rows, spec.whales),
        "hot_carts": hot_carts(rows, spec.segments),
        "cart_value_histogram": cart_value_histogram(rows, spec.histogram_bins),
    }
