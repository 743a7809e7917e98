"""What became of abandoned carts: which were bought later, and which products stay behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import CART, DEFAULT_RULES, DEFAULT_WINDOW, PURCHASE, ScoreRules, WindowSpec
from cartlens.functions.money import round_money
from cartlens.functions.scoring import propensity_score
from cartlens.functions.time import window_start_of
from cartlens.operators.windows import GROUP_KEYS, is_abandoned, window_features


def cart_outcomes(
    events: DataFrame, *, rules: ScoreRules = DEFAULT_RULES, window: WindowSpec = DEFAULT_WINDOW
) -> DataFrame:
    """Scored abandoned carts of named users, and whether the user bought anything later.

    One row per user, window and score: ``carts``, their ``value`` (null when no
    cart has one) and ``converted``. A purchase counts from the start of the cart's
    window on, in any session and of any product. Users without an id are left out.

    The events are read once. Carts are summed per window before they meet their
    user's last purchase, so a busy user brings a row per window and score at most.
    """
    named = events.where(F.col("user_id") != F.lit(""))
    bought = F.max(F.when(F.col("event_type") == F.lit(PURCHASE), F.col("event_ts")))
    features = window_features(named, window=window, more={"bought_at": bought})
    score = propensity_score("total_cart_value", "cart_count", "view_count", rules)
    per_window = (
        features.select(
            "user_id",
            "window_start",
            "bought_at",
            F.when(is_abandoned(), score).alias("propensity_score"),
            F.when(is_abandoned(), round_money("total_cart_value")).alias("value"),
        )
        .groupBy("user_id", "window_start", "propensity_score")
        .agg(
            F.count("propensity_score").alias("carts"),
            F.sum("value").alias("value"),
            F.max("bought_at").alias("bought_at"),
        )
    )
    last_purchase = F.max("bought_at").over(Window.partitionBy("user_id"))
    converted = F.coalesce(last_purchase >= F.col("window_start"), F.lit(False))
    return (
        per_window.withColumn("converted", converted)
        .where(F.col("carts") > 0)
        .select("user_id", "window_start", "propensity_score", "carts", "value", "converted")
    )


def score_conversion(outcomes: DataFrame) -> DataFrame:
    """Per score, the abandoned carts and how many of them a purchase followed."""
    converted = F.sum(F.when(F.col("converted"), F.col("carts")).otherwise(F.lit(0)))
    return (
        outcomes.groupBy("propensity_score")
        .agg(F.sum("carts").alias("carts"), converted.alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("carts"))
    )


def recovery_list(outcomes: DataFrame) -> DataFrame:
    """Users whose abandoned carts are still unbought, with their value and best score."""
    return (
        outcomes.where(~F.col("converted"))
        .groupBy("user_id")
        .agg(
            F.sum("carts").alias("open_carts"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("open_value"),
            F.max("propensity_score").alias("best_score"),
            F.max("window_start").alias("last_window_start"),
        )
    )


def abandoned_products(events: DataFrame, *, window: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """How often each product is put into a cart, how often it is left there, and its value.

    A cart event is abandoned when its window, user and session hold no purchase.
    Events are summed per group and product first; the groups' purchases then
    reach the products through a window over these sums, so the events are read once.
    """
    kind = F.col("event_type")
    in_cart = kind == F.lit(CART)
    group = ["window_start", *GROUP_KEYS]
    sums = (
        events.where(F.col("event_ts").isNotNull() & kind.isin(CART, PURCHASE))
        .withColumn("window_start", window_start_of("event_ts", window.size_seconds))
        .groupBy(*group, "product_id")
        .agg(
            F.count_if(in_cart).alias("carts"),
            F.count_if(~in_cart).alias("purchases"),
            F.sum(F.when(in_cart, F.col("price_value").cast("double"))).alias("value"),
        )
    )
    abandoned = F.sum("purchases").over(Window.partitionBy(*group)) == 0
    return (
        sums.withColumn("abandoned", abandoned)
        .where(F.col("carts") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("carts").alias("cart_count"),
            F.sum(F.when(F.col("abandoned"), F.col("carts")).otherwise(F.lit(0))).alias("abandoned_count"),
            F.coalesce(F.sum(F.when(F.col("abandoned"), F.col("value"))), F.lit(0.0)).alias("abandoned_value"),
        )
    )
