"""Scoring abandoned windows with the propensity rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_RULES, DEFAULT_WINDOW, ScoreRules, WindowSpec
from cartlens.functions.money import MONEY, round_money
from cartlens.functions.scoring import propensity_score
from cartlens.operators.windows import GROUP_KEYS, filter_abandoned, window_features

SCORED_COLUMNS = (
    "window_start",
    *GROUP_KEYS,
    "cart_count",
    "view_count",
    "total_cart_value",
    "propensity_score",
    "processed_at",
)


def processing_time(now: _dt.datetime | None = None) -> Column:
    """The run's processing time: ``now`` when given, else the clock.

    ``current_timestamp()`` is one value per query, and per micro-batch in a
    stream.
    """
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def score_features(
    features: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    now: _dt.datetime | None = None,
    exact_money: bool = False,
) -> DataFrame:
    """Score abandoned features and shape them as the scorer's export.

    The score uses the unrounded cart value; the exported value is rounded
    to cents afterwards. Exact sums need no rounding; one too large for the
    export type becomes null rather than failing the job under ANSI mode.
    """
    value = F.col("total_cart_value")
    exported = value.try_cast(MONEY) if exact_money else round_money(value)
    return features.select(
        "window_start",
        *GROUP_KEYS,
        "cart_count",
        "view_count",
        exported.alias("total_cart_value"),
        propensity_score(value, "cart_count", "view_count", rules).alias("propensity_score"),
        processing_time(now).alias("processed_at"),
    )


def score_abandonment(
    events: DataFrame,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    window: WindowSpec = DEFAULT_WINDOW,
    now: _dt.datetime | None = None,
    watermark: bool = False,
    exact_money: bool = False,
) -> DataFrame:
    """Find abandoned carts and score them in one pass over ``events``.

    With ``exact_money`` the cart value sums ``price_cents`` (exact decimals)
    instead of single-precision ``price_value``.
    """
    if exact_money:
        features = window_features(
            events, value_col="price_cents", value_type=MONEY, window=window, watermark=watermark
        )
    else:
        features = window_features(events, window=window, watermark=watermark)
    return score_features(filter_abandoned(features), rules=rules, now=now, exact_money=exact_money)
