"""Propensity score, segments and whale test as Column expressions.

The rules are data (see :mod:`cartlens.config`), compiled here into ``CASE``
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_RULES, ScoreRules, Segments, Tier, Whales


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier_points(value: Column | str, tiers: Sequence[Tier]) -> Column:
    """Points of the first tier whose bounds hold ``value``; 0 when none does or it is null."""
    value = _col(value)
    expr = None
    for tier in tiers:
        cond = F.lit(True)
        if tier.low is not None:
            cond = cond & (value >= F.lit(tier.low))
        if tier.high is not None:
            cond = cond & (value <= F.lit(tier.high))
        expr = F.when(cond, F.lit(tier.points)) if expr is None else expr.when(cond, F.lit(tier.points))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def raw_score(
    value: Column | str,
    carts: Column | str,
    views: Column | str,
    rules: ScoreRules = DEFAULT_RULES,
) -> Column:
    """The unclamped score: base plus one tier from each feature. Never null."""
    return (
        F.lit(rules.base)
        + tier_points(value, rules.value_tiers)
        + tier_points(carts, rules.cart_tiers)
        + tier_points(views, rules.view_tiers)
    )


def clamp(x: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def propensity_score(
    value: Column | str,
    carts: Column | str,
    views: Column | str,
    rules: ScoreRules = DEFAULT_RULES,
) -> Column:
    """The clamped score as an int, from the unrounded cart value."""
    return clamp(raw_score(value, carts, views, rules), rules.floor, rules.ceiling).cast("int")


def segment(score: Column | str, segments: Segments = Segments()) -> Column:
    """Label from right-closed bands; null for a score outside every band."""
    score = _col(score)
    expr = None
    edges = segments.edges
    for i, label in enumerate(segments.labels):
        cond = (score > F.lit(edges[i])) & (score <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def in_segment(score: Column | str, label: str, segments: Segments = Segments()) -> Column:
    """True when ``score`` falls in the band named ``label``; null for a null score."""
    score = _col(score)
    i = segments.labels.index(label)
    return (score > F.lit(segments.edges[i])) & (score <= F.lit(segments.edges[i + 1]))


def is_hot(score: Column | str, segments: Segments = Segments()) -> Column:
    return in_segment(score, segments.hot, segments)


def is_whale(value: Column | str, score: Column | str, whales: Whales = Whales()) -> Column:
    """High value and high score, both inclusive; a null value is never a whale."""
    return (_col(value) >= F.lit(whales.min_value)) & (_col(score) >= F.lit(whales.min_score))
