"""Column -> Column building blocks: parsing, money, scoring and segments."""

from cartlens.functions.money import export_double, price_cents, price_float, round_money
from cartlens.functions.scoring import (
    in_segment,
    is_hot,
    is_whale,
    propensity_score,
    raw_score,
    segment,
    tier_points,
)
from cartlens.functions.time import (
    parse_event_time,
    parse_export_time,
    second_of_minute,
    seconds_between,
    window_end,
    window_start_of,
)

__all__ = [
    "export_double",
    "in_segment",
    "is_hot",
    "is_whale",
    "parse_event_time",
    "parse_export_time",
    "price_cents",
    "price_float",
    "propensity_score",
    "raw_score",
    "round_money",
    "second_of_minute",
    "seconds_between",
    "segment",
    "tier_points",
    "window_end",
    "window_start_of",
]
