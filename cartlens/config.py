"""Parameters of the detection, scoring and report jobs.

Every default is the value the shop's production jobs use; callers override
them per run by passing another instance.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

TOPIC = "clickstream"

# Event types the window features count; the comparison is exact text.
CART = "cart"
VIEW = "view"
PURCHASE = "purchase"

# The nine fields of one event-log line, in log order.
LOG_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# The seven payload fields the detector and scorer parse from a message.
MESSAGE_FIELDS = (
    "event_time",
    "event_type",
    "product_id",
    "category_code",
    "user_id",
    "user_session",
    "price",
)

# Columns of one scored-cart export line, in file order.
EXPORT_COLUMNS = (
    "window_start",
    "user_id",
    "user_session",
    "cart_count",
    "view_count",
    "total_cart_value",
    "propensity_score",
    "processed_at",
)


@dataclass(frozen=True)
class WindowSpec:
    """Tumbling event-time windows (5 minutes) and the lateness a stream tolerates (10 minutes)."""

    size_seconds: int = 300
    watermark_seconds: int = 600

    @property
    def size(self) -> str:
        return f"{self.size_seconds} seconds"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_seconds} seconds"


@dataclass(frozen=True)
class Tier:
    """Points for a feature value inside [low, high]; None leaves a side open."""

    points: int
    low: float | None = None
    high: float | None = None


@dataclass(frozen=True)
class ScoreRules:
    """Propensity points: a base, one tier per feature, then a clamp.

    Tiers of one feature are tried in order and the first match wins, so they
    behave like a CASE expression.
    """

    base: int = 40
    # Unrounded cart value: 1000 or more earns 35, 500 up to 1000 earns 15.
    value_tiers: tuple[Tier, ...] = (Tier(35, low=1000), Tier(15, low=500))
    # More than one cart event earns 15.
    cart_tiers: tuple[Tier, ...] = (Tier(15, low=2),)
    # 5 to 20 views earn 10, more than 20 cost 10.
    view_tiers: tuple[Tier, ...] = (Tier(10, low=5, high=20), Tier(-10, low=21))
    floor: int = 5
    ceiling: int = 99


@dataclass(frozen=True)
class Segments:
    """Right-closed score bands: (0, 50] cold, (50, 75] warm, (75, 100] hot."""

    edges: tuple[int, ...] = (0, 50, 75, 100)
    labels: tuple[str, ...] = ("cold", "warm", "hot")
    hot: str = "hot"


@dataclass(frozen=True)
class Whales:
    """High-value carts: both bounds inclusive."""

    min_value: float = 500.0
    min_score: int = 75


@dataclass(frozen=True)
class ReportSpec:
    """Dashboard parameters."""

    latest_files: int | None = 100
    histogram_bins: int = 50
    segments: Segments = field(default_factory=Segments)
    whales: Whales = field(default_factory=Whales)


# Clock used by the backfill reports so that their figures are reproducible.
REPORT_NOW = _dt.datetime(2024, 4, 1, 0, 30, tzinfo=_dt.timezone.utc)

# Split between the two runs of the restart scenario.
RESTART_SPLIT = _dt.datetime(2024, 3, 16, 0, 0, tzinfo=_dt.timezone.utc)

# The producer's load test sends this many lines.
PRODUCER_LIMIT = 1_000_000

# Producer batching: 64 KiB batches, 5 ms linger, gzip.
PRODUCER_KAFKA_OPTIONS = {
    "kafka.batch.size": "65536",
    "kafka.linger.ms": "5",
    "kafka.compression.type": "gzip",
}

DEFAULT_WINDOW = WindowSpec()
DEFAULT_RULES = ScoreRules()
DEFAULT_REPORT = ReportSpec()
