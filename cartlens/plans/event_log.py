"""Jobs over the raw shop event log: reading it, producing the topic, backfills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cartlens.config import DEFAULT_RULES, PRODUCER_LIMIT, ScoreRules
from cartlens.functions.money import price_cents, price_float
from cartlens.functions.time import parse_event_time
from cartlens.operators import audit, journeys, report, scoring, summaries, windows
from cartlens.operators.ordering import first_by_key
from cartlens.plans.tables import record_side_table, shop_events
from cartlens.sources.event_log import encode_messages, message_body
from cartlens.sources.sinks import publish_to_kafka, write_side_table
from cartlens.sources.event_log import scan_event_log as _scan


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log as text rows, one per line, with empty fields as empty strings."""
    return _scan(shop_events(spark, data_dir))


def head_event_log(spark: SparkSession, data_dir: str, limit: int | None = PRODUCER_LIMIT) -> DataFrame:
    """The first ``limit`` lines in log order, unchanged; every line when ``limit`` is None."""
    return first_by_key(shop_events(spark, data_dir), "log_line", limit)


def log_events(log: DataFrame) -> DataFrame:
    """Log lines as events: null fields read as ``""``, typed time and price."""
    return (
        _scan(log)
        .withColumn("event_ts", parse_event_time("event_time"))
        .withColumn("price_value", price_float("price"))
    )


def detect_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abandoned carts straight from the event log, with no topic in between."""
    return windows.detect_abandonment(log_events(shop_events(spark, data_dir)))


def score_event_log(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Scored abandoned carts of the event log, with the scorer's rules."""
    return scoring.score_abandonment(log_events(shop_events(spark, data_dir)), rules=rules, now=now)


def event_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures and segment counts from scoring the event log, with no topic in between.

    Set beside the topic's figures, it shows what the topic lost or doubled.
    """
    return report.scored_report(score_event_log(spark, data_dir))


def quarantine_bad_log_lines(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Lines whose time is unusable, written to ``table`` instead of lost."""
    return record_side_table(audit.quarantine_log_lines(shop_events(spark, data_dir)), "bad-lines", table)


def shopping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the products that shoppers see each day, how many reach the cart, and are bought?"""
    return journeys.shopping_funnel(log_events(shop_events(spark, data_dir)))


def price_since_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did a product's price change between a shopper's last view and the cart, and was it left there?"""
    events = log_events(shop_events(spark, data_dir)).withColumn("price_cents", price_cents("price"))
    return journeys.price_since_view(events)


def active_shoppers(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Daily, weekly and four-weekly shoppers, from daily summaries written to ``table``."""
    days = summaries.daily_shoppers(log_events(shop_events(spark, data_dir)))
    return summaries.active_shoppers(record_side_table(days, "daily-shoppers", table))


def publish_event_log(
    spark: SparkSession, data_dir: str, limit: int | None = PRODUCER_LIMIT
) -> DataFrame:
    """The producer's messages for the first ``limit`` lines: (log_line, JSON value)."""
    return encode_messages(first_by_key(shop_events(spark, data_dir), "log_line", limit))


def publish_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields the consumer would read differently from what the producer sent; normally none.

    Every log line is encoded as the producer sends it and parsed back with
    the consumer's seven-field schema: (log_line, field, sent, received).
    """
    lines = _scan(shop_events(spark, data_dir)).withColumn("message", message_body())
    return audit.message_mismatches(lines)


def publish_full_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's messages for every line of the log."""
    return encode_messages(shop_events(spark, data_dir))


__all__ = [
    "active_shoppers",
    "detect_event_log",
    "event_log_report",
    "head_event_log",
    "log_events",
    "price_since_view",
    "publish_event_log",
    "publish_full_event_log",
    "publish_round_trip",
    "publish_to_kafka",
    "quarantine_bad_log_lines",
    "scan_event_log",
    "score_event_log",
    "shopping_funnel",
    "write_side_table",
]
