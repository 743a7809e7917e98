"""Backfill jobs over the clickstream topic: parse, window, detect, score, audit.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame. The detection and scoring jobs are one scan, one partial
aggregate and one shuffle on (window, user, session).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_RULES, ScoreRules
from cartlens.functions.money import price_cents
from cartlens.operators import audit, outcomes, propensity, report, scoring, windows
from cartlens.operators.lineage import cut_lineage
from cartlens.plans.tables import record_side_table, topic_messages
from cartlens.sources.sinks import write_side_table
from cartlens.sources.topic import PARSED_COLUMNS
from cartlens.sources.topic import parse_messages as _parse
from cartlens.streaming.jobs import shared_folder

# What scoring, the quarantine and the late-event audit need of a parsed message.
ACCOUNTED_COLUMNS = (
    "partition",
    "offset",
    "timestamp",
    "raw",
    "parsed",
    "event_type",
    "user_id",
    "user_session",
    "event_ts",
    "price_value",
)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message with its payload fields, ``event_ts`` and ``price_value``."""
    return _parse(topic_messages(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message, identified by (partition, offset), with typed time and price."""
    return parsed_events(spark, data_dir).select(*PARSED_COLUMNS)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts, views, purchases and cart value per 5-minute window, user and session."""
    return windows.window_features(parsed_events(spark, data_dir))


def detect_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where a session added to cart and bought nothing, over the whole topic."""
    return windows.detect_abandonment(parsed_events(spark, data_dir))


def score_abandonment(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ScoreRules = DEFAULT_RULES,
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Every abandoned cart in the topic, scored as the scorer exports it."""
    return scoring.score_abandonment(parsed_events(spark, data_dir), rules=rules, now=now)


def score_abandonment_exact_money(
    spark: SparkSession, data_dir: str, *, now: _dt.datetime | None = None
) -> DataFrame:
    """The scoring with prices as exact cents, so value tiers carry no float error."""
    events = parsed_events(spark, data_dir).withColumn("price_cents", price_cents("price"))
    return scoring.score_abandonment(events, now=now, exact_money=True)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many abandoned carts earn each propensity score."""
    return report.score_distribution(score_abandonment(spark, data_dir))


def score_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures straight from a batch scoring of the topic."""
    return report.scored_report(score_abandonment(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Messages that can never count toward a window, with the reason, written to ``table``."""
    return record_side_table(audit.quarantine_messages(parsed_events(spark, data_dir)), "quarantined", table)


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values delivered more than once, which the jobs count once per copy."""
    return audit.redeliveries(topic_messages(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Messages a 10-minute watermark discards as late, in arrival order, written to ``table``."""
    return record_side_table(audit.late_events(parsed_events(spark, data_dir)), "late", table)


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored carts to withdraw and to add for the events that came too late for the stream."""
    return audit.late_corrections(parsed_events(spark, data_dir))


def score_with_side_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score the topic, record what cannot count, and say what became of each day's messages.

    Writes the tables ``scored``, ``quarantined`` and ``late`` to ``folder`` (a new
    shared one by default). Messages are parsed once, into the table ``events``.
    """
    target = folder or shared_folder(spark, "backfill")
    parsed = parsed_events(spark, data_dir)
    raw = F.when(F.col("event_ts").isNull(), F.col("raw")).alias("raw")
    kept = [raw if name == "raw" else name for name in ACCOUNTED_COLUMNS]
    write_side_table(parsed.select(*kept), f"{target}/events")
    events = spark.read.parquet(f"{target}/events")
    write_side_table(scoring.score_abandonment(events), f"{target}/scored")
    write_side_table(audit.quarantine_messages(events), f"{target}/quarantined")
    late = cut_lineage(audit.late_arrivals(events))
    write_side_table(late.drop("timestamp"), f"{target}/late")
    return audit.message_account(events, late)


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are put into carts and left there, how often and for what value?"""
    return outcomes.abandoned_products(parsed_events(spark, data_dir))


def learned_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is a purchase within a day of each abandoned cart, by what past carts led to?"""
    return propensity.learned_propensity(propensity.described_carts(parsed_events(spark, data_dir)))


def score_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the abandoned carts at each score did their user buy something after?"""
    return outcomes.score_conversion(outcomes.cart_outcomes(parsed_events(spark, data_dir)))


def recovery_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose abandoned carts are still unbought, and what are they worth?"""
    return outcomes.recovery_list(outcomes.cart_outcomes(parsed_events(spark, data_dir)))


__all__ = [
    "abandoned_products",
    "detect_abandonment",
    "late_event_audit",
    "late_event_corrections",
    "learned_propensity",
    "parse_messages",
    "parsed_events",
    "quarantine_bad_messages",
    "recovery_list",
    "redelivery_audit",
    "score_abandonment",
    "score_abandonment_exact_money",
    "score_and_report",
    "score_conversion",
    "score_distribution",
    "score_with_side_tables",
    "window_features",
    "write_side_table",
]
