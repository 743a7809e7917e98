"""Visits, reminders, outcomes, funnels, prices and daily summaries against SQL and exact counts.

All messages are those of the stored tables or made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cartlens.operators import propensity, summaries
from cartlens.plans import (
    event_log,
    event_log_sql,
    exports,
    exports_sql,
    tables,
    topic,
    topic_sql,
)
from cartlens.schemas import TOPIC_RECORD
from cartlens.sources.topic import parse_messages
from tests.compare import assert_same
from tests.conftest import duck, scale_dir


def log_loss(rows: list, chance) -> float:
    return -sum(math.log(chance(r) if r.bought else 1 - chance(r)) for r in rows) / len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_learned_probabilities_beat_the_usual_share(spark, scale):
    folder = scale_dir(scale)
    found = topic.learned_propensity(spark, folder)
    columns = [c for c in found.columns if c != "purchase_probability"]
    assert_same(found, duck(folder), topic_sql.FOLLOWED_WITHIN_A_DAY_SQL, columns=columns)
    rows = found.collect()
    assert all(0 < r.purchase_probability < 1 for r in rows)
    latest = parse_messages(tables.topic_messages(spark, folder)).agg(F.max("event_ts")).first()[0]
    day, window = dt.timedelta(days=1), dt.timedelta(minutes=5)
    learnt = [r for r in rows if r.window_start + window + day <= latest - 7 * day]
    judged = [r for r in rows if r.held_out and r.bought is not None]
    if min(len(learnt), len(judged)) >= 500:
        share = sum(r.bought for r in learnt) / len(learnt)
        assert log_loss(judged, lambda r: r.purchase_probability) < log_loss(judged, lambda r: share)
    else:
        assert scale != "sf0.1"


def test_without_purchases_the_probability_is_a_smoothed_share(spark):
    events = [(0, "cart", "a"), (60 * 24 * 20, "view", "a")]
    carts = propensity.described_carts(parse_messages(messages(spark, events, 0)))
    rows = propensity.learned_propensity(carts).collect()
    assert [(r.bought, r.held_out, round(r.purchase_probability, 4)) for r in rows] == [(False, False, 0.3333)]


def exact_spans(con, rows: str, value: str, days: int) -> dict:
    """Each day's values of the last ``days`` days, sorted."""
    found = con.sql(f"""WITH r AS ({rows}), days AS (SELECT DISTINCT day FROM r)
        SELECT d.day, list({value} ORDER BY {value}) FROM days d JOIN r ON r.day BETWEEN d.day - {days - 1} AND d.day
        GROUP BY d.day""").fetchall()
    return dict(found)


def test_active_shoppers_are_close_to_the_exact_counts(spark, sf001, duck001):
    rows = event_log_sql.LOG_EVENTS_CTE.strip() + """
        SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id FROM events WHERE event_ts IS NOT NULL AND user_id <> ''"""
    found = {r.day: r for r in event_log.active_shoppers(spark, sf001).collect()}
    for days, column in ((1, "shoppers_1_day"), (7, "shoppers_7_days"), (28, "shoppers_28_days")):
        exact = {day: len(set(users)) for day, users in exact_spans(duck001, rows, "user_id", days).items()}
        assert found.keys() == exact.keys()
        assert all(abs(found[day][column] - n) <= 0.05 * n for day, n in exact.items())


def test_cart_value_percentiles_keep_their_rank_error(spark, sf001, duck001):
    rows = f"""SELECT CAST(window_start AS DATE) AS day, total_cart_value AS v
        FROM ({exports_sql.COMMITTED_EXPORT_ROWS_SQL}) WHERE total_cart_value IS NOT NULL"""
    found = {r.day: r for r in exports.cart_value_percentiles(spark, sf001).collect()}
    for days in (7, 28):
        exact = exact_spans(duck001, rows, "v", days)
        assert found.keys() == exact.keys()
        for day, values in exact.items():
            n = len(values)
            assert found[day][f"carts_{days}_days"] == n
            for name, q in (("median", 0.5), ("p95", 0.95)):
                value = found[day][f"{name}_{days}_days"]
                assert sum(v <= value for v in values) >= (q - 0.01) * n
                assert sum(v < value for v in values) <= (q + 0.01) * n


def test_spans_reach_back_over_days_without_rows(spark):
    days = [(dt.date(2024, 3, d), f"u{d % 2}") for d in (1, 2, 9, 30)]
    events = spark.createDataFrame(days, "day date, user_id string").withColumn("event_ts", F.col("day").cast("timestamp"))
    found = summaries.active_shoppers(summaries.daily_shoppers(events)).orderBy("day").collect()
    assert [tuple(map(round, r[1:])) for r in found] == [(1, 1, 1), (1, 2, 2), (1, 1, 2), (1, 1, 2)]


def messages(spark, events: list[tuple], first: int):
    """Topic records of (minute, kind, user) events."""
    start = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows = []
    for i, (minute, kind, user) in enumerate(events):
        at = start + dt.timedelta(minutes=minute)
        body = {"event_time": f"{at:%Y-%m-%d %H:%M:%S} UTC", "event_type": kind, "user_id": user, "price": "5"}
        rows.append((None, bytearray(json.dumps(body).encode()), "t", 0, first + i, at, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)
