"""Threshold, null and bad-input cases of detection and scoring, from messages built here.

Each case is one user and session; events are at 2024-01-01 10:01:00 UTC unless
a time is given. The messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cartlens.functions.scoring import is_whale, segment
from cartlens.operators import scoring
from cartlens.schemas import TOPIC_RECORD
from cartlens.sources.topic import parse_messages

T0 = "2024-01-01 10:01:00 UTC"


def cart(price, at=T0, kind="cart"):
    return {"event_time": at, "event_type": kind, "price": price}


def view(n):
    return [{"event_time": T0, "event_type": "view", "price": "1.00"} for _ in range(n)]


def purchase(at=T0):
    return {"event_time": at, "event_type": "purchase", "price": "1.00"}


# case: (events, expected (carts, views, value, score, segment, whale) or None for no row)
CASES = {
    "base": ([cart("10.00")], (1, 0, 10.0, 40, "cold", False)),
    "views_only": (view(3), None),
    "bought": ([cart("600.00"), purchase()], None),
    "bought_first": ([purchase("2024-01-01 10:00:00 UTC"), cart("600.00")], None),
    "bought_next_window": (
        [cart("600.00", "2024-01-01 10:04:59 UTC"), purchase("2024-01-01 10:05:00 UTC")],
        (1, 0, 600.0, 55, "warm", False),
    ),
    "removed": ([cart("20.00"), cart("20.00", kind="remove_from_cart")], (1, 0, 20.0, 40, "cold", False)),
    "below_500": ([cart("499.99")], (1, 0, 499.99, 40, "cold", False)),
    "at_500": ([cart("500.00")], (1, 0, 500.0, 55, "warm", False)),
    "below_1000": ([cart("999.99")], (1, 0, 999.99, 55, "warm", False)),
    "at_1000": ([cart("1000.00")], (1, 0, 1000.0, 75, "warm", True)),
    "views_4": ([cart("10.00"), *view(4)], (1, 4, 10.0, 40, "cold", False)),
    "views_5": ([cart("10.00"), *view(5)], (1, 5, 10.0, 50, "cold", False)),
    "views_20": ([cart("10.00"), *view(20)], (1, 20, 10.0, 50, "cold", False)),
    "views_21": ([cart("10.00"), *view(21)], (1, 21, 10.0, 30, "cold", False)),
    "whale_at_500": ([cart("250.00"), cart("250.00"), *view(5)], (2, 5, 500.0, 80, "hot", True)),
    "clamped": ([cart("600.00"), cart("600.00"), *view(5)], (2, 5, 1200.0, 99, "hot", True)),
    "float_edge": ([cart("333.33"), cart("166.67")], (2, 0, 500.0, 55, "warm", False)),
    "empty_price": ([cart("")], (1, 0, None, 40, "cold", False)),
    "bad_price_and_view": ([cart("abc"), *view(1)], (1, 1, 0.0, 40, "cold", False)),
    "wrong_case": ([cart("10.00", kind="CART")], None),
    "bad_time": ([cart("10.00", at="junk")], None),
    "impossible_date": ([cart("10.00", at="2024-02-30 10:00:00 UTC")], None),
    "iso_zulu": ([cart("10.00", at="2024-01-01T10:01:00Z")], (1, 0, 10.0, 40, "cold", False)),
    "spaced_price": ([cart(" 12.50 ")], (1, 0, 12.5, 40, "cold", False)),
    "tab_price": ([cart("\t12.50")], (1, 0, 12.5, 40, "cold", False)),
    "offset_zone": ([cart("10.00", at="2024-01-01T11:01:00+01:00")], (1, 0, 10.0, 40, "cold", False)),
    "hour_offset": ([cart("10.00", at="2024-01-01T11:01:00+01")], (1, 0, 10.0, 40, "cold", False)),
    "compact_offset": ([cart("10.00", at="2024-01-01 09:01:00.5-0100")], (1, 0, 10.0, 40, "cold", False)),
    "dollar_price": ([cart("$19.99"), *view(1)], (1, 1, 0.0, 40, "cold", False)),
}


def _records(spark, extra=()):
    rows, offset = [], 0
    stamp = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    for case, (events, _) in CASES.items():
        for event in events:
            body = {"user_id": case, "user_session": f"{case}-s", "product_id": "1", **event}
            rows.append((None, json.dumps(body).encode(), "clickstream", 0, offset, stamp, 0))
            offset += 1
    for value in extra:
        rows.append((None, value, "clickstream", 1, offset, stamp, 0))
        offset += 1
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.fixture(scope="module")
def scored(spark):
    extra = [
        b"ping",
        b'{"event_time": "2024-01-01 10:01:00 UTC", "event_type": "cart", "price": "5',
        None,
        json.dumps(
            {"event_time": T0, "event_type": "cart", "price": "7.00", "user_id": "extra",
             "user_session": "extra-s", "source": "app", "debug_trace": "x" * 3000}
        ).encode(),
        json.dumps({"event_time": T0, "event_type": "cart", "price": "8.00", "user_id": "nosession",
                    "user_session": None}).encode(),
    ]
    events = parse_messages(_records(spark, extra))
    df = scoring.score_abandonment(events).withColumn("segment", segment("propensity_score"))
    df = df.withColumn("whale", F.coalesce(is_whale("total_cart_value", "propensity_score"), F.lit(False)))
    return {r.user_id: r for r in df.collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(scored, case):
    expected = CASES[case][1]
    if expected is None:
        assert case not in scored
        return
    row = scored[case]
    got = (row.cart_count, row.view_count, row.total_cart_value, row.propensity_score, row.segment, row.whale)
    assert got == expected


def test_offset_times_land_in_the_utc_window(scored):
    assert scored["offset_zone"].window_start == scored["base"].window_start
    assert scored["compact_offset"].window_start == scored["base"].window_start
    assert scored["hour_offset"].window_start == scored["base"].window_start


def test_bad_messages_give_no_row_and_extras_are_ignored(scored):
    assert scored["extra"].total_cart_value == 7.0
    assert scored["nosession"].user_session is None
    known = set(CASES) | {"extra", "nosession"}
    assert set(scored) <= known


def test_exact_money_lifts_the_float_edge(spark):
    from cartlens.functions.money import price_cents

    events = parse_messages(_records(spark)).withColumn("price_cents", price_cents("price"))
    rows = {r.user_id: r for r in scoring.score_abandonment(events, exact_money=True).collect()}
    assert str(rows["float_edge"].total_cart_value) == "500.00"
    assert rows["float_edge"].propensity_score == 70
    assert rows["empty_price"].total_cart_value is None


def test_custom_rules_reach_the_lower_clamp(spark):
    from cartlens.config import ScoreRules, Tier

    rules = ScoreRules(base=0, view_tiers=(Tier(-50, low=21),))
    events = parse_messages(_records(spark))
    rows = {r.user_id: r for r in scoring.score_abandonment(events, rules=rules).collect()}
    assert rows["views_21"].propensity_score == 5
    assert rows["clamped"].propensity_score == 50


def test_ansi_mode_does_not_fail_on_bad_text(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            events = parse_messages(_records(spark, [b"ping"]))
            assert scoring.score_abandonment(events).count() == sum(
                1 for _, exp in CASES.values() if exp is not None
            )
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_batch_plan_has_one_exchange_and_no_python(spark):
    events = parse_messages(_records(spark))
    plan = scoring.score_abandonment(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_window_size_is_a_parameter(spark):
    from cartlens.config import WindowSpec
    from cartlens.operators.windows import window_features

    bodies = [
        {"event_time": "2024-01-01 10:01:00 UTC", "event_type": "cart", "user_id": "w", "user_session": "w", "price": "1"},
        {"event_time": "2024-01-01 10:07:00 UTC", "event_type": "cart", "user_id": "w", "user_session": "w", "price": "2"},
    ]
    stamp = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(None, json.dumps(b).encode(), "clickstream", 0, i, stamp, 0) for i, b in enumerate(bodies)]
    events = parse_messages(spark.createDataFrame(rows, TOPIC_RECORD))
    five = window_features(events).collect()
    ten = window_features(events, window=WindowSpec(size_seconds=600, watermark_seconds=300)).collect()
    assert sorted(r.cart_count for r in five) == [1, 1]
    assert [(r.cart_count, r.total_cart_value) for r in ten] == [(2, 3.0)]
    assert ten[0].window_end - ten[0].window_start == dt.timedelta(minutes=10)
