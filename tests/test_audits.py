"""The chunked late-event audit and the quarantines against brute force, on messages built here.

Arrival times, event times and payloads are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from cartlens.operators.audit import late_events, quarantine_messages
from cartlens.schemas import TOPIC_RECORD
from cartlens.sources.topic import parse_messages

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _messages(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows, clock = [], 0
    for offset in range(n):
        clock += rnd.randint(0, 90)
        lag = rnd.choice([0, 0, 0, 60, 900, 3600, -300])
        at = BASE + dt.timedelta(seconds=clock - lag)
        sent = BASE + dt.timedelta(seconds=clock // 120 * 120)
        kind = rnd.random()
        if kind < 0.05:
            value = b"ping"
        elif kind < 0.08:
            value = json.dumps({"event_time": "junk", "event_type": "view"}).encode()
        else:
            value = json.dumps({"event_time": at.strftime("%Y-%m-%d %H:%M:%S UTC"), "event_type": "view",
                                "user_id": "u", "user_session": "s", "price": "1.00"}).encode()
        rows.append((None, value, "clickstream", offset % 3, offset, sent, 0, at if kind >= 0.08 else None))
    return rows


def _brute(rows):
    ordered = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    latest, late = None, set()
    for r in ordered:
        ts = r[7]
        if ts is not None and latest is not None:
            start = BASE + dt.timedelta(seconds=((ts - BASE).total_seconds() // 300) * 300)
            if start + dt.timedelta(minutes=5) <= latest - dt.timedelta(minutes=10):
                late.add((r[3], r[4]))
        if ts is not None:
            latest = ts if latest is None else max(latest, ts)
    return late


@pytest.mark.parametrize("seed,chunks", [(1, 1), (2, 3), (3, 7), (4, 16)])
def test_late_events_match_a_sequential_scan(spark, seed, chunks):
    rows = _messages(seed)
    records = spark.createDataFrame([r[:7] for r in rows], TOPIC_RECORD)
    got = {(r.partition, r.offset) for r in late_events(parse_messages(records), chunks=chunks).collect()}
    assert got == _brute(rows)
    assert got


def test_quarantine_reasons(spark):
    rows = _messages(5)
    records = spark.createDataFrame([r[:7] for r in rows], TOPIC_RECORD)
    out = {(r.offset, r.reason) for r in quarantine_messages(parse_messages(records)).collect()}
    expected = {(r[4], "unparsed" if r[1] == b"ping" else "bad_time") for r in rows if r[7] is None}
    assert out == expected


def test_side_tables_record_quarantined_lines(spark, sf0001):
    import tempfile

    from cartlens.plans.event_log import quarantine_bad_log_lines
    from cartlens.sources.sinks import write_side_table

    path = tempfile.mkdtemp(prefix="cartlens-side-", dir="/tmp") + "/bad_lines"
    bad = quarantine_bad_log_lines(spark, sf0001)
    write_side_table(bad, path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, bad.collect()))


def test_chunked_jobs_do_not_depend_on_exchange_reuse(spark, sf001):
    """With exchange reuse and adaptive execution off, every step still sees the same pieces."""
    from cartlens.operators.ordering import first_by_key
    from cartlens.plans.tables import shop_events

    saved = {k: spark.conf.get(k) for k in ("spark.sql.exchange.reuse", "spark.sql.adaptive.enabled")}
    try:
        for k in saved:
            spark.conf.set(k, "false")
        rows = _messages(11, 3000)
        records = spark.createDataFrame([r[:7] for r in rows], TOPIC_RECORD)
        got = {(r.partition, r.offset) for r in late_events(parse_messages(records), chunks=6).collect()}
        assert got == _brute(rows)
        log = shop_events(spark, sf001)
        lines = sorted(r.log_line for r in log.select("log_line").collect())
        for k in (999, 5000):
            picked = sorted(r.log_line for r in first_by_key(log, "log_line", k, chunks=6).collect())
            assert picked == lines[:k]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_a_hot_group_and_a_hot_value_stay_exact(spark):
    """A third of the rows share one window, user and session, and a third share one value."""
    from pyspark.sql import functions as F

    from cartlens.operators.audit import redeliveries
    from cartlens.operators.windows import window_features

    n = 3000
    hot = json.dumps({"event_time": "2024-03-01 10:01:00 UTC", "event_type": "cart", "user_id": "crawler",
                      "user_session": "c-1", "price": "1.25"}).encode()
    rows = []
    for i in range(n):
        if i % 3 == 0:
            value = hot
        else:
            value = json.dumps({"event_time": f"2024-03-01 {10 + i % 12:02d}:{i % 60:02d}:00 UTC",
                                "event_type": "view", "user_id": f"u{i}", "user_session": f"s{i}"}).encode()
        rows.append((None, value, "clickstream", i % 4, i, BASE + dt.timedelta(seconds=i), 0))
    records = spark.createDataFrame(rows, TOPIC_RECORD).repartition(8)
    features = window_features(parse_messages(records)).where(F.col("user_id") == "crawler").collect()
    assert len(features) == 1
    assert features[0].cart_count == n // 3
    assert abs(features[0].total_cart_value - 1.25 * (n // 3)) < 1e-6
    copies = {r.value: r.copies for r in redeliveries(records).collect()}
    assert copies == {hot.decode(): n // 3}
