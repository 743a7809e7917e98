"""Invariants of the report and detection, over generated inputs (values made up by Hypothesis)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlens.operators import report, windows
from cartlens.schemas import BINARY_FILE, TOPIC_RECORD
from cartlens.sources import exports as ex
from cartlens.sources.topic import parse_messages

HEADER = "window_start,user_id,user_session,cart_count,view_count,total_cart_value,propensity_score,processed_at"
T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

row_strategy = st.tuples(
    st.one_of(st.none(), st.decimals(min_value=0, max_value=5000, places=2)),
    st.integers(min_value=-5, max_value=105),
    st.integers(min_value=0, max_value=59),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _files(spark, rows):
    lines = [
        f"2024-03-01T10:00:00.000Z,u{i},s{i},1,1,{'' if v is None else v},{score},2024-03-01T10:00:{sec:02d}.000Z"
        for i, (v, score, sec) in enumerate(rows)
    ]
    body = "\n".join([HEADER, *lines]).encode()
    return spark.createDataFrame([("/x/a.csv", T0, len(body), body)], BINARY_FILE)


@SETTINGS
@given(st.lists(row_strategy, min_size=0, max_size=40))
def test_report_invariants(spark, rows):
    scanned = ex.scan_exports(_files(spark, rows))
    values = [float(v) for v, _, _ in rows if v is not None]
    in_band = sum(1 for _, s, _ in rows if 0 < s <= 100)
    seg = report.segment_counts(scanned).collect()
    assert sum(r.n for r in seg) == in_band
    hist = report.cart_value_histogram(scanned).collect()
    assert sum(r.n for r in hist) == len(values)
    assert all(1 <= r.bin <= 50 for r in hist)
    figures = report.headline_figures(scanned).collect()[0]
    assert figures.abandonment_count == len(rows)
    assert figures.recoverable_revenue <= figures.revenue_at_risk + 1e-6
    assert figures.whale_value <= figures.revenue_at_risk + 1e-6
    secs = report.throughput_by_second(scanned).collect()
    assert sum(r.n for r in secs) == len(rows)


event_strategy = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from(["cart", "view", "purchase", "remove_from_cart", "Cart"]),
    st.integers(min_value=0, max_value=1200),
    st.sampled_from(["10.00", "250.50", "", "abc", "999.99"]),
)


def _records(spark, events):
    base = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
    rows = []
    for offset, (user, kind, secs, price) in enumerate(events):
        at = (base + dt.timedelta(seconds=secs)).strftime("%Y-%m-%d %H:%M:%S UTC")
        body = {"event_time": at, "event_type": kind, "user_id": user, "user_session": f"{user}-1", "price": price}
        rows.append((None, json.dumps(body).encode(), "clickstream", 0, offset, base, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD)


@SETTINGS
@given(st.lists(event_strategy, min_size=1, max_size=30), st.randoms())
def test_detection_ignores_row_order(spark, events, rnd):
    shuffled = list(events)
    rnd.shuffle(shuffled)
    first = windows.window_features(parse_messages(_records(spark, events))).collect()
    second = windows.window_features(parse_messages(_records(spark, shuffled))).collect()

    def key(rows):
        return sorted(
            (r.window_start, r.user_id, r.cart_count, r.view_count, r.purchase_count,
             None if r.total_cart_value is None else round(r.total_cart_value, 6))
            for r in rows
        )

    assert key(first) == key(second)
    brute: dict = {}
    for user, kind, secs, _ in events:
        g = brute.setdefault((secs // 300, user), [0, 0])
        g[0] += kind == "cart"
        g[1] += kind == "purchase"
    abandoned = {k for k, (c, p) in brute.items() if c >= 1 and p == 0}
    got = windows.detect_abandonment(parse_messages(_records(spark, events))).collect()
    base = dt.datetime(2024, 1, 1, 10, 0)
    assert {((r.window_start - base).seconds // 300, r.user_id) for r in got} == abandoned


def test_csv_log_reader_keeps_text(spark):
    from cartlens.sources.event_log import read_event_log_csv, scan_event_log

    folder = tempfile.mkdtemp(prefix="cartlens-log-", dir="/tmp")
    path = os.path.join(folder, "log.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n")
        f.write('2024-03-01 00:00:01 UTC,view,1,2,"a,b",Brand,12.50,u1,s1\n')
        f.write("2024-03-01 00:00:02 UTC, Cart ,1,2,,,,u2,\n")
    rows = scan_event_log(read_event_log_csv(spark, path)).orderBy("log_line").collect()
    assert [r.category_code for r in rows] == ["a,b", ""]
    assert rows[1].event_type == " Cart "
    assert rows[1].user_session == "" and rows[1].price == ""
    assert rows[0].log_line < rows[1].log_line


def test_csv_log_columns_are_taken_by_header_name(spark):
    from cartlens.sources.event_log import read_event_log_csv, scan_event_log

    folder = tempfile.mkdtemp(prefix="cartlens-log-", dir="/tmp")
    path = os.path.join(folder, "log.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("user_id,event_type,event_time,extra,price,user_session,product_id\n")
        f.write("u1,cart,2024-03-01 00:00:01 UTC,x,12.50,s1,7\n")
    row = scan_event_log(read_event_log_csv(spark, path)).collect()[0]
    assert (row.user_id, row.event_type, row.price, row.user_session) == ("u1", "cart", "12.50", "s1")
    assert row.event_time == "2024-03-01 00:00:01 UTC"
    assert row.brand == "" and row.category_code == ""
