"""Watermark emission, late rows and restart, one topic file per micro-batch.

Every event is a cart of its own user; the messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from cartlens.schemas import ABANDONED
from cartlens.sources.topic import stream_topic_dump
from cartlens.streaming import jobs

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# One list of (user, HH:MM) per micro-batch; the last batch has no data.
BATCHES = [
    [("a", "10:01")],
    [("b", "10:15")],
    [("a", "10:02"), ("c", "10:06")],
    [("a", "10:03"), ("d", "10:04")],
    [("e", "10:32")],
    [("e", "10:31")],
    [("f", "10:21")],
    [("g", "10:50")],
]

EXPECTED = {("a", "10:00", 2), ("b", "10:15", 1), ("c", "10:05", 1), ("e", "10:30", 2), ("f", "10:20", 1)}

_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def _write_batch(folder: str, index: int, events, first_offset: int) -> None:
    values = [
        json.dumps(
            {"event_time": f"2024-01-01 {hhmm}:00 UTC", "event_type": "cart", "user_id": user,
             "user_session": f"{user}-1", "price": "10.00"}
        ).encode()
        for user, hhmm in events
    ]
    n = len(values)
    table = pa.table(
        {
            "key": [None] * n,
            "value": values,
            "topic": ["clickstream"] * n,
            "partition": [0] * n,
            "offset": list(range(first_offset, first_offset + n)),
            "timestamp": [DAY] * n,
            "timestampType": [0] * n,
        },
        schema=_SCHEMA,
    )
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


def _emitted(spark, out):
    rows = jobs.read_csv_output(spark, out, ABANDONED).collect()
    return {(r.user_id, r.window_start.strftime("%H:%M"), r.cart_count) for r in rows}


def _run(spark, source, out, checkpoint):
    records = stream_topic_dump(spark, source, max_files_per_trigger=1)
    query = jobs.start_detector(records, out, checkpoint, available_now=True)
    query.awaitTermination()
    return query


def test_emission_sequence(spark):
    base = tempfile.mkdtemp(prefix="cartlens-stream-", dir="/tmp")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    offset = 0
    for i, events in enumerate(BATCHES):
        _write_batch(source, i, events, offset)
        offset += len(events)
    query = _run(spark, source, f"{base}/out", f"{base}/ck")
    assert _emitted(spark, f"{base}/out") == EXPECTED
    drops = jobs.watermark_drops(query)
    assert sum(n for _, _, n in drops) == 2
    assert [n for _, _, n in drops if n] == [2], "both late rows fall in one batch"


def test_restart_loses_and_repeats_nothing(spark):
    base = tempfile.mkdtemp(prefix="cartlens-restart-", dir="/tmp")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    offset = 0
    for i, events in enumerate(BATCHES[:5]):
        _write_batch(source, i, events, offset)
        offset += len(events)
    _run(spark, source, f"{base}/out", f"{base}/ck")
    first = _emitted(spark, f"{base}/out")
    for i, events in enumerate(BATCHES[5:], start=5):
        _write_batch(source, i, events, offset)
        offset += len(events)
    _run(spark, source, f"{base}/out", f"{base}/ck")
    rows = jobs.read_csv_output(spark, f"{base}/out", ABANDONED).collect()
    assert len(rows) == len(EXPECTED)
    assert _emitted(spark, f"{base}/out") == EXPECTED
    assert first <= EXPECTED


def test_scorer_exports_round_trip_through_the_export_parser(spark, sf0001):
    """The scorer's CSV files, read as an export folder, give back exactly its rows."""
    from pyspark.sql import functions as F

    from cartlens.schemas import SCORED
    from cartlens.sources import exports as ex

    base = tempfile.mkdtemp(prefix="cartlens-export-", dir="/tmp")
    records = stream_topic_dump(spark, sf0001, glob="topic_messages.parquet")
    jobs.start_scorer(records, f"{base}/exports", f"{base}/ck", available_now=True).awaitTermination()
    committed = jobs.read_csv_output(spark, f"{base}/exports", SCORED).collect()
    folder = ex.read_export_folder(spark, f"{base}/exports")
    files = folder.where(~F.col("path").contains("_spark_metadata"))
    parsed = ex.scan_exports(files).drop("path").collect()
    assert len(committed) > 0
    assert sorted(map(tuple, parsed)) == sorted(map(tuple, committed))


def _run_until_quiet(query, emitted, want, deadline_s: float = 90.0):
    """Let a live query run until ``emitted()`` equals ``want`` or the deadline passes; then stop it."""
    import time

    start = time.monotonic()
    try:
        query.processAllAvailable()
        while time.monotonic() - start < deadline_s:
            if emitted() == want:
                return True
            time.sleep(0.5)
        return False
    finally:
        query.stop()


def test_live_triggers_emit_the_same_rows(spark):
    """Back-to-back micro-batches (detector) and a processing-time trigger (scorer) both close every window."""
    from cartlens.schemas import SCORED

    base = tempfile.mkdtemp(prefix="cartlens-live-stream-", dir="/tmp")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    offset = 0
    for i, events in enumerate(BATCHES):
        _write_batch(source, i, events, offset)
        offset += len(events)

    records = stream_topic_dump(spark, source, max_files_per_trigger=1)
    detector = jobs.start_detector(records, f"{base}/abandons", f"{base}/ck1")
    assert _run_until_quiet(detector, lambda: _emitted(spark, f"{base}/abandons"), EXPECTED)

    def scored():
        rows = jobs.read_csv_output(spark, f"{base}/exports", SCORED).collect()
        return {(r.user_id, r.window_start.strftime("%H:%M"), r.cart_count) for r in rows}

    records = stream_topic_dump(spark, source, max_files_per_trigger=1)
    scorer = jobs.start_scorer(records, f"{base}/exports", f"{base}/ck2", trigger="1 second")
    assert _run_until_quiet(scorer, scored, EXPECTED)


def test_csv_sink_keeps_empty_text_apart_from_null(spark):
    """An empty user id and a missing session survive the CSV export as "" and null."""
    base = tempfile.mkdtemp(prefix="cartlens-empty-keys-", dir="/tmp")
    source = os.path.join(base, "topic")
    os.makedirs(source)
    bodies = [
        {"event_time": "2024-01-01 10:01:00 UTC", "event_type": "cart", "user_id": "", "user_session": "s", "price": "5"},
        {"event_time": "2024-01-01 10:01:00 UTC", "event_type": "cart", "user_id": "u", "price": "5"},
        {"event_time": "2024-01-01 11:00:00 UTC", "event_type": "view", "user_id": "z", "user_session": "z"},
    ]
    n = len(bodies)
    table = pa.table(
        {
            "key": [None] * n,
            "value": [json.dumps(b).encode() for b in bodies],
            "topic": ["clickstream"] * n,
            "partition": [0] * n,
            "offset": list(range(n)),
            "timestamp": [DAY] * n,
            "timestampType": [0] * n,
        },
        schema=_SCHEMA,
    )
    pq.write_table(table, os.path.join(source, "part-000.parquet"))
    _run(spark, source, f"{base}/out", f"{base}/ck")
    rows = {(r.user_id, r.user_session) for r in jobs.read_csv_output(spark, f"{base}/out", ABANDONED).collect()}
    assert rows == {("", "s"), ("u", None)}


def test_sink_log_reads_only_committed_exports(spark, sf0001):
    """The scorer folder's own commit log gives its rows; a stray copy of a part file is left out."""
    import shutil

    from cartlens.schemas import SCORED
    from cartlens.sources import exports as ex

    base = tempfile.mkdtemp(prefix="cartlens-sinklog-", dir="/tmp")
    records = stream_topic_dump(spark, sf0001, glob="topic_messages.parquet")
    jobs.start_scorer(records, f"{base}/exports", f"{base}/ck", available_now=True).awaitTermination()
    part = next(f for f in sorted(os.listdir(f"{base}/exports")) if f.endswith(".csv") and os.path.getsize(
        os.path.join(f"{base}/exports", f)) > 200)
    shutil.copy(os.path.join(f"{base}/exports", part), os.path.join(f"{base}/exports", "part-99999-retry-c000.csv"))

    files = ex.read_export_folder(spark, f"{base}/exports")
    manifest = ex.read_sink_log(spark, f"{base}/exports")
    committed = ex.committed_exports(files, manifest).drop("path")
    expected = jobs.read_csv_output(spark, f"{base}/exports", SCORED)
    assert sorted(map(tuple, committed.collect())) == sorted(map(tuple, expected.collect()))
    orphans = [r.path for r in ex.orphan_export_files(files, manifest).collect()]
    assert [p.rsplit("/", 1)[-1] for p in orphans if p.endswith(".csv")] == ["part-99999-retry-c000.csv"]
    assert ex.scan_exports(files).count() > expected.count()
