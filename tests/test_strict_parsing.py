"""Values just outside the formats that the topic, the exports and the CSV sink use.

All messages and ids here are made up for the tests.
"""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cartlens.config import DEFAULT_REPORT, MESSAGE_FIELDS
from cartlens.functions.time import parse_event_time, parse_export_time
from cartlens.operators import windows
from cartlens.plans import live
from cartlens.schemas import BINARY_FILE, TOPIC_RECORD
from cartlens.sources import exports
from cartlens.sources.topic import parse_messages
from cartlens.streaming import jobs

GOOD = '{"event_type":"cart","user_id":"u","x":{"y":[1]}}'


def records(spark, values):
    rows = [(None, None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_only_whole_json_objects_parse(spark):
    bad = [
        GOOD + " more", GOOD + GOOD, GOOD + "," + GOOD, GOOD + ',"x":{}', GOOD[:-4], "{'user_id':'u'}",
        '{"price":NaN}', "ping", "5", "null", "[]", "", None, GOOD + "]", GOOD + "] x", GOOD + "][",
        GOOD + ',{"event_time":"1"}]', "]", GOOD + '],"',
    ]
    rows = parse_messages(records(spark, [GOOD, f" {GOOD}\n", *bad])).orderBy("offset").collect()
    assert len(rows) == len(bad) + 2
    assert [r.parsed for r in rows] == [True, True] + [False] * len(bad)
    assert all(r[name] is None for r in rows[2:] for name in MESSAGE_FIELDS)


def test_detection_parses_each_payload_once(spark):
    found = windows.detect_abandonment(parse_messages(records(spark, [GOOD])))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_times_end_where_they_end(spark, end):
    event, export = "2024-03-01 10:00:00 UTC", "2024-03-01T10:00:00.000Z"
    row = spark.range(1).select(
        *[f(F.lit(t)).isNotNull() for f, t in ((parse_event_time, event), (parse_export_time, export))],
        *[f(F.lit(t + end)).isNull() for f, t in ((parse_event_time, event), (parse_export_time, export))],
    )
    assert all(row.first())


def test_long_and_odd_quoted_fields(spark):
    def line(user: str) -> str:
        return f"2024-03-01T10:00:00.000Z,{user},s,1,2,3.5,60,2024-03-01T10:20:00.000Z"

    long = "a" * 300_000
    users = ['"' + long + '"', '"' + '""' * 50_000 + '"', '"' + long, '"a b\rc"', "plain"]
    body = "\n".join(["header", *map(line, users)]).encode()
    files = spark.createDataFrame([("/x.csv", None, len(body), body)], BINARY_FILE)
    found = [r.user_id for r in exports.scan_exports(files).collect()]
    assert found == [long, '"' * 50_000, "a b\rc", "plain"]


def test_the_csv_sink_keeps_ids(spark, tmp_path):
    ids = [" u1 ", "u1", 'a"b', "a,b", "a\\b", 'end\\"', "two\nlines", "", None]
    source = str(tmp_path / "in")
    spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, id string").write.parquet(source)
    stream = spark.readStream.schema("n int, id string").parquet(source)
    out = str(tmp_path / "out")
    jobs.write_csv_stream(stream, out, str(tmp_path / "ck"), available_now=True).awaitTermination()
    rows = jobs.read_csv_output(spark, out, "n int, id string").orderBy("n").collect()
    assert [r.id for r in rows] == ids


def test_dashboard_opens_only_the_newest_files(spark, tmp_path):
    """Old files past the limit aren't read, so one that is too large does no harm."""
    line = "2024-03-01T10:00:00.000Z,u,s,1,2,3.5,60,2024-03-01T10:20:00.000Z"
    for name, size, age in (("old", 5000, 100), ("new", 1, 200)):
        path = tmp_path / f"{name}.csv"
        path.write_text("\n".join(["header"] + [line] * size))
        os.utime(path, (age, age))
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "1000")
    try:
        tables = live.dashboard(spark, str(tmp_path), spec=replace(DEFAULT_REPORT, latest_files=1))
        row = tables["headline"].first()
    finally:
        spark.conf.unset(limit)
    assert (row.abandonment_count, row.file_count) == (1, 2)
