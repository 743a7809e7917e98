"""Event-log and export-folder jobs against SQL statements of their results."""

from __future__ import annotations

import json

import pytest

from cartlens.config import LOG_FIELDS
from cartlens.plans import event_log, exports
from cartlens.plans import event_log_sql as lsql
from cartlens.plans import exports_sql as esql
from tests.compare import assert_same

SCORED_NO_CLOCK = [
    "window_start",
    "user_id",
    "user_session",
    "cart_count",
    "view_count",
    "total_cart_value",
    "propensity_score",
]

CASES = [
    (event_log.scan_event_log, lsql.LOG_TEXT_ROWS_SQL, None),
    (event_log.head_event_log, lsql.FIRST_LOG_LINES_SQL, None),
    (event_log.detect_event_log, lsql.LOG_ABANDONED_CARTS_SQL, None),
    (event_log.score_event_log, lsql.LOG_SCORED_CARTS_SQL, SCORED_NO_CLOCK),
    (event_log.quarantine_bad_log_lines, lsql.BAD_TIME_LINES_SQL, None),
    (exports.list_exports, esql.CSV_FILE_LISTING_SQL, None),
    (exports.latest_exports, esql.NEWEST_FILES_SQL, None),
    (exports.scan_exports, esql.ALL_EXPORT_ROWS_SQL, None),
    (exports.scan_latest_exports, esql.NEWEST_EXPORT_ROWS_SQL, None),
    (exports.committed_exports, esql.COMMITTED_EXPORT_ROWS_SQL, None),
    (exports.orphan_export_files, esql.ORPHAN_FILES_SQL, None),
    (exports.segment_carts, esql.SEGMENTED_ROWS_SQL, None),
    (exports.abandonment_count, esql.ROW_COUNT_SQL, None),
    (exports.revenue_at_risk, esql.VALUE_AT_RISK_SQL, None),
    (exports.recoverable_revenue, esql.HOT_VALUE_SQL, None),
    (exports.output_freshness, esql.NEWEST_ROW_AGE_SQL, None),
    (exports.segment_counts, esql.SEGMENT_TOTALS_SQL, None),
    (exports.throughput_by_second, esql.ROWS_PER_SECOND_SQL, None),
    (exports.whale_summary, esql.WHALE_TOTALS_SQL, None),
    (exports.whale_carts, esql.WHALE_ROWS_SQL, None),
    (exports.rank_whales, esql.WHALE_TABLE_SQL, None),
    (exports.hot_carts, esql.HOT_ROWS_SQL, None),
    (exports.engagement_points, esql.SCATTER_POINTS_SQL, None),
    (exports.cart_value_histogram, esql.VALUE_BINS_SQL, None),
    (exports.abandonment_report, esql.NEWEST_HEADLINES_SQL, None),
    (exports.committed_report, esql.COMMITTED_HEADLINES_SQL, None),
    (exports.committed_segment_counts, esql.COMMITTED_SEGMENT_TOTALS_SQL, None),
    (exports.archive_exports, esql.REVENUE_BY_DAY_SQL, None),
    (exports.export_delay_by_day, esql.EXPORT_DELAY_SQL, None),
    (event_log.event_log_report, lsql.LOG_SCORED_HEADLINES_SQL, None),
    (event_log.publish_round_trip, lsql.ROUND_TRIP_MISMATCHES_SQL, None),
]


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, job, query, columns):
    assert_same(job(spark, sf001), duck001, query, columns=columns)


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, query, columns):
    assert_same(job(spark, odd_dir), duck_odd, query, columns=columns)


def test_rank_whales_is_ordered_by_value(spark, sf001):
    values = [r.total_cart_value for r in exports.rank_whales(spark, sf001).collect()]
    assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("job", [event_log.publish_event_log, event_log.publish_full_event_log])
def test_published_messages_round_trip_to_the_log_text(spark, sf001, job):
    """Each message parses back to exactly the line's nine fields, nulls as ""."""
    messages = {r.log_line: json.loads(r.value) for r in job(spark, sf001).collect()}
    lines = event_log.scan_event_log(spark, sf001).collect()
    assert len(messages) == len(lines)
    for line in lines:
        body = messages[line.log_line]
        assert sorted(body) == sorted(LOG_FIELDS)
        assert body == {f: line[f] for f in LOG_FIELDS}


def test_head_keeps_the_smallest_lines_exactly(spark, sf0001):
    from cartlens.operators.ordering import first_by_key
    from cartlens.plans.tables import shop_events

    log = shop_events(spark, sf0001)
    all_lines = sorted(r.log_line for r in log.select("log_line").collect())
    for k in (1, 7, 500, len(all_lines), len(all_lines) + 5):
        got = sorted(r.log_line for r in first_by_key(log, "log_line", k, chunks=5).collect())
        assert got == all_lines[:k]


def test_head_uses_a_bounded_candidate_set(spark, sf0001):
    from cartlens.operators.ordering import candidate_keys, first_by_key
    from cartlens.plans.tables import shop_events

    log = shop_events(spark, sf0001)
    n = log.count()
    assert candidate_keys(log.select("log_line"), "log_line", 10, n, accuracy=100).count() < n
    all_lines = sorted(r.log_line for r in log.select("log_line").collect())
    got = sorted(r.log_line for r in first_by_key(log, "log_line", 10).collect())
    assert got == all_lines[:10]


def test_redeliveries_split_values_that_share_a_digest_length(spark):
    from cartlens.operators.audit import redeliveries
    from cartlens.schemas import TOPIC_RECORD
    import datetime as dt

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, b"ping", "clickstream", 0, 0, t, 0),
        (None, b"ping", "clickstream", 1, 0, t - dt.timedelta(seconds=1), 0),
        (None, b"ping", "clickstream", 0, 1, t, 0),
        (None, b"pong", "clickstream", 0, 2, t, 0),
        (None, None, "clickstream", 0, 3, t, 0),
        (None, None, "clickstream", 0, 4, t, 0),
    ]
    out = redeliveries(spark.createDataFrame(rows, TOPIC_RECORD), max_broadcast=0).collect()
    assert [(r.first_partition, r.first_offset, r.value, r.copies) for r in out] == [(1, 0, "ping", 3)]


def test_round_trip_reports_a_field_the_consumer_reads_differently(spark):
    """Made-up lines whose messages are altered in transit show up field by field."""
    from pyspark.sql import functions as F

    from cartlens.operators.audit import message_mismatches
    from cartlens.sources.event_log import message_body, scan_event_log

    lines = scan_event_log(spark.createDataFrame(
        [(1, "2024-03-01 10:00:00 UTC", "cart", "1", "2", None, "b", "9.99", "u", "s"),
         (2, "2024-03-01 10:00:00 UTC", "view", "1", "2", "c", "b", "5.00", "v", "t")],
        "log_line bigint, " + ", ".join(f"{f} string" for f in LOG_FIELDS),
    ))
    message = message_body()
    altered = F.when(F.col("log_line") == 1, F.regexp_replace(message, '"9.99"', '"9.990"')).otherwise(message)
    out = {(r.log_line, r.field, r.sent, r.received) for r in message_mismatches(lines.withColumn("message", altered)).collect()}
    assert out == {(1, "price", "9.99", "9.990")}
    assert message_mismatches(lines.withColumn("message", message)).count() == 0
