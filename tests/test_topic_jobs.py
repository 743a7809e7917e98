"""Topic backfills against SQL statements of their results, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from cartlens.plans import topic
from cartlens.plans import topic_sql as sql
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
    (topic.parse_messages, sql.PARSED_MESSAGES_SQL, None),
    (topic.window_features, sql.WINDOW_FEATURES_SQL, None),
    (topic.detect_abandonment, sql.ABANDONED_CARTS_SQL, None),
    (topic.score_abandonment, sql.SCORED_CARTS_SQL, SCORED_NO_CLOCK),
    (topic.score_distribution, sql.SCORE_COUNTS_SQL, None),
    (topic.score_and_report, sql.SCORED_HEADLINES_SQL, None),
    (topic.quarantine_bad_messages, sql.BAD_MESSAGES_SQL, None),
    (topic.redelivery_audit, sql.REDELIVERED_VALUES_SQL, None),
    (topic.late_event_audit, sql.LATE_EVENTS_SQL, None),
    (topic.score_with_side_tables, sql.MESSAGE_ACCOUNT_SQL, None),
    (topic.abandoned_products, sql.ABANDONED_PRODUCTS_SQL, None),
    (topic.score_conversion, sql.SCORE_CONVERSION_SQL, None),
    (topic.recovery_list, sql.RECOVERY_LIST_SQL, None),
    (topic.score_abandonment_exact_money, sql.EXACT_SCORED_CARTS_SQL, SCORED_NO_CLOCK),
]


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_sql(spark, sf001, duck001, job, query, columns):
    assert_same(job(spark, sf001), duck001, query, columns=columns)


@pytest.mark.parametrize("job,query,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, query, columns):
    assert_same(job(spark, odd_dir), duck_odd, query, columns=columns)


def test_scores_stay_in_the_rule_set(spark, sf001):
    allowed = {30, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 99}
    got = {r.propensity_score for r in topic.score_distribution(spark, sf001).collect()}
    assert got <= allowed


def test_processed_at_is_one_value_per_run(spark, sf001):
    df = topic.score_abandonment(spark, sf001)
    assert df.select("processed_at").distinct().count() == 1
