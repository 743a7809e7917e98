"""SQL (DuckDB) stating what the stream jobs return once run to completion over stored tables."""

from __future__ import annotations

from cartlens.plans.exports_sql import (
    COMMITTED_EXPORT_ROWS_SQL,
    NEWEST_HEADLINES_SQL,
    ROWS_PER_SECOND_SQL,
    SCATTER_POINTS_SQL,
    SEGMENT_TOTALS_SQL,
    VALUE_BINS_SQL,
    WHALE_TABLE_SQL,
)
from cartlens.plans.topic_sql import (
    ABANDONED_CARTS_SQL,
    PARSED_MESSAGES_CTE,
    PARSED_MESSAGES_SQL,
    SCORED_CARTS_SQL,
    SCORED_SELECT,
    WINDOW_FEATURES_SQL,
)

# The watermark once the whole topic has been read: latest event time minus 10 minutes.
FINAL_WATERMARK_SQL = f"SELECT max(event_ts) - INTERVAL 10 MINUTE FROM ({PARSED_MESSAGES_SQL})"

CLOSED_ABANDONED_CARTS_SQL = f"""
SELECT * FROM ({ABANDONED_CARTS_SQL}) WHERE window_end <= ({FINAL_WATERMARK_SQL})"""

REFRESHED_HEADLINES_SQL = NEWEST_HEADLINES_SQL

COMMITTED_TOTALS_SQL = f"""
WITH r AS ({COMMITTED_EXPORT_ROWS_SQL})
SELECT count(*) AS abandonment_count,
       coalesce(sum(total_cart_value), 0)::DOUBLE AS revenue_at_risk,
       coalesce(sum(total_cart_value) FILTER (WHERE propensity_score > 75 AND propensity_score <= 100), 0)::DOUBLE
         AS recoverable_revenue,
       count(*) FILTER (WHERE total_cart_value >= 500 AND propensity_score >= 75) AS whale_count,
       coalesce(sum(total_cart_value) FILTER (WHERE total_cart_value >= 500 AND propensity_score >= 75), 0)::DOUBLE
         AS whale_value
FROM r"""

# Scored carts of every closed window, without the clock column.
CLOSED_SCORED_CARTS_SQL = f"""
SELECT s.* FROM ({SCORED_CARTS_SQL}) s
WHERE s.window_start + INTERVAL 5 MINUTE <= ({FINAL_WATERMARK_SQL})"""

# Whale alerts of every closed window, without the clock column.
CLOSED_WHALE_CARTS_SQL = f"""
SELECT * FROM ({CLOSED_SCORED_CARTS_SQL}) WHERE total_cart_value >= 500 AND propensity_score >= 75"""

# Rows and value of each dashboard table.
DASHBOARD_TABLES_SQL = f"""
SELECT 'abandonment_report' AS table_name, count(*) AS row_count, sum(revenue_at_risk) AS value
FROM ({NEWEST_HEADLINES_SQL})
UNION ALL SELECT 'segment_counts', count(*), sum(value) FROM ({SEGMENT_TOTALS_SQL})
UNION ALL SELECT 'engagement_points', count(*), coalesce(sum(total_cart_value), 0) FROM ({SCATTER_POINTS_SQL})
UNION ALL SELECT 'throughput_by_second', count(*), NULL FROM ({ROWS_PER_SECOND_SQL})
UNION ALL SELECT 'rank_whales', count(*), coalesce(sum(total_cart_value), 0) FROM ({WHALE_TABLE_SQL})
UNION ALL SELECT 'cart_value_histogram', count(*), NULL FROM ({VALUE_BINS_SQL})"""

# The closed windows' scored carts with each message value taken once, without the clock column.
DISTINCT_SCORED_CARTS_SQL = f"""
SELECT s.* FROM ({SCORED_CARTS_SQL.replace("FROM topic_messages", """FROM (
  SELECT * FROM topic_messages QUALIFY row_number() OVER (PARTITION BY value ORDER BY partition, "offset") = 1)""")}) s
WHERE s.window_start + INTERVAL 5 MINUTE <= ({FINAL_WATERMARK_SQL})"""

OPEN_WINDOWS_SQL = f"""
SELECT * FROM ({WINDOW_FEATURES_SQL}) WHERE window_end > ({FINAL_WATERMARK_SQL})"""

# Visits: runs of one user's session without a gap of more than 30 minutes.
SCORED_VISITS_SQL = PARSED_MESSAGES_CTE + f""", gaps AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER session > INTERVAL 30 MINUTE, true)::INT AS begins
  FROM events WHERE event_ts IS NOT NULL
  WINDOW session AS (PARTITION BY user_id, user_session ORDER BY event_ts)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id, user_session ORDER BY event_ts) AS visit FROM gaps
), features AS (
  SELECT min(event_ts) AS window_start, max(event_ts) AS visit_end, user_id, user_session,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         sum(CASE WHEN event_type = 'cart' THEN CAST(price_value AS DOUBLE) ELSE 0 END) AS total_cart_value
  FROM numbered GROUP BY user_id, user_session, visit
), closed AS (
  SELECT * FROM features WHERE visit_end + INTERVAL 30 MINUTE <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM events)
)""" + SCORED_SELECT.replace("FROM features", "FROM closed").replace(
    "SELECT window_start", "SELECT window_start AS visit_start, visit_end"
)

REMINDED_CARTS_SQL = PARSED_MESSAGES_CTE + """, carts AS (
  SELECT DISTINCT user_id, event_ts AS t FROM events WHERE event_type = 'cart' AND user_id <> '' AND event_ts IS NOT NULL
)
SELECT user_id, t AS last_cart_at, t + INTERVAL 30 MINUTE AS remind_at FROM carts c
WHERE t + INTERVAL 30 MINUTE <= (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM events)
  AND NOT EXISTS (SELECT 1 FROM events e WHERE e.user_id = c.user_id AND e.event_ts < c.t + INTERVAL 30 MINUTE
    AND ((e.event_type = 'cart' AND e.event_ts > c.t) OR (e.event_type = 'purchase' AND e.event_ts >= c.t)))"""

FOLLOWED_CARTS_SQL = PARSED_MESSAGES_CTE + """
SELECT c.partition, c."offset", c.user_id, c.product_id, c.event_ts, min(p.event_ts) AS bought_at
FROM events c LEFT JOIN events p
  ON p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
 AND c.user_id <> '' AND c.product_id <> ''
 AND p.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR
WHERE c.event_type = 'cart' AND c.event_ts + INTERVAL 24 HOUR < (SELECT max(event_ts) - INTERVAL 10 MINUTE FROM events)
GROUP BY ALL"""
