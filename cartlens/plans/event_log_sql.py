"""SQL (DuckDB) stating what the event-log jobs return, used by the tests as an independent check."""

from __future__ import annotations

from cartlens.config import LOG_FIELDS
from cartlens.plans.topic_sql import (
    ABANDONED_SELECT,
    SCORED_CARTS_SQL,
    SCORED_HEADLINES_SQL,
    SCORED_SELECT,
    event_ts_sql,
    price_cents_sql,
    price_float_sql,
    window_features_cte,
)

_TEXT = ", ".join(f"coalesce({f}, '') AS {f}" for f in LOG_FIELDS)

LOG_TEXT_ROWS_SQL = f"SELECT log_line, {_TEXT} FROM shop_events"

FIRST_LOG_LINES_SQL = "SELECT * FROM shop_events ORDER BY log_line LIMIT 1000000"

LOG_EVENTS_CTE = f"""
WITH lines AS ({LOG_TEXT_ROWS_SQL}),
events AS (
  SELECT *, {event_ts_sql("event_time")} AS event_ts, {price_float_sql("price")} AS price_value
  FROM lines
)"""

LOG_ABANDONED_CARTS_SQL = LOG_EVENTS_CTE + window_features_cte() + ABANDONED_SELECT

# Scored carts of the log without the clock column.
LOG_SCORED_CARTS_SQL = LOG_EVENTS_CTE + window_features_cte() + SCORED_SELECT

BAD_TIME_LINES_SQL = f"""
SELECT log_line, event_time FROM shop_events WHERE ({event_ts_sql("event_time")}) IS NULL"""

LOG_SCORED_HEADLINES_SQL = SCORED_HEADLINES_SQL.replace(SCORED_CARTS_SQL, LOG_SCORED_CARTS_SQL, 1)

# Every field reads back as sent, so no line is listed.
ROUND_TRIP_MISMATCHES_SQL = f"""
WITH sent AS ({LOG_TEXT_ROWS_SQL}),
back AS (
  SELECT *, to_json(struct_pack({", ".join(f"{f} := {f}" for f in LOG_FIELDS)})) AS message FROM sent
), fields AS (
  SELECT log_line, field, sent, received FROM back,
  LATERAL (VALUES {", ".join(f"('{f}', {f}, json_extract_string(message, '$.{f}'))" for f in (
      "event_time", "event_type", "product_id", "category_code", "user_id", "user_session", "price"))})
    AS t(field, sent, received)
)
SELECT log_line, field, sent, received FROM fields WHERE sent IS DISTINCT FROM received"""

PRODUCT_FUNNEL_SQL = LOG_EVENTS_CTE + """, acts AS (
  SELECT DISTINCT user_id, product_id, event_type, event_ts FROM events
  WHERE event_ts IS NOT NULL AND user_id <> '' AND product_id <> ''
), steps AS (
  SELECT CAST(v.event_ts AS DATE) AS day, v.user_id, v.product_id,
         bool_or(c.event_ts IS NOT NULL) AS carted, bool_or(p.event_ts IS NOT NULL) AS bought
  FROM (SELECT * FROM acts WHERE event_type = 'view') v
  LEFT JOIN (SELECT * FROM acts WHERE event_type = 'cart') c
    ON c.user_id = v.user_id AND c.product_id = v.product_id
   AND c.event_ts BETWEEN v.event_ts AND v.event_ts + INTERVAL 24 HOUR
  LEFT JOIN (SELECT * FROM acts WHERE event_type = 'purchase') p
    ON p.user_id = v.user_id AND p.product_id = v.product_id
   AND p.event_ts BETWEEN c.event_ts AND v.event_ts + INTERVAL 24 HOUR
  GROUP BY ALL
)
SELECT day, count(*) AS viewed, count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE bought) AS bought
FROM steps GROUP BY day"""

PRICE_SINCE_VIEW_SQL = LOG_EVENTS_CTE + f""", timed AS (
  SELECT *, {price_cents_sql("price")} AS cents,
         make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS w
  FROM events WHERE event_ts IS NOT NULL
), seen AS (
  SELECT c.log_line, max_by(struct_pack(t := v.event_ts, p := v.cents), (v.event_ts, v.log_line)) AS view
  FROM timed c JOIN timed v
    ON v.user_id = c.user_id AND v.product_id = c.product_id AND c.user_id <> '' AND c.product_id <> ''
   AND (v.event_ts, v.log_line) < (c.event_ts, c.log_line)
  WHERE c.event_type = 'cart' AND v.event_type = 'view' AND v.cents IS NOT NULL GROUP BY c.log_line
), sold AS (
  SELECT DISTINCT w, user_id, user_session FROM timed WHERE event_type = 'purchase'
)
SELECT log_line, product_id, s.view.t AS viewed_at, s.view.p AS view_price, cents AS cart_price,
       cents - s.view.p AS price_change, NOT EXISTS (
         SELECT 1 FROM sold WHERE sold.w = c.w AND sold.user_id = c.user_id AND sold.user_session = c.user_session
       ) AS abandoned
FROM timed c LEFT JOIN seen s USING (log_line) WHERE event_type = 'cart'"""
