"""SQL (DuckDB) stating what the topic jobs return, used by the tests as an independent check.

Each constant states in plain SQL what the job of the same purpose returns,
over the tables registered as views under their own names. Timestamps are
naive UTC. Columns that depend on the clock (``processed_at``) are left out.
"""

from __future__ import annotations

# Event time text: date, space or T, time with optional fraction, optional zone.
EVENT_TIME_RE = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?) ?(UTC|Z|[+-]\d{2}(?::?\d{2})?)?$"
# Price text: a plain decimal number with surrounding white space allowed.
PRICE_RE = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"


def event_ts_sql(col: str) -> str:
    """SQL for the event-time rule applied to column ``col``."""
    zone = f"regexp_extract({col}, '{EVENT_TIME_RE}', 3)"
    offset = (
        f"CASE WHEN length({zone}) = 3 THEN {zone} || ':00' "
        f"ELSE regexp_replace({zone}, '^([+-]\\d{{2}}):?(\\d{{2}})$', '\\1:\\2') END"
    )
    text = (
        f"regexp_extract({col}, '{EVENT_TIME_RE}', 1) || ' ' || "
        f"regexp_extract({col}, '{EVENT_TIME_RE}', 2) || "
        f"CASE WHEN {zone} IN ('', 'UTC', 'Z') THEN '+00:00' ELSE {offset} END"
    )
    return (
        f"CASE WHEN regexp_matches({col}, '{EVENT_TIME_RE}') "
        f"THEN try_cast({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


def price_float_sql(col: str) -> str:
    """SQL for the single-precision price rule applied to column ``col``."""
    return (
        f"CASE WHEN regexp_matches({col}, '{PRICE_RE}') "
        f"THEN try_cast(regexp_extract({col}, '{PRICE_RE}', 1) AS FLOAT) END"
    )


def round_money_sql(col: str) -> str:
    """Half away from zero on the shortest decimal text of a double."""
    return f"CAST(round(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


# Messages with the payload fields, event_ts and price_value, as CTEs ending in `events`.
PARSED_MESSAGES_CTE = f"""
WITH decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN value IS NOT NULL THEN coalesce(try(decode(value)), CAST(value AS VARCHAR)) END AS raw
  FROM topic_messages
), checked AS (
  SELECT *, coalesce(CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' END, false) AS parsed
  FROM decoded
), fields AS (
  SELECT partition, "offset", "timestamp", raw, parsed,
         CASE WHEN parsed THEN json_extract_string(raw, '$.event_time') END AS event_time,
         CASE WHEN parsed THEN json_extract_string(raw, '$.event_type') END AS event_type,
         CASE WHEN parsed THEN json_extract_string(raw, '$.product_id') END AS product_id,
         CASE WHEN parsed THEN json_extract_string(raw, '$.category_code') END AS category_code,
         CASE WHEN parsed THEN json_extract_string(raw, '$.user_id') END AS user_id,
         CASE WHEN parsed THEN json_extract_string(raw, '$.user_session') END AS user_session,
         CASE WHEN parsed THEN json_extract_string(raw, '$.price') END AS price
  FROM checked
), events AS (
  SELECT *, {event_ts_sql("event_time")} AS event_ts, {price_float_sql("price")} AS price_value
  FROM fields
)"""

PARSED_MESSAGES_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT partition, "offset", event_time, event_type, product_id, category_code, user_id,
       user_session, price, event_ts, price_value
FROM events"""
)


def window_features_cte(events: str = "events") -> str:
    """CTE `features` over a CTE of events: counts and cart value per window, user, session."""
    return f""", bucketed AS (
  SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start,
         user_id, user_session, event_type, price_value
  FROM {events} WHERE event_ts IS NOT NULL
), features AS (
  SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, user_id, user_session,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         sum(CASE WHEN event_type = 'cart' THEN CAST(price_value AS DOUBLE) ELSE 0 END) AS total_cart_value
  FROM bucketed
  GROUP BY window_start, user_id, user_session
)"""


ABANDONED_SELECT = """
SELECT window_start, window_end, user_id, user_session, cart_count
FROM features WHERE cart_count >= 1 AND purchase_count = 0"""

SCORED_SELECT = f"""
SELECT window_start, user_id, user_session, cart_count, view_count,
       {round_money_sql("total_cart_value")} AS total_cart_value,
       CAST(least(greatest(40
         + CASE WHEN total_cart_value >= 1000 THEN 35 WHEN total_cart_value >= 500 THEN 15 ELSE 0 END
         + CASE WHEN cart_count > 1 THEN 15 ELSE 0 END
         + CASE WHEN view_count BETWEEN 5 AND 20 THEN 10 WHEN view_count > 20 THEN -10 ELSE 0 END,
         5), 99) AS INTEGER) AS propensity_score
FROM features WHERE cart_count >= 1 AND purchase_count = 0"""

WINDOW_FEATURES_SQL = PARSED_MESSAGES_CTE + window_features_cte() + "\nSELECT * FROM features"

ABANDONED_CARTS_SQL = PARSED_MESSAGES_CTE + window_features_cte() + ABANDONED_SELECT

# Scored carts without the clock column.
SCORED_CARTS_SQL = PARSED_MESSAGES_CTE + window_features_cte() + SCORED_SELECT

SCORE_COUNTS_SQL = f"""
SELECT propensity_score, count(*) AS n FROM ({SCORED_CARTS_SQL}) GROUP BY propensity_score"""

SCORED_HEADLINES_SQL = f"""
SELECT count(*) AS abandonment_count,
       coalesce(sum(total_cart_value), 0)::DOUBLE AS revenue_at_risk,
       coalesce(sum(total_cart_value) FILTER (WHERE propensity_score > 75 AND propensity_score <= 100), 0)::DOUBLE
         AS recoverable_revenue,
       count(*) FILTER (WHERE propensity_score > 0 AND propensity_score <= 50) AS cold_count,
       count(*) FILTER (WHERE propensity_score > 50 AND propensity_score <= 75) AS warm_count,
       count(*) FILTER (WHERE propensity_score > 75 AND propensity_score <= 100) AS hot_count,
       count(*) FILTER (WHERE total_cart_value >= 500 AND propensity_score >= 75) AS whale_count,
       coalesce(sum(total_cart_value) FILTER (WHERE total_cart_value >= 500 AND propensity_score >= 75), 0)::DOUBLE
         AS whale_value
FROM ({SCORED_CARTS_SQL})"""

BAD_MESSAGES_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT partition, "offset", CASE WHEN parsed THEN 'bad_time' ELSE 'unparsed' END AS reason, raw
FROM events WHERE event_ts IS NULL"""
)

REDELIVERED_VALUES_SQL = """
WITH copies AS (
  SELECT value, count(*) AS copies FROM topic_messages WHERE value IS NOT NULL
  GROUP BY value HAVING count(*) >= 2
), ordered AS (
  SELECT value, partition, "offset",
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", partition, "offset") AS rn
  FROM topic_messages WHERE value IS NOT NULL
)
SELECT o.partition AS first_partition, o."offset" AS first_offset,
       coalesce(try(decode(c.value)), CAST(c.value AS VARCHAR)) AS value, c.copies
FROM copies c JOIN ordered o ON o.value = c.value AND o.rn = 1"""

# Late messages with their send time, as CTEs ending in `late`.
LATE_EVENTS_CTE = (
    PARSED_MESSAGES_CTE
    + """, seen AS (
  SELECT partition, "offset", "timestamp", event_ts,
         max(event_ts) OVER (ORDER BY "timestamp", partition, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM events
), judged AS (
  SELECT partition, "offset", "timestamp", event_ts,
         make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) + INTERVAL 5 MINUTE AS window_end,
         latest - INTERVAL 10 MINUTE AS watermark
  FROM seen WHERE event_ts IS NOT NULL AND latest IS NOT NULL
), late AS (
  SELECT * FROM judged WHERE window_end <= watermark
)"""
)

LATE_EVENTS_SQL = LATE_EVENTS_CTE + """
SELECT partition, "offset", event_ts, window_end, watermark FROM late"""

MESSAGE_ACCOUNT_SQL = LATE_EVENTS_CTE + """, fates AS (
  SELECT "timestamp", parsed, event_ts IS NULL AS unusable, 0 AS late FROM events
  UNION ALL SELECT "timestamp", NULL, NULL, 1 FROM late
)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE late = 0) AS messages,
       count(*) FILTER (WHERE unusable AND NOT parsed) AS unparsed,
       count(*) FILTER (WHERE unusable AND parsed) AS bad_time,
       count(*) FILTER (WHERE late = 1) AS late,
       count(*) FILTER (WHERE late = 0 AND NOT unusable) - count(*) FILTER (WHERE late = 1) AS on_time
FROM fates GROUP BY day"""

_EXPORTED = LATE_EVENTS_CTE + """, kept AS (
  SELECT * FROM events e WHERE NOT EXISTS (SELECT 1 FROM late l WHERE l.partition = e.partition AND l."offset" = e."offset")
)""" + window_features_cte("kept") + SCORED_SELECT

# Carts that the stream scored otherwise than a backfill does, because of late events.
LATE_CORRECTIONS_SQL = f"""
SELECT 'withdraw' AS change, * FROM (({_EXPORTED}) EXCEPT ({SCORED_CARTS_SQL}))
UNION ALL
SELECT 'add' AS change, * FROM (({SCORED_CARTS_SQL}) EXCEPT ({_EXPORTED}))"""

ABANDONED_PRODUCTS_SQL = PARSED_MESSAGES_CTE + window_features_cte() + """, carts AS (
  SELECT e.product_id, CAST(e.price_value AS DOUBLE) AS price, f.purchase_count = 0 AS abandoned
  FROM events e JOIN features f
    ON f.window_start = make_timestamp(epoch_us(e.event_ts) - epoch_us(e.event_ts) % 300000000)
   AND f.user_id IS NOT DISTINCT FROM e.user_id AND f.user_session IS NOT DISTINCT FROM e.user_session
  WHERE e.event_type = 'cart'
)
SELECT product_id, count(*) AS cart_count, count(*) FILTER (WHERE abandoned) AS abandoned_count,
       coalesce(sum(price) FILTER (WHERE abandoned), 0) AS abandoned_value
FROM carts GROUP BY product_id"""

# Scored carts of named users, each with whether a purchase of theirs followed.
_CART_OUTCOMES_SQL = f"""
SELECT s.*, EXISTS (
  SELECT 1 FROM ({PARSED_MESSAGES_SQL}) p
  WHERE p.event_type = 'purchase' AND p.user_id = s.user_id AND p.event_ts >= s.window_start
) AS converted
FROM ({SCORED_CARTS_SQL}) s WHERE s.user_id <> ''"""

SCORE_CONVERSION_SQL = f"""
SELECT propensity_score, count(*) AS carts, count(*) FILTER (WHERE converted) AS converted,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM ({_CART_OUTCOMES_SQL}) GROUP BY propensity_score"""

RECOVERY_LIST_SQL = f"""
SELECT user_id, count(*) AS open_carts, coalesce(sum(total_cart_value), 0) AS open_value,
       max(propensity_score) AS best_score, max(window_start) AS last_window_start
FROM ({_CART_OUTCOMES_SQL}) WHERE NOT converted GROUP BY user_id"""


# Abandoned carts of named users, and whether a purchase followed within a day.
FOLLOWED_WITHIN_A_DAY_SQL = f"""
WITH e AS MATERIALIZED ({PARSED_MESSAGES_SQL}), latest AS (SELECT max(event_ts) AS t FROM e)
SELECT s.window_start, s.user_id, s.user_session, s.propensity_score,
       s.window_start + INTERVAL 5 MINUTE >= t - INTERVAL 7 DAY AS held_out,
       CASE WHEN s.window_start + INTERVAL 1445 MINUTE <= t THEN EXISTS (
         SELECT 1 FROM e WHERE e.event_type = 'purchase' AND e.user_id = s.user_id
           AND e.event_ts >= s.window_start + INTERVAL 5 MINUTE AND e.event_ts < s.window_start + INTERVAL 1445 MINUTE
       ) END AS bought
FROM ({SCORED_CARTS_SQL}) s, latest WHERE s.user_id <> ''"""


def price_cents_sql(col: str) -> str:
    """SQL for the exact-cents price rule applied to column ``col``."""
    return (
        f"CASE WHEN regexp_matches({col}, '{PRICE_RE}') "
        f"THEN try_cast(regexp_extract({col}, '{PRICE_RE}', 1) AS DECIMAL(18,2)) END"
    )


# Scored carts with exact cents, without the clock column.
EXACT_SCORED_CARTS_SQL = PARSED_MESSAGES_CTE + f""", exact AS (
  SELECT * REPLACE ({price_cents_sql("price")} AS price_value) FROM events
), bucketed AS (
  SELECT make_timestamp(epoch_us(event_ts) - epoch_us(event_ts) % 300000000) AS window_start,
         user_id, user_session, event_type, price_value
  FROM exact WHERE event_ts IS NOT NULL
), features AS (
  SELECT window_start, user_id, user_session,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         sum(CASE WHEN event_type = 'cart' THEN price_value ELSE 0 END) AS total_cart_value
  FROM bucketed
  GROUP BY window_start, user_id, user_session
)
SELECT window_start, user_id, user_session, cart_count, view_count,
       CAST(total_cart_value AS DECIMAL(18,2)) AS total_cart_value,
       CAST(least(greatest(40
         + CASE WHEN total_cart_value >= 1000 THEN 35 WHEN total_cart_value >= 500 THEN 15 ELSE 0 END
         + CASE WHEN cart_count > 1 THEN 15 ELSE 0 END
         + CASE WHEN view_count BETWEEN 5 AND 20 THEN 10 WHEN view_count > 20 THEN -10 ELSE 0 END,
         5), 99) AS INTEGER) AS propensity_score
FROM features WHERE cart_count >= 1 AND purchase_count = 0"""
