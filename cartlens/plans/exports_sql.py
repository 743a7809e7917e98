"""SQL (DuckDB) stating what the export-folder jobs return, used by the tests as an independent check."""

from __future__ import annotations

from cartlens.config import EXPORT_COLUMNS

_FIELD = r'"(?:[^"]|"")*"|[^,"]*'
LINE_RE = "^" + ",".join(f"({_FIELD})" for _ in EXPORT_COLUMNS) + "$"
EXPORT_TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$"
INTEGER_RE = r"^[+-]?\d+$"
NUMBER_RE = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def _unquote(f: str) -> str:
    return f"""CASE WHEN starts_with({f}, '"') THEN replace(regexp_extract({f}, '^"(.*)"$', 1), '""', '"') ELSE {f} END"""


def _time(f: str) -> str:
    u = _unquote(f)
    return f"CASE WHEN regexp_matches({u}, '{EXPORT_TIME_RE}') THEN try_cast({u} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"


def _int(f: str, t: str) -> str:
    u = _unquote(f)
    return f"CASE WHEN regexp_matches({u}, '{INTEGER_RE}') THEN try_cast({u} AS {t}) END"


def export_rows_sql(files: str) -> str:
    """Good lines of the files selected by the query ``files`` (path, content)."""
    extract = ",\n         ".join(
        f"regexp_extract(line, '{LINE_RE}', {i + 1}) AS f{i + 1}" for i in range(len(EXPORT_COLUMNS))
    )
    return f"""
WITH chosen AS ({files}),
texts AS (
  SELECT path, coalesce(try(decode(content)), CAST(content AS VARCHAR)) AS txt
  FROM chosen WHERE ends_with(path, '.csv')
), lines AS (
  SELECT path, u.line AS line, u.pos AS pos
  FROM texts, unnest(string_split(txt, chr(10))) WITH ORDINALITY AS u(line, pos)
), fields AS (
  SELECT path, regexp_matches(line, '{LINE_RE}') AS shaped,
         {extract}
  FROM lines WHERE pos > 1 AND line <> ''
), typed AS (
  SELECT path, shaped, f6,
         {_time("f1")} AS window_start,
         CASE WHEN f2 = '' THEN NULL ELSE {_unquote("f2")} END AS user_id,
         CASE WHEN f3 = '' THEN NULL ELSE {_unquote("f3")} END AS user_session,
         {_int("f4", "BIGINT")} AS cart_count,
         {_int("f5", "BIGINT")} AS view_count,
         CASE WHEN f6 <> '' AND regexp_matches({_unquote("f6")}, '{NUMBER_RE}')
              THEN try_cast({_unquote("f6")} AS DOUBLE) END AS total_cart_value,
         {_int("f7", "INTEGER")} AS propensity_score,
         {_time("f8")} AS processed_at
  FROM fields
)
SELECT path, window_start, user_id, user_session, cart_count, view_count, total_cart_value,
       propensity_score, processed_at
FROM typed
WHERE shaped AND window_start IS NOT NULL AND cart_count IS NOT NULL AND view_count IS NOT NULL
  AND propensity_score IS NOT NULL AND processed_at IS NOT NULL
  AND (f6 = '' OR total_cart_value IS NOT NULL)"""


CSV_FILE_LISTING_SQL = """
SELECT path, modificationTime AT TIME ZONE 'UTC' AS modification_time, length AS size,
       count(*) OVER () AS file_count
FROM export_files WHERE ends_with(path, '.csv')"""

NEWEST_FILES_SQL = """
SELECT path, modificationTime AT TIME ZONE 'UTC' AS modification_time, length AS size,
       CAST(row_number() OVER (ORDER BY modificationTime DESC, path) AS INTEGER) AS rank
FROM export_files WHERE ends_with(path, '.csv')
QUALIFY rank <= 100"""

ALL_EXPORT_ROWS_SQL = export_rows_sql("SELECT path, content FROM export_files")

NEWEST_EXPORT_ROWS_SQL = export_rows_sql(
    f"SELECT path, content FROM export_files WHERE path IN (SELECT path FROM ({NEWEST_FILES_SQL}))"
)

COMMITTED_EXPORT_ROWS_SQL = export_rows_sql(
    "SELECT path, content FROM export_files WHERE path IN (SELECT path FROM sink_manifest)"
)

ORPHAN_FILES_SQL = f"""
WITH good AS ({export_rows_sql(
    "SELECT path, content FROM export_files WHERE path NOT IN (SELECT path FROM sink_manifest)")})
SELECT f.path, f.modificationTime AT TIME ZONE 'UTC' AS modification_time, f.length AS size,
       (SELECT count(*) FROM good g WHERE g.path = f.path) AS good_lines
FROM export_files f WHERE f.path NOT IN (SELECT path FROM sink_manifest)"""

_HOT = "propensity_score > 75 AND propensity_score <= 100"
_WHALE = "total_cart_value >= 500 AND propensity_score >= 75"
_NOW = "TIMESTAMP '2024-04-01 00:30:00'"


def over_newest(select: str) -> str:
    return f"WITH r AS ({NEWEST_EXPORT_ROWS_SQL}) {select}"


SEGMENTED_ROWS_SQL = over_newest(
    """SELECT *, CASE WHEN propensity_score > 0 AND propensity_score <= 50 THEN 'cold'
                     WHEN propensity_score > 50 AND propensity_score <= 75 THEN 'warm'
                     WHEN propensity_score > 75 AND propensity_score <= 100 THEN 'hot' END AS segment
       FROM r"""
)
ROW_COUNT_SQL = over_newest("SELECT count(*) AS abandonment_count FROM r")
VALUE_AT_RISK_SQL = over_newest(
    "SELECT coalesce(sum(total_cart_value), 0)::DOUBLE AS revenue_at_risk FROM r"
)
HOT_VALUE_SQL = over_newest(
    f"SELECT coalesce(sum(total_cart_value) FILTER (WHERE {_HOT}), 0)::DOUBLE AS recoverable_revenue FROM r"
)
NEWEST_ROW_AGE_SQL = over_newest(
    f"""SELECT CASE WHEN x < 0 THEN 0.0 ELSE x END AS latency_seconds
        FROM (SELECT (epoch_us({_NOW}) - epoch_us(max(processed_at))) / 1e6 AS x FROM r)"""
)
SEGMENT_TOTALS_SQL = over_newest(
    """, s AS (
  SELECT CASE WHEN propensity_score > 0 AND propensity_score <= 50 THEN 'cold'
              WHEN propensity_score > 50 AND propensity_score <= 75 THEN 'warm'
              WHEN propensity_score > 75 AND propensity_score <= 100 THEN 'hot' END AS segment,
         total_cart_value FROM r
), labels(segment) AS (VALUES ('cold'), ('warm'), ('hot')),
agg AS (
  SELECT l.segment, count(s.segment) AS n, coalesce(sum(s.total_cart_value), 0)::DOUBLE AS value
  FROM labels l LEFT JOIN s ON s.segment = l.segment GROUP BY l.segment
)
SELECT segment, n, CASE WHEN sum(n) OVER () > 0 THEN n / sum(n) OVER () END AS share, value FROM agg"""
)
COMMITTED_SEGMENT_TOTALS_SQL = SEGMENT_TOTALS_SQL.replace(
    NEWEST_EXPORT_ROWS_SQL, COMMITTED_EXPORT_ROWS_SQL, 1
)
ROWS_PER_SECOND_SQL = over_newest(
    "SELECT CAST(second(processed_at) AS INTEGER) AS sec, count(*) AS n FROM r GROUP BY 1"
)
WHALE_TOTALS_SQL = over_newest(
    f"""SELECT count(*) FILTER (WHERE {_WHALE}) AS whale_count,
               coalesce(sum(total_cart_value) FILTER (WHERE {_WHALE}), 0)::DOUBLE AS whale_value FROM r"""
)
WHALE_ROWS_SQL = over_newest(f"SELECT * FROM r WHERE {_WHALE}")
WHALE_TABLE_SQL = over_newest(
    f"""SELECT user_id, total_cart_value, propensity_score, cart_count FROM r WHERE {_WHALE}
        ORDER BY total_cart_value DESC"""
)
HOT_ROWS_SQL = over_newest(f"SELECT * FROM r WHERE {_HOT}")
SCATTER_POINTS_SQL = over_newest(
    "SELECT user_id, view_count, total_cart_value, propensity_score, cart_count FROM r"
)
VALUE_BINS_SQL = over_newest(
    """, v AS (SELECT CAST(total_cart_value AS DOUBLE) AS v FROM r WHERE total_cart_value IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
x AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(greatest(CAST(floor((v - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 1), 50) END AS bin,
         lo, hi
  FROM v, b
)
SELECT CAST(bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 50) END AS bin_lo,
       CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 50) END AS bin_hi,
       count(*) AS n
FROM x GROUP BY bin, lo, hi"""
)


def headline_sql(rows: str, file_count: str) -> str:
    return f"""
WITH r AS ({rows})
SELECT count(*) AS abandonment_count,
       coalesce(sum(total_cart_value), 0)::DOUBLE AS revenue_at_risk,
       coalesce(sum(total_cart_value) FILTER (WHERE {_HOT}), 0)::DOUBLE AS recoverable_revenue,
       CASE WHEN (epoch_us({_NOW}) - epoch_us(max(processed_at))) < 0 THEN 0.0
            ELSE (epoch_us({_NOW}) - epoch_us(max(processed_at))) / 1e6 END AS latency_seconds,
       count(*) FILTER (WHERE {_WHALE}) AS whale_count,
       coalesce(sum(total_cart_value) FILTER (WHERE {_WHALE}), 0)::DOUBLE AS whale_value,
       ({file_count}) AS file_count
FROM r"""


NEWEST_HEADLINES_SQL = headline_sql(
    NEWEST_EXPORT_ROWS_SQL, "SELECT count(*) FROM export_files WHERE ends_with(path, '.csv')"
)
COMMITTED_HEADLINES_SQL = headline_sql(
    COMMITTED_EXPORT_ROWS_SQL,
    "SELECT count(*) FROM export_files WHERE path IN (SELECT path FROM sink_manifest)",
)

REVENUE_BY_DAY_SQL = f"""
SELECT CAST(window_start AS DATE) AS day, count(*) AS carts, count(DISTINCT path) AS file_count,
       coalesce(sum(total_cart_value), 0)::DOUBLE AS revenue_at_risk,
       coalesce(sum(total_cart_value) FILTER (WHERE {_HOT}), 0)::DOUBLE AS recoverable_revenue
FROM ({COMMITTED_EXPORT_ROWS_SQL}) GROUP BY day"""

EXPORT_DELAY_SQL = f"""
WITH d AS (
  SELECT CAST(processed_at AS DATE) AS day,
         (epoch_us(processed_at) - epoch_us(window_start) - 300000000) / 1e6 AS delay
  FROM ({COMMITTED_EXPORT_ROWS_SQL})
)
SELECT day, count(*) AS carts, quantile_disc(delay, 0.5) AS median_delay,
       quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay
FROM d GROUP BY day"""
