"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is None:
        return names, rows
    idx = [names.index(c) for c in columns]
    return columns, [tuple(r[i] for i in idx) for r in rows]


def assert_same(df, con, sql: str, *, columns=None, digits: int = 6):
    """The Spark DataFrame and the SQL return the same multiset of rows."""
    cols = columns or df.columns
    names, expected = duck_rows(con, sql, cols)
    assert list(names) == list(cols)
    got = normalised(spark_rows(df, cols), digits)
    want = normalised(expected, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
