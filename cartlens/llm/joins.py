"""Joining rows to one value per key when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many keys, those with the most rows, are broadcast.
FREQUENT = 1000
#: Rows that already have their value are spread over so many keys of their own.
SPREAD = 1 << 20


def join_values(rows: DataFrame, values: DataFrame, key: str, count: str, spread_by: str) -> DataFrame:
    """``rows`` left-joined to ``values``, which has one row per ``key``.

    ``count`` is a column of ``values``: about how many rows have the key. The most
    frequent keys, a fixed number, are broadcast, so each other key has at most one row in
    FREQUENT. The rows of frequent keys then pass the shuffle for the others spread
    evenly, by a column that differs among them. Rows without a match have nulls.
    """
    names = [c for c in values.columns if c not in (key, count)]
    value = F.struct(*names)
    frequent = values.orderBy(F.desc(count)).limit(FREQUENT).select(key, value.alias("near"))
    met = rows.join(F.broadcast(frequent), key, "left")
    part = F.when(F.col("near").isNull(), F.lit(0)).otherwise(
        1 + F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
    )
    others = values.select(key, F.lit(0).alias("part"), value.alias("far"))
    joined = met.withColumn("part", part).join(others, [key, "part"], "left")
    found = F.coalesce("near", "far")
    kept = [c for c in rows.columns if c != key]
    return joined.select(key, *kept, *[found[name].alias(name) for name in names])
