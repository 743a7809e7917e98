"""Taking the first rows of a table by a key, exactly and without a single-task merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.lineage import cut_lineage


def kth_smallest(df: DataFrame, key: str, k: int, chunks: int | None = None) -> Column:
    """The ``k``-th smallest value of a unique ``key`` as a scalar subquery; null if fewer rows.

    Only the key column moves. Range partitioning cuts the keys into
    ``chunks`` ordered, evenly sized pieces, written once so that every step
    sees the same pieces; a count per piece and a running
    total over those few rows tell which piece holds rank ``k``, and a
    ranking inside that piece alone finds the key. No task ever holds more
    than one piece, whatever ``k`` is.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.select(key)
        .where(F.col(key).isNotNull())
        .repartitionByRange(n, F.col(key).asc())
        .withColumn("chunk", F.spark_partition_id())
    )
    upto = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = (
        ranged.groupBy("chunk")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("through", F.sum("rows").over(upto))
        .withColumn("before", F.col("through") - F.col("rows"))
        .where((F.col("before") < F.lit(k)) & (F.col("through") >= F.lit(k)))
        .select("chunk", "before")
    )
    inside = Window.partitionBy("chunk").orderBy(F.col(key).asc())
    picked = (
        ranged.join(F.broadcast(pieces), "chunk")
        .withColumn("rank", F.row_number().over(inside) + F.col("before"))
        .where(F.col("rank") == F.lit(k))
    )
    return picked.agg(F.max(key)).scalar()


# Relative rank error of the quantile sketch used to bound the candidates.
SKETCH_ACCURACY = 10_000


def candidate_keys(keys: DataFrame, key: str, k: int, n: int, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Keys no larger than a bound that holds at least the ``k`` smallest of ``n``, found without a shuffle.

    An approximate percentile at rank ``k + 2n/accuracy`` (its rank error is
    at most ``n/accuracy``) is an upper bound for the ``k``-th smallest key; a
    count confirms it. The bound then keeps about ``k + 3n/accuracy`` keys
    instead of all ``n``, so only those reach the exact selection. When the
    bound cannot be confirmed, every key is a candidate.
    """
    q = (k + 2.0 * n / accuracy) / n
    if q >= 1.0:
        return keys
    bound = keys.agg(F.percentile_approx(key, q, accuracy)).collect()[0][0]
    inside = keys.where(F.col(key) <= F.lit(bound))
    return inside if inside.count() >= k else keys


def first_by_key(df: DataFrame, key: str, limit: int | None, chunks: int | None = None) -> DataFrame:
    """Rows with the ``limit`` smallest values of a unique ``key``; all rows if None or 0.

    When the table has no more keys than ``limit`` it is returned whole. Else
    the exact cutoff is chosen among a bounded set of candidate keys, and the
    rows themselves are kept by a filter where they are read, so wide rows
    never meet in one task and the key column is not shuffled whole. The
    result is unordered, like any distributed table; sort it if order matters.
    """
    if not limit:
        return df
    keys = df.select(key).where(F.col(key).isNotNull())
    n = keys.count()
    if n <= limit:
        return df
    cutoff = kth_smallest(candidate_keys(keys, key, limit, n), key, limit, chunks)
    return df.where(F.col(key) <= cutoff)
