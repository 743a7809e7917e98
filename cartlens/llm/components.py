"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.joins import join_values
from cartlens.operators.lineage import cut_lineage


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with the smallest neighbour of ``a``. A node with very many links is spread over tasks."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    return join_values(links, least, "a", "n", spread_by="b")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = _with_least(links)
    ends = F.array(*[F.struct(F.col(end).alias("a"), F.col("least").alias("b")) for end in "ab"])
    moved = joined.select(F.explode(ends).alias("link")).select("link.*")
    return moved.where("a > b")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``; a component is named by its smallest node.

    ``links`` has two columns of one ordered type; direction, repeats and links
    from a node to itself don't matter. Large-star and small-star steps
    alternate until every node hangs on its smallest one. Each round halves the
    chains that are left, and its links are written before the next round.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = cut_lineage(now.where("a > b").distinct())
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        now = cut_lineage(_small_star(_large_star(now).distinct()).distinct())
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
