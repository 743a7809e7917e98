"""Link embeddings by cosine similarity: every pair at the threshold or above, and no other.

1. Vectors are dealt evenly into blocks, and each pair of blocks is one task's work. A
   vector goes to as many tasks as there are blocks, whatever its neighbours are.
2. A task scales its vectors to length one and rounds them to 8-bit integers. What
   rounding took from a vector is measured, which bounds the error of any product with it.
3. Integer products of tiles of both blocks are compared with the threshold less the
   largest error. Of the pairs that remain, their own bounds prove most to be links or
   none; only those in between are computed again in double precision.
4. Pairs stay inside the task. It returns one row per linked vector: how many links it
   found and one vector that it hangs together with. A group of any size is so many
   rows, and connected components join what the tasks found.

The work grows with the square of the number of vectors, as an exact search for
vectors without structure does; it is spread over tasks of equal, bounded size.

Vectors that are null, empty, zero or hold null or non-finite components link with
nothing and stay. A shorter vector counts as ending in zeros. Rows that repeat an id are
vectors of their own, and the first of them stands for the id. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.components import connected_components
from cartlens.llm.vector_codes import is_usable
from cartlens.operators.lineage import cut_lineage

#: Most vectors in a block. A small table is cut into a few blocks, so that several tasks share it.
BLOCK, FEW_BLOCKS, SMALL_BLOCK = 32_768, 8, 1024
#: Vectors of either side in one integer product.
TILE = 1024
#: The largest 8-bit integer, and more than what double precision loses in a product.
LARGEST, SLACK = 127, 1e-9


class Quantised:
    """Unit vectors, their 8-bit integers on a common scale, and how far off these are."""

    def __init__(self, vectors: pa.Array, length: int):
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        self.exact = np.zeros((len(sizes), length))
        self.exact[np.arange(length) < sizes[:, None]] = vectors.flatten().to_numpy()
        self.exact /= np.abs(self.exact).max(axis=1, keepdims=True, initial=0)  # squares can't overflow
        self.exact /= np.linalg.norm(self.exact, axis=1, keepdims=True)
        self.scale = np.abs(self.exact).max(initial=1 / length) / LARGEST
        codes = np.rint(self.exact / self.scale).astype(np.int8)
        stands_for = codes * self.scale
        self.error = np.linalg.norm(self.exact - stands_for, axis=1) + SLACK
        self.size = np.linalg.norm(stands_for, axis=1)
        # Products of these integers and their sums are exact in single precision.
        self.codes = codes.astype(np.float32)


def similar_pairs(
    a: Quantised, b: Quantised, rows: slice, columns: slice, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the pairs inside one tile that reach the threshold."""
    products = a.codes[rows] @ b.codes[columns].T
    unit = a.scale * b.scale
    most = a.error[rows].max() + a.size[rows].max() * b.error[columns].max()
    i, j = np.divmod(np.flatnonzero(products >= (threshold - most) / unit), products.shape[1])
    if not len(i):
        return i, j
    about = products[i, j].astype(np.float64) * unit
    i, j = i + rows.start, j + columns.start
    # x.y differs from the product of what stands for them by no more than this.
    bound = a.error[i] + a.size[i] * b.error[j]
    linked = about - bound >= threshold
    unsure = np.flatnonzero(~linked & (about + bound >= threshold))
    linked[unsure] = np.einsum("nd,nd->n", a.exact[i[unsure]], b.exact[j[unsure]]) >= threshold
    return i[linked], j[linked]


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots``, one of each group's members by member, after joining the groups of a[i] and b[i]."""
    while True:
        ends = np.stack([roots[a], roots[b]])
        apart = ends[0] != ends[1]
        if not apart.any():
            return roots
        a, b, ends = a[apart], b[apart], ends[:, apart]
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(further := roots[roots], roots):
            roots = further


def _links_in(threshold: float):
    """What one task finds among the vectors of a pair of blocks."""

    def find(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("block")
        blocks = rows["block"].to_numpy()
        cut = int(np.searchsorted(blocks, blocks[-1]))
        vectors = rows["vector"].combine_chunks()
        length = max(vectors.value_lengths().to_pylist())
        second = Quantised(vectors[cut:], length)
        # A block meets itself in one task, and each other block in another. An empty one leaves nothing to do.
        alone = rows["alone"][0].as_py()
        if not alone and not cut:
            second = Quantised(vectors[:0], length)
        first = second if alone else Quantised(vectors[:cut], length)
        offset = 0 if alone else cut
        links = np.zeros(len(blocks), np.int64)
        roots = np.arange(len(blocks))
        for i in range(0, len(first.exact), TILE):
            for j in range(i if alone else 0, len(second.exact), TILE):
                a, b = similar_pairs(first, second, slice(i, i + TILE), slice(j, j + TILE), threshold)
                if alone and i == j:
                    a, b = a[a < b], b[a < b]
                if len(a):
                    b = b + offset
                    links += np.bincount(a, minlength=len(links)) + np.bincount(b, minlength=len(links))
                    roots = unite(roots, a, b)
        found = np.flatnonzero(links)
        ids = rows["id"]
        return pa.table({"id": ids.take(found), "links": links[found], "other": ids.take(roots[found])})

    return find


def linked_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, links, other) from rows (id, row, vector): what each pair of blocks found."""
    count = vectors.count()
    blocks = max(-(-count // BLOCK), min(FEW_BLOCKS, -(-count // SMALL_BLOCK)), 1)
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block")
    each = vectors.select("id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner"))
    pair = F.greatest("block", "partner") * blocks + F.least("block", "partner")
    tasks = each.select(
        pair.alias("pair"), "block", (F.col("block") == F.col("partner")).alias("alone"), "id", "vector"
    ).repartition(blocks * (blocks + 1) // 2, "pair")
    kind = vectors.schema["id"].dataType
    found = T.StructType(
        [T.StructField("id", kind), T.StructField("links", T.LongType()), T.StructField("other", kind)]
    )
    return tasks.groupBy("pair").applyInArrow(_links_in(threshold), found)


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    ``n_links`` counts the other vectors at the threshold or above, ``component_id`` is the
    smallest id that links lead to, and the row that has it is kept. The threshold is above 0.
    """
    row = F.monotonically_increasing_id()
    name = F.struct(F.isnull(vec_id).alias("unnamed"), F.col(vec_id).alias("given"), row.alias("row"))
    ready = cut_lineage(vectors.select(name.alias("id"), F.col(vector).alias("vector")))
    some = is_usable("vector") & F.exists("vector", lambda x: x != 0)
    found = cut_lineage(linked_vectors(ready.where(some).select("id", "id.row", "vector"), threshold))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("id", "other"))
    known = links.join(groups.toDF("id", "component"), "id")
    joined = ready.select("id").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    return joined.select(
        F.col("id.given").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("component.given").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
