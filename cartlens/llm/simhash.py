"""Group near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits. To find all pairs within r bits, every distinct
fingerprint emits its ball: all numbers within half of r from it. Two
fingerprints within r bits of each other have a number in common, so grouping
the numbers meets every such pair. A ball around a number holds a fixed count of
fingerprints at most (65 for r = 2), so no group can grow with the data.

In a group, links run from each member to one centre, not between all pairs:
members within the smaller half-radius may be centres, hence each link is a true
pair, and all members are connected through it.

Null texts and texts without words have fingerprint zero and link like any other.
Rows without an id take part; a group is named by its smallest id, if it has any.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text
from cartlens.llm.components import connected_components
from cartlens.operators.lineage import cut_lineage

SEED = 42
CHUNK = 1 << 15


def shingles(text: str, words: int) -> list[bytes]:
    """The runs of ``words`` words, lower-cased in ASCII; a shorter text is one run."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if len(found) <= words:
        return [b" ".join(found)] if found else []
    return list(map(b" ".join, zip(*(found[i:] for i in range(words)))))


def simhash(text: str, words: int) -> int:
    """The bits that are set in over half of the shingles' hashes."""
    parts = shingles(text, words)
    if not parts:
        return 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64, len(parts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        bits = np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(parts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, words: int) -> Column:
    """The SimHash of a text column as a long (the bits as a signed number)."""

    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t, words) for t in each_text(texts)], np.uint64)
        return pa.array(values.view(np.int64))

    return hashed(text)


def ball(radius: int) -> list[tuple[int, int]]:
    """(mask, distance) of all ways to flip up to ``radius`` of 64 bits; masks are signed."""
    return [
        (int(np.uint64(sum(1 << b for b in bits)).view(np.int64)), size)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]


def close_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``bits`` bits."""
    outer, inner = -(-bits // 2), bits // 2
    flips = F.array(
        *[F.struct(F.lit(m).alias("mask"), F.lit(d).alias("far")) for m, d in ball(outer)]
    )
    # A few large partitions of small rows would each grow by the size of a ball.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    emitted = prints.repartition(tasks).select("fingerprint", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip.mask")).alias("meeting"),
        "fingerprint",
        (F.col("flip.far") <= inner).alias("near"),
    )
    met = emitted.groupBy("meeting").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
        F.collect_list("fingerprint").alias("members"),
    )
    links = met.where("size(members) > 1 and a is not null").select(
        "a", F.explode("members").alias("b")
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return links.where((F.col("a") != F.col("b")) & (distance <= bits)).distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    words: int = 3,
    bits: int = 2,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``fingerprint`` is a long. Documents are in one component if a chain of
    fingerprints that differ by ``bits`` bits or fewer connects them.
    """
    hashed = cut_lineage(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, words).alias("fingerprint"))
    )
    # Copies share a fingerprint and go on as one row.
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(close_links(prints, bits))
    named = prints.join(members, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(ids, "component").select(F.col("fingerprint").alias("print"), "component_id")
    return hashed.join(of_print, F.col("fingerprint") == F.col("print")).select(
        "doc_id", "fingerprint", "component_id"
    )
