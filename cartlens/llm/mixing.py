"""Mix the documents of several sources so that each has its target share of the words.

1. Sources get target sizes in words from weights. A source gives no document more
   than a few times, so a target stops there and the rest goes to the others.
2. The documents of a source stand in a fixed random order and form one stream of
   words, which may be read several times over. The stream is cut into blocks, and
   the target says how many blocks are taken.
3. A splitting tree hands the blocks to output shards. Its root holds every
   source's block count. A node draws the counts of its left half from the
   multivariate hypergeometric distribution, as if it dealt shuffled blocks, and
   the right half keeps the others. So each shard is a fair sample, counts add up
   exactly, and no block is handed out twice.
4. A document goes to the shard of the block where it begins, and shards are
   shuffled within themselves.

Only Spark SQL functions are used. Randomness comes from hashes of a seed, so
reruns agree. Null sources are one source, ranked last. Null texts and texts
without words have size zero and are never taken.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartlens.operators.lineage import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: A source's order is cut into this many ranges of hashes, so that no task sorts it whole.
RANGES = 4096


@dataclass(frozen=True)
class MixRules:
    """How to mix. Weights go to the sources in their order and repeat."""

    weights: tuple[float, ...] = (5, 2, 1)
    most_repeats: int = 3
    #: Words in a shard, about: the number of shards follows from the size of the mix.
    shard_words: int = 1 << 20
    blocks_per_shard: int = 64
    seed: int = 7


def measured(docs: DataFrame, doc_id: str, text: str, source: str, seed: int) -> DataFrame:
    """One narrow row per document: its size in words and its place in the random order."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("origin"),
        F.xxhash64(doc_id, text, F.lit(seed)).alias("order"),
        F.monotonically_increasing_id().alias("row"),
    )
    return cut_lineage(rows.withColumn("range", F.pmod("order", F.lit(RANGES)).cast("int")))


def source_targets(sizes: DataFrame, rules: MixRules) -> DataFrame:
    """(origin, source_size, target, total): one row per source.

    Sources are filled to a common level times their weight, or to their limit if
    that is lower. In the order of limit by weight, a source is at its limit if
    the words left for it and all after it would lift it above.
    """
    everything = W.partitionBy()
    sources = sizes.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in rules.weights])
    weighed = (
        sources.withColumn("weight", F.get(weights, place % len(rules.weights)))
        .withColumn("limit", (F.col("source_size") * rules.most_repeats).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
    )
    earlier = W.orderBy(F.col("limit") / F.col("weight"), "origin").rowsBetween(
        W.unboundedPreceding, -1
    )
    left = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    full = weighed.withColumn("full", F.col("limit") * others <= left * F.col("weight"))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight)
    return full.select("origin", "source_size", target.alias("target"), "total")


def uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 that the parts decide."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 48)) / float(1 << 48)


def hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items are marked ones, at the quantile ``chance``.

    The probabilities follow from each other by a ratio, starting ten standard
    deviations below the mean, where what is left out is below double precision.
    """
    share = drawn * marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(
        share * (total - marked) * (total - drawn) / F.greatest(total * (total - 1), F.lit(1))
    )
    low = F.greatest(F.lit(0), drawn - total + marked, F.floor(share - 10 * spread - 10)).cast("long")
    high = F.least(marked, drawn, F.ceil(share + 10 * spread + 10)).cast("long")
    one = F.lit(1.0)

    def odds(k: Column, before: Column) -> Column:
        """The weight of k marked items, from that of k - 1."""
        ways = (marked - k + 1).cast("double") * (drawn - k + 1)
        return F.when(k == low, one).otherwise(before * ways / (k * (total - marked - drawn + k)))

    def add(done: Column, k: Column) -> Column:
        weight = odds(k, done["weight"])
        return F.struct(weight.alias("weight"), (done["sum"] + weight).alias("sum"))

    empty = F.struct(one.alias("weight"), F.lit(0.0).alias("sum"))
    whole = F.aggregate(F.sequence(low, high), empty, add, lambda done: done["sum"])

    def seek(done: Column, k: Column) -> Column:
        weight = odds(k, done["weight"])
        reached = done["sum"] + weight
        passed = F.when(reached < done["goal"], 1).otherwise(0).cast("long")
        return F.struct(
            weight.alias("weight"),
            reached.alias("sum"),
            done["goal"].alias("goal"),
            (done["count"] + passed).alias("count"),
        )

    start = F.struct(
        one.alias("weight"),
        F.lit(0.0).alias("sum"),
        (chance * whole).alias("goal"),
        low.alias("count"),
    )
    found = F.aggregate(F.sequence(low, high), start, seek, lambda done: done["count"])
    return F.least(found, high)


def held_blocks() -> Column:
    return F.aggregate("quotas", F.lit(0).cast("long"), lambda sum, q: sum + q["blocks"])


def middle_shard() -> Column:
    return F.floor((F.col("first") + F.col("end")) / 2).cast("int")


def left_share(seed: int) -> Column:
    """Of a tree node (first, end, quotas): each source's blocks that go to its left half."""
    first, end = F.col("first"), F.col("end")
    half = F.floor(held_blocks() * (middle_shard() - first) / (end - first)).cast("long")

    def deal(done: Column, quota: Column) -> Column:
        chance = uniform(F.lit(seed), first, end, quota["origin"])
        got = hypergeometric(done["left"], quota["blocks"], done["room"], chance)
        return F.struct(
            (done["left"] - quota["blocks"]).alias("left"),
            (done["room"] - got).alias("room"),
            F.array_append(done["got"], got).alias("got"),
        )

    none = F.array().cast("array<bigint>")
    start = F.struct(held_blocks().alias("left"), half.alias("room"), none.alias("got"))
    return F.aggregate("quotas", start, deal, lambda done: done["got"])


def halves() -> Column:
    """The two children of a tree node with its ``left_share``; a single shard stays itself."""

    def node(first: Column, end: Column, quotas: Column) -> Column:
        return F.struct(first.alias("first"), end.alias("end"), quotas.alias("quotas"))

    def quota(q: Column, blocks: Column, offset: Column) -> Column:
        return F.struct(q["origin"].alias("origin"), blocks.alias("blocks"), offset.alias("offset"))

    first, end, middle = F.col("first"), F.col("end"), middle_shard()
    left = F.zip_with("quotas", "left_share", lambda q, n: quota(q, n, q["offset"]))
    right = F.zip_with(
        "quotas", "left_share", lambda q, n: quota(q, q["blocks"] - n, q["offset"] + n)
    )
    split = F.array(node(first, middle, left), node(middle, end, right))
    return F.when(end - first > 1, split).otherwise(F.array(node(first, end, F.col("quotas"))))


def shard_blocks(targets: DataFrame, rules: MixRules) -> DataFrame:
    """(origin, block, shard) of every block that is taken. ``targets`` has words and block_words.

    The driver learns how many words are taken in all, and from it the number of shards.
    """
    words = targets.agg(F.sum("words")).first()[0] or 0
    shards = max(1, ceil(words / rules.shard_words))
    quota = F.struct(
        "origin",
        F.ceil(F.col("words") / F.col("block_words")).cast("long").alias("blocks"),
        F.lit(0).cast("long").alias("offset"),
    )
    nodes = targets.agg(F.array_sort(F.collect_list(quota)).alias("quotas")).select(
        F.lit(0).alias("first"), F.lit(shards).alias("end"), "quotas"
    )
    for _ in range(ceil(log2(shards))):
        dealt = nodes.withColumn("left_share", left_share(rules.seed))
        nodes = dealt.select(F.explode(halves()).alias("node")).select("node.*")
    leaves = nodes.select(F.col("first").alias("shard"), F.explode("quotas").alias("quota"))
    taken = leaves.where("quota.blocks > 0")
    blocks = F.sequence("quota.offset", F.expr("quota.offset + quota.blocks - 1"))
    return taken.select("quota.origin", F.explode(blocks).alias("block"), "shard")


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    rules: MixRules = MixRules(),
) -> DataFrame:
    """Where each document goes: one row per copy, and one without a shard if it has none.

    Columns: doc_id, row, size, source_size, target, copy, words, shard, turn.
    ``words`` is below the size for the last document of a source, which is cut.
    ``turn`` orders the rows of a shard.
    """
    sizes = measured(docs, doc_id, text, source, rules.seed)
    targets = cut_lineage(
        source_targets(sizes, rules)
        .withColumn("words", F.least(F.round("target"), F.col("source_size") * rules.most_repeats))
        .withColumn("words", F.col("words").cast("long"))
        .withColumn("block_words", F.lit(max(1, rules.shard_words // rules.blocks_per_shard)))
        .coalesce(1)
    )
    before = W.partitionBy("origin").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    ranges = (
        sizes.groupBy("origin", "range")
        .agg(F.sum("size").alias("held"))
        .withColumn("range_start", F.coalesce(F.sum("held").over(before), F.lit(0)))
        .drop("held")
        .join(targets, "origin")
    )
    within = (
        W.partitionBy("origin", "range")
        .orderBy("order", "row")
        .rowsBetween(W.unboundedPreceding, -1)
    )
    placed = sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        ranges, ["origin", "range"]
    )

    def copy(n: Column) -> Column:
        begin = F.col("range_start") + F.col("start") + n * F.col("source_size")
        return F.struct(
            n.alias("copy"),
            F.least("size", F.col("words") - begin).alias("taken"),
            F.floor(begin / F.col("block_words")).alias("block"),
        )

    copies = F.transform(F.sequence(F.lit(0), F.lit(rules.most_repeats - 1)), copy)
    each = placed.select(
        "doc_id", "row", "size", "source_size", "target", "origin",
        F.explode_outer(F.filter(copies, lambda c: c["taken"] > 0)).alias("c"),
    ).select("*", "c.copy", F.coalesce("c.taken", F.lit(0)).alias("words"), "c.block")
    dealt = each.join(shard_blocks(targets, rules), ["origin", "block"], "left")
    turn = F.xxhash64("row", "copy", "shard", F.lit(rules.seed)).alias("turn")
    return dealt.select(
        "doc_id", "row", "size", "source_size", "target", "copy", "words", "shard", turn
    )


def taken_words(placements: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, shards): one row per document."""
    return (
        placements.groupBy("row")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
            F.sum("words").cast("long").alias("taken"),
            F.sort_array(F.collect_list("shard")).alias("shards"),
        )
        .drop("row")
    )
