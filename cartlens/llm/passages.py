"""Find passages that documents share, wherever they stand in them, and all but one copy's place.

1. Texts fall into paragraphs of a dozen words or so. A paragraph begins where the hash
   of two words is the least among its neighbours, so a passage is cut alike in every
   document that holds it, whatever stands around it.
2. Paragraphs with the same five-word shingles are one content. Contents get MinHash
   values over their shingles, joined in bands: three bands of two values bring 95% of
   the pairs at a similarity of 0.8 together, and nearly all that are closer.
3. Colliding contents are compared with the least one of their band, and the exact Jaccard
   similarity decides. Where more than two collide, the others also meet by the shingles
   that similar contents have in common, so none depends on the least one.
4. Connected contents form a class. Its first document keeps the passage. Neighbouring
   shared paragraphs of a document are one passage, which counts from a least length on.
5. Some runs of 50 words hold too few whole paragraphs for that. Of the 26 halves of such a
   run, the one with the least hash is compared as it is. Equal runs choose the same
   half, so every passage of 50 equal words is found.

Words are lower-cased in ASCII. Null and short texts have no passages. Rows that repeat an id
are documents of their own, and so are those without one, which are first only among
themselves. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text
from cartlens.llm.components import connected_components
from cartlens.llm.exact_dedup import bitmap, with_suspicion
from cartlens.operators.lineage import cut_lineage

SHINGLE = 5
BANDS, ROWS = 3, 2
#: A paragraph begins at a minimum among this many word pairs on either side.
REACH = 6
#: So many equal words in a row are always a passage, and half of them may be one.
PASSAGE = 50
HALF = PASSAGE // 2


@dataclass(frozen=True)
class PassageRules:
    similarity: float = 0.8
    #: Words in neighbouring shared paragraphs. At both ends of a passage the paragraphs that
    #: reach beyond it are lost, so a passage of 50 words shows some 25 of them.
    least_words: int = HALF


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words."""
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i : i + count]
    return mixed(total)


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each paragraph, the word after its last, and all shingles' hashes."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    none = np.zeros(0, np.int64)
    if len(found) < SHINGLE:
        return none, none, none.view(np.uint64)
    words = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    pairs = run_hashes(words, 2)
    least = pairs.copy()
    for step in range(1, REACH + 1):
        np.minimum(least[step:], pairs[:-step], out=least[step:])
        np.minimum(least[:-step], pairs[step:], out=least[:-step])
    starts = np.flatnonzero(least == pairs)
    starts = starts[np.diff(starts, prepend=-SHINGLE) >= SHINGLE]
    starts = np.append(0, starts[starts >= SHINGLE])
    ends = np.append(starts[1:], len(words))
    whole = ends - starts >= SHINGLE
    return starts[whole], ends[whole], run_hashes(words, SHINGLE)


def by_paragraph(starts: np.ndarray, ends: np.ndarray, values: np.ndarray, how: np.ufunc) -> np.ndarray:
    """``values`` of the shingles inside each paragraph, reduced to one."""
    edges = np.column_stack([starts, ends - SHINGLE + 1]).ravel()
    return how.reduceat(np.append(values, values[:1]), edges)[::2]


def sparse_halves(
    starts: np.ndarray, ends: np.ndarray, shingles: np.ndarray, least_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of a half of each run of PASSAGE words with too few whole paragraphs.

    Only paragraphs count whose cuts the run alone decides: every text with the run has them.
    Neighbouring runs mostly choose the same half, so few are returned.
    """
    count = len(shingles) + SHINGLE - PASSAGE
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none.view(np.uint64)
    at = np.arange(count)
    words = np.append(0, np.cumsum(ends - starts))
    first = np.searchsorted(starts, at + REACH)
    after = np.searchsorted(ends, at + PASSAGE - REACH - 2, "right")
    at = at[words[np.maximum(first, after)] - words[first] < least_words]
    if not len(at):
        return none, none.view(np.uint64)
    halves = np.zeros(len(shingles) + SHINGLE - HALF, np.uint64)
    for step in range(0, HALF, SHINGLE):
        halves = halves * np.uint64(0x100000001B3) + shingles[step : step + len(halves)]
    halves = mixed(halves)
    # The low bits tell the place, so the least of a stretch also says where it is.
    low = np.uint64(2**24 - 1)
    least = (halves & ~low) | (np.arange(len(halves), dtype=np.uint64) & low)
    reach = 1
    while reach < PASSAGE - HALF + 1:
        step = min(reach, PASSAGE - HALF + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    chosen = np.unique(at + (((least[at] & low).astype(np.int64) - at) & int(low)))
    return chosen, halves[chosen]


CONTENT = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("content", T.LongType()),
        *[T.StructField(f"band{i}", T.IntegerType()) for i in range(BANDS)],
        T.StructField("is_run", T.IntegerType()),
    ]
)
SHINGLES = T.StructType(
    [
        T.StructField("content", T.LongType()),
        T.StructField("shingles", T.ArrayType(T.IntegerType())),
    ]
)


def _column(parts: list[np.ndarray], kind: T.DataType) -> pa.Array:
    """Values of many texts as one Arrow array; 32-bit columns take the low bits."""
    values = np.concatenate([np.zeros(0, np.int64), *[part.view(np.int64) for part in parts]])
    return pa.array(values if kind == T.LongType() else values.astype(np.int32))


@F.arrow_udf(T.ArrayType(CONTENT))
def _contents(texts: pa.Array, least_words: pa.Array) -> pa.Array:
    """The paragraphs of each text, and halves of runs that hold too few (see ``sparse_halves``)."""
    limit = least_words[0].as_py() if len(least_words) else 0
    counts, columns = [], [[] for _ in CONTENT]
    for text in each_text(texts):
        starts, ends, shingles = paragraphs(text)
        if not len(starts):
            counts.append(0)
            continue
        least = [
            by_paragraph(starts, ends, mixed(shingles, salt), np.minimum)
            for salt in range(1, BANDS * ROWS + 1)
        ]
        bands = [mixed(run_hashes(np.array(least[i::BANDS]), ROWS)[0]) for i in range(BANDS)]
        content = by_paragraph(starts, ends, shingles, np.add).view(np.int64)
        at, runs = sparse_halves(starts, ends, shingles, limit)
        counts.append(len(starts) + len(at))
        none, one = np.zeros(len(starts), np.int64), np.ones(len(at), np.int64)
        of_paragraphs = (starts, ends, content, *bands, none)
        of_runs = (at, at + HALF, runs, *[one] * BANDS, one)
        for column, *values in zip(columns, of_paragraphs, of_runs):
            column += values
    flat = [_column(parts, field.dataType) for parts, field in zip(columns, CONTENT)]
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(flat, names=CONTENT.names))


@F.arrow_udf(T.ArrayType(SHINGLES))
def _shingles(texts: pa.Array) -> pa.Array:
    counts, contents, sizes, marks = [], [], [], []
    for text in each_text(texts):
        starts, ends, shingles = paragraphs(text)
        counts.append(len(starts))
        if not len(starts):
            continue
        size = ends - starts - SHINGLE + 1
        contents.append(by_paragraph(starts, ends, shingles, np.add))
        sizes.append(size)
        # The places of all shingles that lie inside a paragraph.
        inside = np.repeat(starts - np.cumsum(size) + size, size) + np.arange(size.sum())
        marks.append(shingles[inside])
    edges = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))).astype(np.int32)
    sets = pa.ListArray.from_arrays(edges, _column(marks, T.IntegerType()))
    rows = pa.StructArray.from_arrays([_column(contents, T.LongType()), sets], names=SHINGLES.names)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), rows)


def possibly_among(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """``rows`` less most of those whose ``content`` isn't in ``contents``, to shuffle fewer in a join.

    A broadcast bitmap of fixed size decides. The more contents, the more other rows stay.
    """
    marked = cut_lineage(bitmap(contents.select(F.col("content").alias("hash"))))  # ready before the broadcast waits for it
    return with_suspicion(rows.withColumn("hash", F.col("content")), marked).where("suspect").select(*rows.columns)


def colliding(contents: DataFrame) -> DataFrame:
    """Pairs (a, b) of contents that share a band: each with the least one there.

    ``crowded`` tells whether the band holds further contents.
    """
    # The band's number stands above its 32 bits.
    keys = F.array(*[F.lit(i << 32) + F.col(f"band{i}") for i in range(BANDS)])
    rows = contents.select("content", F.explode(keys).alias("at"))
    band = W.partitionBy("at")
    met = rows.select(
        F.min("content").over(band).alias("a"),
        F.col("content").alias("b"),
        (F.count(F.lit(1)).over(band) > 2).alias("crowded"),
    )
    return met.where("a < b").groupBy("a", "b").agg(F.max("crowded").alias("crowded"))


def cores(shingles: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """(hash, size) of each part of a paragraph that may be all it shares with a similar one.

    ``shingles`` are distinct and in order. A word that differs inside a paragraph costs each
    side four shingles or more, so short ones can only differ at their ends. Longer ones may
    also lack one stretch inside.
    """
    count = len(shingles)
    spare = count - ceil(similarity * count - 1e-9)
    sums = [0, *np.cumsum(mixed(shingles.astype(np.uint64))).tolist()]
    gap = SHINGLE - 1
    long = count - gap >= similarity * (count + gap)
    for front in range(spare + 1):
        for back in range(spare + 1 - front):
            end = count - back
            whole = sums[end] - sums[front]
            yield whole % 2**64, end - front
            for lost in range(gap, spare + 1 - front - back) if long else ():
                for at in range(front + 1, end - lost):
                    yield (whole - sums[at + lost] + sums[at]) % 2**64, end - front - lost


CORE = T.StructType([T.StructField("hash", T.LongType()), T.StructField("size", T.IntegerType())])


@F.arrow_udf(T.ArrayType(CORE))
def _cores(sets: pa.Array, similarity: pa.Array) -> pa.Array:
    counts, found = [], []
    for shingles, least in zip(sets, similarity.to_pylist()):
        marks = shingles.values.to_numpy(zero_copy_only=False)
        some = list(cores(marks.view(np.uint32), least))
        counts.append(len(some))
        found += some
    both = np.array(found, np.uint64).reshape(-1, 2)
    columns = [_column([both[:, i].copy()], field.dataType) for i, field in enumerate(CORE)]
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=CORE.names))


def linked_by_cores(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of similar contents that connect all similar ones among ``sets``.

    Contents with a common core meet there. If two of them are similar by it, both are also
    similar to the smallest one there, so links to that one are enough.
    """
    size = F.size("shingles").alias("size")
    each = sets.select("content", size, F.explode(_cores("shingles", F.lit(similarity))).alias("core"))
    smallest = F.min(F.struct("size", "content")).alias("least")
    met = each.groupBy("core").agg(smallest, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    union = F.col("size") + F.col("least.size") - F.col("core.size")
    near = each.join(met, "core").where(F.col("core.size") >= similarity * union)
    return near.select(F.col("least.content").alias("a"), F.col("content").alias("b")).where("a != b")


def similar(docs: DataFrame, text: str, pairs: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose shingles have this Jaccard similarity or more.

    They are those of ``pairs``, and others that connect similar contents of crowded bands.
    """
    ends = F.explode(F.array("a", "b")).alias("content")
    wanted = pairs.select(ends).distinct()
    sets = (
        possibly_among(docs.select(F.explode(_shingles(text)).alias("p")).select("p.*"), wanted)
        .join(wanted, "content", "left_semi")
        .dropDuplicates(["content"])
        .select("content", F.array_distinct("shingles").alias("shingles"))
    )
    first, second = (sets.toDF(side, f"set_{side}") for side in "ab")
    both = pairs.join(first, "a").join(second, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    near = both.where(shared >= similarity * union).select("a", "b")
    crowded = sets.join(pairs.where("crowded").select(ends).distinct(), "content")
    return near.union(linked_by_cores(crowded, similarity))


def shared_passages(
    docs: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: PassageRules = PassageRules(),
) -> DataFrame:
    """(doc_id, row, run, start, end, first_id, repeated): one row per shared piece of a passage.

    Pieces are paragraphs, and runs of HALF words, which may overlap others. ``start`` and
    ``end`` count words. ``repeated`` is false in the document that keeps its passage,
    ``first_id``. ``folder`` is one that all executors share; the table of paragraphs and
    runs is written there once.
    """
    spark = docs.sparkSession
    given, row = F.col(doc_id), F.monotonically_increasing_id()
    # Aggregates are faster on plain ids, which tell documents apart where none is missing or repeated.
    repeats = docs.groupBy(given.alias("id")).count().where("count > 1 or id is null")
    plain = repeats.isEmpty()
    name = given if plain else F.struct(given.isNull().alias("unnamed"), given.alias("given"), row.alias("row"))
    found = docs.select(
        name.alias("doc_id"),
        row.alias("row"),
        _contents(text, F.lit(rules.least_words)).alias("found"),
    )
    each = found.select("doc_id", "row", F.explode("found").alias("p"))
    each.select("doc_id", "row", "p.*").write.parquet(folder)
    places = spark.read.parquet(folder)
    contents = places.where("is_run = 0").groupBy("content").agg(
        F.min("doc_id").alias("first_id"),
        F.min("row").alias("low"),
        F.max("row").alias("high"),
        *[F.min(f"band{i}").alias(f"band{i}") for i in range(BANDS)],
    )
    pairs = cut_lineage(colliding(contents))  # needed twice, and much smaller than what makes it
    links = similar(docs, text, pairs, rules.similarity)
    classes = connected_components(links)
    known = contents.join(classes.toDF("content", "class"), "content", "left").where(
        "low < high or class is not null"
    )
    known = cut_lineage(
        known.select("content", F.coalesce("class", "content").alias("class"), "first_id", "low", "high")
    )
    # A class within one document is its own repetition, not a shared passage.
    firsts = (
        known.groupBy("class")
        .agg(F.min("first_id").alias("first_id"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low < high")
        .select("class", "first_id")
    )
    runs = places.where("is_run = 1").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.min("row").alias("low"), F.max("row").alias("high")
    )
    shared = cut_lineage(
        known.select("content", "class")
        .join(firsts, "class")
        .select("content", "first_id")
        .union(runs.where("low < high").select("content", "first_id"))
    )
    # A document's shared paragraphs, joined where one begins at the end of another. Runs stand alone.
    order = W.partitionBy("row").orderBy("is_run", "start")
    apart = F.col("start") != F.coalesce(F.lag("end").over(order), F.lit(-1))
    begins = (apart | (F.col("is_run") == 1)).cast("int")
    pieces = places.select("doc_id", "row", "start", "end", "is_run", "content")
    hits = possibly_among(pieces, shared).join(shared, "content")
    runs = hits.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    length = F.sum(F.col("end") - F.col("start")).over(W.partitionBy("row", "run"))
    long_enough = runs.withColumn("length", length).where(F.col("length") >= rules.least_words)
    ids = [F.col(c if plain else f"{c}.given").alias(c) for c in ("doc_id", "first_id")]
    repeated = F.col("doc_id") != F.col("first_id")
    return long_enough.select(
        ids[0], "row", "run", "start", "end", ids[1], repeated.alias("repeated")
    )


def covered_words(pieces: Column) -> Column:
    """How many words an array of (start, end) covers; those in several pieces count once."""

    def add(done: Column, piece: Column) -> Column:
        new = F.greatest(piece["end"] - F.greatest(piece["start"], done["reached"]), F.lit(0))
        return F.struct(
            F.greatest(done["reached"], piece["end"]).alias("reached"),
            (done["words"] + new).alias("words"),
        )

    start = F.struct(F.lit(0).alias("reached"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(F.array_sort(pieces), start, add, lambda done: done["words"])


WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


@F.arrow_udf(T.StringType())
def _without_words(texts: pa.Array, pieces: pa.Array) -> pa.Array:
    """Each text without the words, and the white space behind them, of its (start, end) pieces."""
    out = []
    for text, cuts in zip(each_text(texts), pieces.to_pylist()):
        whole = text.encode("utf-8", "surrogatepass")
        edges = [(m.start(), m.end()) for m in WORD.finditer(whole)]
        kept, at = [], 0
        for start, end in sorted((c["start"], c["end"]) for c in cuts):
            kept.append(whole[at : max(at, edges[start][0])])
            at = max(at, edges[end - 1][1])
        out.append(b"".join([*kept, whole[at:]]).decode("utf-8", "surrogatepass"))
    return pa.array(out, pa.string())


def without_repeats(
    docs: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: PassageRules = PassageRules(),
) -> DataFrame:
    """``docs`` with each shared passage left in its first document only.

    The other columns stay as they are. ``folder`` is as in ``shared_passages``.
    """
    given = F.col(doc_id)
    name = F.struct(given.isNull().alias("unnamed"), given.alias("given"), F.monotonically_increasing_id().alias("row"))
    rows = cut_lineage(docs.select(name.alias("id"), F.struct("*").alias("doc")))
    named = rows.select("id", F.col(f"doc.`{text}`").alias("text"))
    pieces = shared_passages(named, folder, "id", "text", rules).where("repeated")
    cuts = pieces.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    whole = F.col(f"doc.`{text}`")
    joined = rows.join(cuts, "id", "left").withColumn(
        "rest", F.when(F.col("cuts").isNull(), whole).otherwise(_without_words(whole, F.coalesce("cuts", F.array())))
    )
    return joined.select(*[F.col("rest" if c == text else f"doc.`{c}`").alias(c) for c in docs.columns])


def passages_by_document(shared: DataFrame) -> DataFrame:
    """(doc_id, shared_words, repeated_words, first_ids) of each document with shared passages."""
    piece = F.struct("start", "end")
    found = shared.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.collect_list(piece).alias("pieces"),
        F.collect_list(F.when(F.col("repeated"), piece)).alias("repeats"),
        F.sort_array(F.collect_set("first_id")).alias("first_ids"),
    )
    return found.select(
        "doc_id",
        covered_words(F.col("pieces")).alias("shared_words"),
        covered_words(F.col("repeats")).alias("repeated_words"),
        "first_ids",
    )
