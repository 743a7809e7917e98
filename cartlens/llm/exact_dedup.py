"""Find documents with equal texts while only fingerprints and suspects travel.

1. Each partition of the table is a sender. It hashes its normalised texts to 64
   bits, sorts the distinct hashes and sends them, Golomb-coded, to owners: each
   owns a range of the hash space.
2. An owner looks for hashes that several senders hold and answers each sender with
   a bitmap over the hashes it sent. Hashes that one sender holds more than once
   are known to that sender.
3. Only rows with a marked hash are suspects. A bitmap of fixed size tells them apart
   where texts are read, so other texts are not sent; the few that it lets
   through by chance drop out in the comparison. Suspects' texts are grouped
   byte by byte, and each group keeps its longest original text, then the smallest id.

A group of copies of any size is one hash per sender in the exchange and one row
per task in the comparison, and its rows learn of their group spread over tasks, so no
task receives a group whole.

Null texts count as empty, and empty texts are equal to each other. An empty table gives no rows. Rows without an
id rank last in their group. Rows that repeat an id and a text are copies: one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.joins import join_values
from cartlens.operators.lineage import cut_lineage

#: 64-bit words in the bitmap of suspect hashes, which is broadcast.
BITMAP_WORDS = 1 << 19
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column | str) -> Column:
    """The text that decides equality: all but the ASCII white space."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned 64-bit numbers as Golomb-Rice codes of their gaps.

    A gap is its quotient by 2^k in unary, ones ended by a zero, then k bits of
    remainder. k fits the mean gap. The first byte is k and the next eight the
    first number; unary and remainder bits stand in two blocks of their own.
    """
    gaps = np.diff(values)
    k = int(np.log2(max(1.0, float(gaps.mean())))) if len(gaps) else 0
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    shifts = np.arange(k, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = bytes([k]) + values[:1].tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest).tobytes()


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers of a code."""
    k, first = code[0], np.frombuffer(code[1:9], np.uint64)
    bits = np.unpackbits(np.frombuffer(code[9:], np.uint8))
    ends = np.flatnonzero(bits == 0)[: count - 1]
    quotients = np.diff(ends, prepend=-1) - 1
    start = -(-(int(ends[-1]) + 1) // 8) * 8 if count > 1 else 0
    rest = bits[start : start + (count - 1) * k].reshape(count - 1, k).astype(np.uint64)
    low = (rest << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    gaps = (quotients.astype(np.uint64) << np.uint64(k)) + low
    return np.concatenate([first, first + np.cumsum(gaps, dtype=np.uint64)])


def fingerprints(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One narrow row per document, written once so that senders stay as they are."""
    same = without_white_space(text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), same.alias("same"), F.length(text).alias("n"))
    return cut_lineage(
        rows.select(
            "doc_id",
            F.coalesce("n", F.lit(0)).alias("chars"),
            F.xxhash64("same").alias("hash"),
            F.sha2(F.col("same"), 256).alias("text_sha256"),
            F.spark_partition_id().alias("sender"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _send(owners: int):
    """Each partition's distinct hashes, one code for each owner that has some."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            senders, hashes = (batch.column(i).to_numpy() for i in (0, 1))
            for sender in np.unique(senders):
                held.setdefault(int(sender), []).append(np.unique(hashes[senders == sender]))
        for sender, parts in held.items():
            values = np.unique(np.concatenate(parts).view(np.uint64))
            owner = (values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            pieces = np.split(values, cuts)
            yield pa.RecordBatch.from_pydict(
                {
                    "owner": pa.array([int(owner[i]) for i in (0, *cuts)], pa.int32()),
                    "sender": pa.array([sender] * len(pieces), pa.int32()),
                    "count": pa.array(map(len, pieces), pa.int32()),
                    "code": pa.array(map(golomb_encode, pieces), pa.binary()),
                }
            )

    return send


def _answer(codes: pa.Table) -> pa.Table:
    """For one owner: a bitmap for each sender of the hashes that other senders have too."""
    counts = codes["count"].to_pylist()
    sent = [golomb_decode(c, n) for c, n in zip(codes["code"].to_pylist(), counts)]
    values, times = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[times > 1]
    marks = [np.packbits(np.isin(s, shared, assume_unique=True)).tobytes() for s in sent]
    return pa.table(
        {
            "sender": codes["sender"],
            "owner": codes["owner"],
            "count": codes["count"],
            "marks": pa.array(marks, pa.binary()),
        }
    )


def _suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """One sender's hashes that are not unique: marked by an owner, or held twice here."""
    hashes, times = np.unique(rows["hash"].to_numpy().view(np.uint64), return_counts=True)
    order = np.argsort(answers["owner"].to_numpy())
    marks, counts = answers["marks"].to_pylist(), answers["count"].to_pylist()
    bits = [np.unpackbits(np.frombuffer(marks[i], np.uint8))[: counts[i]] for i in order]
    shared = np.concatenate(bits).astype(bool) | (times > 1)
    return pa.table({"hash": pa.array(hashes[shared].view(np.int64))})


def suspect_hashes(prints: DataFrame) -> DataFrame:
    """The hashes that more than one row of ``fingerprints`` has, each once."""
    spark = prints.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    codes = prints.select("sender", "hash").mapInArrow(
        _send(owners), "owner int, sender int, count int, code binary"
    )
    answers = codes.groupBy("owner").applyInArrow(
        _answer, "sender int, owner int, count int, marks binary"
    )
    marked = (
        prints.select("sender", "hash")
        .groupBy("sender")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(_suspects, "hash long")
    )
    return marked.distinct()


def _bit_place(value: Column) -> tuple[Column, Column]:
    """The bitmap's word for a hash, and the word's bit."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, 58).cast("int"))
    return F.pmod(value, F.lit(BITMAP_WORDS)).cast("int"), bit


def bitmap(hashes: DataFrame) -> DataFrame:
    """(word, bits): at most BITMAP_WORDS rows, in which each of ``hashes`` has its bit set."""
    word, bit = _bit_place(F.col("hash"))
    return hashes.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def with_suspicion(rows: DataFrame, marked: DataFrame) -> DataFrame:
    """``rows`` with ``suspect``: whether the row's ``hash`` has its bit in the bitmap."""
    word, bit = _bit_place(F.col("hash"))
    joined = rows.withColumn("word", word).join(F.broadcast(marked), "word", "left")
    suspect = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined.withColumn("suspect", suspect).drop("word", "bits")


def copy_groups(docs: DataFrame, text: str, marked: DataFrame) -> DataFrame:
    """(text_sha256, group_size) of the texts that several documents share, compared in full."""
    same = docs.select(without_white_space(text).alias("same")).withColumn("hash", F.xxhash64("same"))
    groups = with_suspicion(same, marked).where("suspect").groupBy("same").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.where("group_size > 1").select(
        F.sha2(F.col("same"), 256).alias("text_sha256"), "group_size"
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of ``docs``."""
    prints = fingerprints(docs, doc_id, text)
    marked = cut_lineage(bitmap(suspect_hashes(prints)))
    rows = with_suspicion(prints, marked)
    suspects = rows.where("suspect")
    rank = F.struct(
        (-F.col("chars")).alias("longest"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row"
    )
    keepers = suspects.groupBy("text_sha256").agg(F.min(rank).alias("keeper"))
    groups = cut_lineage(copy_groups(docs, text, marked).join(keepers, "text_sha256"))
    size = groups.withColumn("n", F.col("group_size"))
    met = join_values(suspects, size, "text_sha256", "n", spread_by="row")
    unmet = rows.where("not suspect").select(
        "text_sha256", *[c for c in suspects.columns if c != "text_sha256"],
        *[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in ("group_size", "keeper")],
    )
    alone = F.isnull("keeper")
    return met.unionByName(unmet).select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keeper.row"))).alias("kept"),
        "text_sha256",
    )
