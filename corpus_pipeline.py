"""From raw documents to token ids: the corpus pipeline.

Five stages run one after another, each on all that its predecessor kept. A stage
takes (spark, docs, sf_dir) and returns a DataFrame, which ``run`` writes as Parquet
and reads again as the next stage's documents. All but the last return the columns
of ``documents``.

Rows that repeat an id and a text count as one document. Null texts are empty, and
the first stage rejects them. Columns beside doc_id, text and source are carried
along under any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import exact_dedup, mixing, repetition, simhash
from cartlens.llm.batches import prepare_workers
from cartlens.llm.bpe import BytePairCodec, count_ids
from cartlens.llm.jobs import documents, tokenizer_file
from cartlens.streaming.jobs import shared_folder


def named(docs: DataFrame) -> DataFrame:
    """(doc, id, text, source): each row whole, and an id that also tells rows without one apart.

    Ids order as doc_id does, with missing ones last.
    """
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256)
    identity = F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("given"), text_hash.alias("hash")
    )
    return docs.select(F.struct("*").alias("doc"), identity.alias("id"), "text", "source")


def chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents of ``named`` rows whose id is in the one column of ``ids``, each once."""
    found = rows.select("id", "doc").join(ids.toDF("id"), "id", "left_semi")
    return found.dropDuplicates(["id"]).select("doc.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are long enough and don't repeat themselves too much."""
    prepare_workers(spark)
    report = docs.select(F.struct("*").alias("doc"), repetition.repetition("text").alias("report"))
    return report.where(repetition.is_kept(F.col("report"))).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    prepare_workers(spark)
    rows = named(docs)
    found = exact_dedup.exact_duplicates(rows, doc_id="id")
    return chosen(rows, found.where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    prepare_workers(spark)
    rows = named(docs)
    found = simhash.near_duplicates(rows, doc_id="id", words=3, bits=2)
    return chosen(rows, found.where("doc_id = component_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some repeatedly, so that sources have their target shares.

    The rows come shard by shard in the mix's order. Where a source's target ends inside a
    document, that one is taken whole or left out, whichever is nearer to the target.
    """
    rows = named(docs).dropDuplicates(["id"])
    placed = mixing.mix(rows, doc_id="id").where("words > 0 and 2 * words >= size")
    taken = placed.select(F.col("doc_id").alias("id"), "shard", "turn")
    mixed = rows.select("id", "doc").join(taken, "id")
    in_order = mixed.repartition("shard").sortWithinPartitions("shard", "turn")
    return in_order.select("doc.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids (unsigned 32-bit, little end first) and their number."""
    prepare_workers(spark)
    codec = BytePairCodec(spark, tokenizer_file("byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", codec.encode("text").alias("ids"))
    return encoded.select("doc_id", "source", count_ids("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_repetitive),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Their tables stay in a new shared folder."""
    folder = shared_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for place, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{place}_{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
