"""Jobs over the stored document table: each applies one operator to every whole text.

Like the other jobs, they take a session and a folder that holds the tables as
``<name>.parquet``. They return narrow digests (counts, hashes, spans, decisions);
the operators themselves return the texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    bpe,
    divergence,
    exact_dedup,
    mixing,
    passages,
    pii,
    quality,
    repetition,
    secrets,
    sequences,
    simhash,
    vector_codes,
    vector_dedup,
)
from cartlens.llm.batches import prepare_workers
from cartlens.llm.spans import span_summary
from cartlens.operators.lineage import cut_lineage
from cartlens.streaming.jobs import shared_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents, to be read by Python workers in small batches."""
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embedding vectors."""
    prepare_workers(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold email and IP addresses, cards and phone numbers?"""
    found = documents(spark, data_dir).select("doc_id", pii.personal_data("text").alias("found"))
    return found.select("doc_id", *span_summary(F.col("found"), pii.KINDS))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each document hold passwords, access keys and other credentials?"""
    found = secrets.find_secrets(documents(spark, data_dir)).withColumnRenamed("spans", "found")
    return found.select("doc_id", *span_summary(F.col("found"), secrets.KINDS))


def token_ids(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode each document with a byte-level vocabulary, decode it again, and hash both."""
    codec = bpe.BytePairCodec(spark, vocabulary or tokenizer_file("byte_bpe_50k.json"))
    coded = documents(spark, data_dir).select("doc_id", codec.round_trip("text").alias("coded"))
    return coded.select(
        "doc_id",
        bpe.count_ids("coded.ids").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which one stays?"""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hang together by SimHash fingerprints within two bits?"""
    found = simhash.near_duplicates(documents(spark, data_dir), words=3, bits=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document does a mix of the sources by weight take?"""
    return mixing.taken_words(mixing.mix(documents(spark, data_dir)))


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write all documents as packed training sequences and read each one's ids back."""
    folder = f"{shared_folder(spark, 'sequences')}/files"
    vocabulary = tokenizer or tokenizer_file("word_bpe_49k.json")
    index = sequences.write_sequences(documents(spark, data_dir), folder, vocabulary, end_id=1)
    ids = sequences.stored_ids(folder, "file", "first", "n_tokens")
    return index.select("doc_id", "start", ids.alias("ids")).select(
        "doc_id",
        "start",
        bpe.count_ids("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents share passages with others, and how many words are repeats?"""
    folder = f"{shared_folder(spark, 'passages')}/paragraphs"
    return passages.passages_by_document(
        passages.shared_passages(documents(spark, data_dir), folder)
    )


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely is each document to be of good quality, by the labelled ones?

    A fifth of the documents, by a checksum of their ids, is held out: their labels are
    never learnt. Another fifth calibrates the scores.
    """
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5))
    texts = documents(spark, data_dir).select("doc_id", fold.alias("fold"), "text")
    stats = cut_lineage(texts.select("doc_id", "fold", quality.statistics("text").alias("statistics")))
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    labelled = stats.where("fold != 0").join(labels.select("doc_id", "quality"), "doc_id")
    model = quality.fit_quality(
        labelled.select(
            "statistics",
            F.col("quality").cast("double").alias("label"),
            (F.col("fold") == 1).alias("calibrates"),
        )
    )
    scored = stats.select("doc_id", (F.col("fold") == 0).alias("held_out"), model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much does each document repeat itself, and does it stay?"""
    report = documents(spark, data_dir).select("doc_id", repetition.repetition("text").alias("r"))
    return report.select(
        "doc_id",
        *[f"r.{name}" for name in repetition.REPORT if name != "longest_repeat"],
        repetition.fails_limits(F.col("r")).alias("base_failed"),
        repetition.is_kept(F.col("r")).alias("kept"),
        "r.longest_repeat",
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to eight small codes, and tell what that loses."""
    return vector_codes.compress(embeddings(spark, data_dir))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings hang together by a cosine similarity of 0.9 or more?"""
    return vector_dedup.near_vectors(embeddings(spark, data_dir), threshold=0.9)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much do a language's sources differ in their words, and by which words?"""
    return divergence.audit_sources(documents(spark, data_dir))
