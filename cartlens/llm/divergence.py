"""How differently do the sources of a language use its words?

1. Each task counts the terms of its documents by source, and only these counts are
   shuffled. A language keeps the terms that enough of its documents have.
2. A group, one source of one language, gives each kept term a smoothed share of its words
   in billionths. Two groups differ by the sum of the differences of their shares.
3. For that sum the vocabulary is put in an order that brings terms with equal counts
   together. A group's column of shares is then a few long runs, as most terms are
   rare or missing in most groups. Two columns are compared run by run: between two
   run boundaries of either, one difference counts as often as the stretch is long.
4. The vocabulary is cut into pieces of bounded size for that, and their sums add up.

All arithmetic is exact. Null texts, languages and sources count as empty ones. Every row is
a document of its own, repeated ones too, and ids don't matter. A group without terms, or
in a language that keeps none, is still compared. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartlens.llm.joins import join_values
from cartlens.operators.lineage import cut_lineage

#: What each UTF-8 byte becomes: A-Z lower-case, other ASCII bytes but a-z a space. All bytes of
#: a character beyond ASCII stay as they are, so that terms are what stands between spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
#: So many sources decide the order of the terms.
ORDERED_BY = 8


@dataclass(frozen=True)
class AuditRules:
    #: Documents of a language that must have a term.
    least_documents: int = 30
    smoothing: int = 5
    unit: int = 1_000_000_000
    top_terms: int = 50
    #: Terms in a piece of the vocabulary.
    piece: int = 8_192


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, count, documents) of each batch. Each group also has a row with an empty term."""
    for batch in batches:
        langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
        group = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
        # The space in front splits off an empty term in every document.
        texts = batch.column(2).fill_null("").cast(pa.binary()).to_pylist()
        words = pc.ascii_split_whitespace(pa.array([b" " + t.translate(TERM_BYTES) for t in texts], pa.string()))
        terms = words.flatten().dictionary_encode()
        size = np.int64(max(len(terms.dictionary), 1))
        held, times = np.unique(pc.list_parent_indices(words).to_numpy() * size + terms.indices, return_counts=True)
        found, place = np.unique(group[held // size] * size + held % size, return_inverse=True)
        lang, source = np.divmod(found // size, max(len(sources.dictionary), 1))
        yield pa.RecordBatch.from_arrays(
            [
                langs.dictionary.take(pa.array(lang)),
                sources.dictionary.take(pa.array(source)),
                terms.dictionary.take(pa.array(found % size)),
                pa.array(np.bincount(place, times, len(found)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(found))),
            ],
            ["lang", "source", "term", "count", "documents"],
        )


def term_counts(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """(lang, source, term, count, documents), with one row with an empty term for each group."""
    names = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang, source)]
    counted = docs.select(*names, text).mapInArrow(
        _count_terms, "lang string, source string, term string, count long, documents long"
    )
    sums = [F.sum(c).alias(c) for c in ("count", "documents")]
    return counted.groupBy("lang", "source", "term").agg(*sums)


def share(count: str, words: str, rules: AuditRules) -> Column:
    """The smoothed share of ``words`` in billionths that ``count`` of them are: rounded down, and one."""
    return F.expr(
        f"1 + (cast({rules.unit} as decimal(20, 0)) * ({count} + {rules.smoothing}))"
        f" div ({words} + {rules.smoothing} * vocabulary)"
    )


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length code of a column: where each run of equal values ends, and its value."""
    ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
    return ends, column[ends - 1]


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The sum of absolute differences of two run-length coded columns of one length."""
    ends = np.union1d(a[0], b[0])
    values = [v[np.searchsorted(e, ends)] for e, v in (a, b)]
    return int(np.abs(values[0] - values[1]) @ np.diff(ends, prepend=0))


def coded_columns(source: np.ndarray, term: np.ndarray, shares: np.ndarray, absent: np.ndarray) -> list:
    """Each source's column of shares as runs, from its own terms and its share of a missing term.

    The terms stand in the order of their shares in the sources with the most terms, which
    brings those with equal counts together.
    """
    held = np.bincount(source, minlength=len(absent))
    size = int(term.max()) + 1 if len(term) else 0
    by_source = np.split(np.argsort(source, kind="stable"), np.cumsum(held)[:-1])

    def column(i: int, places: np.ndarray) -> np.ndarray:
        full = np.full(size, absent[i])
        full[places[by_source[i]]] = shares[by_source[i]]
        return full

    leading = np.argsort(-held, kind="stable")[:ORDERED_BY]
    order = np.lexsort([column(i, term) for i in leading[::-1]])
    place = np.argsort(order)[term] if size else term
    return [runs(column(i, place)) for i in range(len(absent))] if size else []


def _compare(rows: pa.Table) -> pa.Table:
    """The difference of each two sources over one piece of a language's vocabulary.

    Rows without a term tell a source's share of the terms that it lacks.
    """
    names, terms = (rows[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    source = names.indices.to_numpy()
    shares = rows["share"].to_numpy()
    with_term = terms.is_valid().to_numpy(zero_copy_only=False)
    absent = np.zeros(len(names.dictionary), np.int64)
    absent[source[~with_term]] = shares[~with_term]
    term = terms.indices.drop_null().to_numpy().astype(np.int64)
    columns = coded_columns(source[with_term], term, shares[with_term], absent)
    first, second = np.triu_indices(len(absent), 1)
    sums = [difference(columns[i], columns[j]) if columns else 0 for i, j in zip(first, second)]
    return pa.table(
        {
            "lang": pa.array([rows["lang"][0].as_py()] * len(sums), pa.string()),
            "source": names.dictionary.take(pa.array(first)),
            "item": names.dictionary.take(pa.array(second)),
            "value": pa.array(sums, pa.int64()),
        }
    )


def kept_counts(counts: DataFrame, rules: AuditRules) -> DataFrame:
    """(lang, source, term, count, total) of the terms that enough documents of the language have."""
    kept = (
        counts.where("term != ''")
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("total"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= rules.least_documents)
    )
    return counts.join(kept.drop("documents"), ["lang", "term"]).select("lang", "source", "term", "count", "total")


def group_sizes(counts: DataFrame, held: DataFrame) -> DataFrame:
    """(lang, source, words, terms, lang_words, vocabulary) of every group, over the kept terms."""
    by_group = held.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("terms"))
    by_lang = (
        held.groupBy("lang", "term").agg(F.first("total").alias("total"))
        .groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count(F.lit(1)).alias("vocabulary"))
    )
    groups = counts.where("term = ''").select("lang", "source")
    return groups.join(by_group, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)


def source_differences(shares: DataFrame, groups: DataFrame, rules: AuditRules) -> DataFrame:
    """(lang, source, item, value): the difference of each source from each other one of its language."""
    pieces = F.greatest(F.ceil(F.col("vocabulary") / rules.piece), F.lit(1)).cast("int")
    absent = F.when(F.col("vocabulary") > 0, share("0", "words", rules)).otherwise(F.lit(0).cast("long"))
    lacking = groups.select(
        "lang", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), "source",
        F.lit(None).cast("string").alias("term"), absent.alias("share"),
    )
    having = shares.select("lang", F.pmod(F.hash("term"), pieces).alias("piece"), "source", "term", "share")
    compared = having.union(lacking).groupBy("lang", "piece").applyInArrow(
        _compare, "lang string, source string, item string, value long"
    )
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    ends = F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")
    sums = compared.groupBy("lang", *ends).agg(F.sum("value").alias("value"))
    return sums.select("lang", "value", F.explode(both).alias("pair")).select("lang", "pair.*", "value")


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    rules: AuditRules = AuditRules(),
) -> DataFrame:
    """(lang, source, part, item, value, rank), ranked from the largest value in each source and part.

    Part ``pair`` has how much each other source of the language differs. Part ``term`` has the
    terms that a source uses more than its language does, and by how much; only the first ones.
    """
    counts = cut_lineage(term_counts(docs, text, lang, source))
    held = cut_lineage(kept_counts(counts, rules))
    groups = cut_lineage(group_sizes(counts, held))
    sizes = groups.select(F.struct("lang", "source").alias("group"), "words", "terms", "lang_words", "vocabulary")
    rows = held.withColumn("group", F.struct("lang", "source"))
    shares = join_values(rows, sizes, "group", "terms", spread_by="term").withColumn(
        "share", share("count", "words", rules)
    )
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = F.col("share") - share("total", "lang_words", rules)
    terms = shares.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    top = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rules.top_terms)
    pairs = source_differences(shares, groups, rules).withColumn("rank", F.row_number().over(order))
    parts = [
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", pairs), ("term", top))
    ]
    return parts[0].union(parts[1])
