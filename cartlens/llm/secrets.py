"""Find credentials in texts through a trigram index.

Each rule is a regular expression. From it follows a Boolean query over
trigrams that every match must contain (see ``trigrams``). An inverted index
lists, for each of these trigrams, the documents that hold it; intersecting the
lists leaves the few documents in which a rule can match at all, and only there
the expression itself runs. A rule without mandatory trigrams, such as a long
hexadecimal number, is run on every text.

Only Spark SQL functions are used. Null texts count as empty. Rows that repeat a
document id, or have none, share its index entries, which may only add
candidates: every text is matched for itself, so the result stays exact. An empty
table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartlens.llm.spans import SPAN
from cartlens.llm.trigrams import required_trigrams


@dataclass(frozen=True)
class Rule:
    """What to look for. A match counts if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = True


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a fixed prefix of their own, which the base rules miss.
PREFIX_RULES = (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", base=False),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", base=False),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}", base=False),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", base=False),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", base=False),
)
RULES = BASE_RULES + PREFIX_RULES
KINDS = tuple(rule.kind for rule in BASE_RULES)


def trigram_postings(docs: DataFrame, doc_id: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row (trigram, id) for each of ``trigrams`` that a text holds."""
    lowered = docs.select(F.col(doc_id).alias("id"), F.lower(text).alias("body"))
    held = F.array_compact(
        F.array(*[F.when(F.contains("body", F.lit(t)), F.lit(t)) for t in trigrams])
    )
    return lowered.select(F.explode(held).alias("trigram"), "id")


def candidates(docs: DataFrame, doc_id: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, one Boolean column per indexed rule) of the documents where a rule can match.

    A document is in the intersection of some posting lists if it occurs in as
    many of them as there are lists. Occurrences are summed before the shuffle.
    """
    queries = {r.kind: q for r in rules if (q := required_trigrams(r.pattern)) is not None}
    trigrams = sorted({t for query in queries.values() for lists in query for t in lists})
    postings = trigram_postings(docs, doc_id, text, trigrams)
    alternatives = {
        f"{kind}_{i}": lists for kind, query in queries.items() for i, lists in enumerate(query)
    }
    counts = postings.groupBy("id").agg(
        *[
            F.sum(F.col("trigram").isin(*sorted(lists)).cast("int")).alias(name)
            for name, lists in alternatives.items()
        ]
    )
    possible = {
        kind: F.greatest(
            *[F.col(f"{kind}_{i}") >= len(lists) for i, lists in enumerate(query)], F.lit(False)
        )
        for kind, query in queries.items()
    }
    found = counts.select("id", *[p.alias(kind) for kind, p in possible.items()])
    return found.where(F.greatest(*[F.col(kind) for kind in queries], F.lit(False)))


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in a text, in order: (rank, place, gap, size, counted), all lengths.

    Spark returns matches without their places. Cutting the text at the matches
    gives the stretches between them, so places follow from adding up lengths.
    The last stretch has no match behind it.
    """
    pattern = F.lit(rule.pattern)

    def lengths(texts: Column) -> Column:
        return F.transform(texts, lambda s: F.length(s))

    measured = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("counted"),
    )
    numbered = F.transform(
        measured,
        lambda m, place: F.struct(
            F.lit(rank).alias("rank"), place.alias("place"), m["gap"].alias("gap"),
            m["size"].alias("size"), m["counted"].alias("counted"),
        ),
    )
    return F.when(F.rlike(text, pattern), numbered)


def placed_spans(found: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(id, spans) from rows (id, row, found), with the matches of all rules in ``found``.

    A row per match carries lengths only, and a running sum places it, so the time
    grows with the number of matches, however many one text has.
    """
    each = found.select("id", "row", F.explode_outer("found").alias("m")).select("id", "row", "m.*")
    so_far = W.partitionBy("row", "rank").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far).cast("int")
    # Dealt by row once, for the running sums and for collecting them.
    placed = each.repartition("row").withColumn("end", end)

    def of_rule(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("rank"))

    span = F.struct(
        of_rule([r.kind for r in rules]).alias("kind"),
        (F.col("end") - F.col("size")).alias("start"),
        F.col("end"),
        of_rule([r.base for r in rules]).alias("base"),
    ).cast(SPAN)
    counts = F.col("size").isNotNull() & (F.col("counted") >= of_rule([r.least for r in rules]))
    keyed = F.struct((F.col("end") - F.col("size")).alias("at"), "rank", span.alias("span"))
    spans = F.transform(F.array_sort(F.collect_list(F.when(counts, keyed))), lambda s: s["span"])
    return placed.groupBy("row").agg(F.first("id").alias("id"), spans.alias("spans")).select("id", "spans")


def find_secrets(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """(id, spans) of every row of ``docs``; spans stand by start, then in the rules' order."""
    indexed = [r.kind for r in rules if required_trigrams(r.pattern) is not None]
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("body"))
    possible = candidates(docs, doc_id, text, rules).withColumnRenamed("id", "candidate")
    joined = texts.join(possible, F.col("id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<rank:int,place:int,gap:int,size:int,counted:int>>")
    by_rule = [
        F.coalesce(F.when(F.col(r.kind), found) if r.kind in indexed else found, none)
        for r, found in ((r, matches(F.col("body"), r, i)) for i, r in enumerate(rules))
    ]
    found = joined.select("id", F.monotonically_increasing_id().alias("row"), F.flatten(F.array(*by_rule)).alias("found"))
    return placed_spans(found, rules).withColumnRenamed("id", doc_id)
