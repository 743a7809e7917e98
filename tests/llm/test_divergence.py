"""The audit of sources against a plain version in exact integers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartlens.llm import divergence
from cartlens.llm.divergence import AuditRules, audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string, value long"
WORDS = "river Stone élan water LIGHT night über day road 12 a-b tree Ω wind rain snow leaf bird".split()


def documents(seed: int = 11) -> list[tuple]:
    """Texts whose words lean to some part of the list by source; odd rows and repeats among them."""
    random = np.random.default_rng(seed)
    rows = []
    for i in range(160):
        source = ["a", "b", "", None, "Z", "é"][i % 6]
        at = random.integers(0, 6) + 2 * (i % 6)
        text = " ".join(WORDS[(at + j) % len(WORDS)] for j in random.integers(0, 7, 12))
        rows.append((i, text, ["en", None, ""][i % 3], source, "x", 1))
    rows += [(1, None, "en", "a", "x", 1), (None, "", "none", "a", "x", 1), (2, "rare", "none", "b", "x", 1)]
    return rows + rows[:9]


def plain_audit(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, having in documents.items():
        kept = [t for t, n in having.items() if n >= least]
        sources = [s for a, s in counts if a == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(held: Counter) -> dict[str, int]:
            below = sum(held[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (held[t] + 5) // below for t in kept}

        q = shares(whole)
        for source in sources:
            p = shares(counts[lang, source])
            others = {o: shares(counts[lang, o]) for o in sources if o != source}
            parts = {
                "pair": {o: sum(abs(p[t] - r[t]) for t in kept) for o, r in others.items()},
                "term": {t: p[t] - q[t] for t in kept if counts[lang, source][t] and p[t] > q[t]},
            }
            for part, values in parts.items():
                ranked = sorted(values.items(), key=lambda item: (-item[1], item[0].encode()))
                ranked = ranked if part == "pair" else ranked[:top]
                out += [(lang, source, part, *item, i + 1) for i, item in enumerate(ranked)]
    return sorted(out)


def test_audit_equals_a_plain_version(spark):
    rows = documents()
    # Small pieces, so that a vocabulary has several.
    rules = AuditRules(least_documents=8, top_terms=3, piece=4)
    found = audit_sources(spark.createDataFrame(rows, SCHEMA), rules=rules)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, least=8, top=3)


def test_audit_of_an_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=60))
def test_run_lengths_give_the_sum_of_differences(pairs):
    a, b = np.array(pairs).T
    assert divergence.difference(divergence.runs(a), divergence.runs(b)) == np.abs(a - b).sum()
