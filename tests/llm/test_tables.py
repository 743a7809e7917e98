"""Operators that compare documents or learn from them, against brute force on small tables.

All texts and labels here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from math import comb

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import exact_dedup, mixing, passages, quality, simhash
from cartlens.llm.batches import prepare_workers
from cartlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string"


def table(spark, texts, parts=3):
    prepare_workers(spark)
    rows = [
        (i, t, "en", [None, "b", "a", ""][i % 4], len(t or ""), "clash") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def sample(seed: int, count: int = 150) -> list[str | None]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 12))) for _ in range(count)]
    return [*texts, *texts[:40], None, "", " \n", texts[0].replace(" ", "\t ")]


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(0)
    for count in (1, 2, 3, 700):
        values = np.unique(rng.integers(0, 2**63, count).astype(np.uint64) * np.uint64(2))
        assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(values), len(values)) == values).all()
    ends = np.array([0, 1, 2**64 - 1], np.uint64)
    assert (exact_dedup.golomb_decode(exact_dedup.golomb_encode(ends), 3) == ends).all()


def test_exact_copies_match_brute_force(spark):
    texts = sample(1)
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups["".join((text or "").split())].append((-len(text or ""), i))
    wanted = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    found = exact_dedup.exact_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == wanted


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    wanted = {i: 0 for i in range(61)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in found} == wanted
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def plain_simhash(text: str) -> int:
    words = text.lower().split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


@pytest.mark.parametrize("bits", [2, 3])
def test_near_copies_match_brute_force(spark, bits):
    rng = random.Random(5)
    base = [" ".join(rng.choices("abcdefghijklmnopqrst", k=400)) for _ in range(12)]
    texts = [*base, None, "", "a"]
    for text in base * 6:
        words = text.split()
        words[rng.randrange(400)] = "zz"
        texts.append(" ".join(words))
    prints = [plain_simhash(t or "") for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= bits)
    found = simhash.near_duplicates(table(spark, texts), bits=bits).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(root))
    assert len(set(root)) < len(set(prints))


def test_hypergeometric_draws(spark):
    draw = mixing.hypergeometric(
        F.lit(50).cast("long"), F.lit(20).cast("long"), F.lit(10).cast("long"), mixing.uniform(F.col("id"))
    )
    counts = dict(spark.range(20_000).groupBy(draw).count().collect())
    for k in range(11):
        wanted = comb(20, k) * comb(30, 10 - k) / comb(50, 10)
        assert abs(counts.get(k, 0) / 20_000 - wanted) < 0.015


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    texts = ["w " * rng.randint(0, 60) for _ in range(300)] + [None, "x " * 3000]
    docs = table(spark, texts)
    found = mixing.taken_words(mixing.mix(docs)).collect()
    again = mixing.taken_words(mixing.mix(docs.repartition(5))).collect()
    taken = {r.doc_id: r.taken for r in found}
    assert sorted(taken) == list(range(len(texts)))
    assert sum(taken.values()) == sum(r.taken for r in again)
    by_source = defaultdict(lambda: [0, 0.0, 0])
    for r in found:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r["size"]
        source = by_source[[None, "b", "a", ""][r.doc_id % 4]]
        source[:] = source[0] + r.taken, r.target, r.source_size
    for words, target, size in by_source.values():
        assert abs(words - target) <= 1 and target <= 3 * size + 1e-6
    assert "Python" not in mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()


def test_mix_shards_have_a_bounded_size(spark):
    docs = table(spark, [f"{i} " * 50 for i in range(400)])
    for shard_words, least in ((1000, 20), (10**6, 1)):
        rules = mixing.MixRules(shard_words=shard_words, blocks_per_shard=10)
        sizes = mixing.mix(docs, rules=rules).where("words > 0").groupBy("shard").agg(F.sum("words")).collect()
        assert len(sizes) >= least and max(r[1] for r in sizes) <= shard_words * 1.5 + 50


def test_mixed_texts_stay_whole(spark):
    rng = random.Random(13)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 400))) for _ in range(150)]
    docs = table(spark, texts)
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] and r.n_chars == len(r.text) for r in found)
    targets = {r.source: r.target for r in mixing.mix(docs).select("doc_id", "target").join(docs, "doc_id").collect()}
    for source, target in targets.items():
        assert abs(sum(len(r.text.split()) for r in found if r.source == source) - target) <= 201


def test_shared_passages_are_found_anywhere(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(2000)]

    def prose(count: int) -> str:
        return " ".join(rng.choices(vocabulary, k=count))

    passage = [prose(90) for _ in range(10)]
    texts = [prose(rng.randint(0, 200)) for _ in range(120)]
    for i in range(40):
        texts[i] = f"{texts[i]} {passage[i % 10]} {prose(rng.randint(0, 80))}"
    texts += [None, "", prose(30) + " " + prose(60) * 2]
    shared = passages.shared_passages(table(spark, texts), str(tmp_path / "paragraphs"))
    found = {r.doc_id: r for r in passages.passages_by_document(shared).collect()}
    assert sorted(found) == list(range(40))
    assert all((found[i].repeated_words > 0) == (i >= 10) for i in found)


def test_repeats_are_cut_from_all_but_one_document(spark, tmp_path):
    rng = random.Random(17)

    def prose(count: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))

    passage = prose(120)
    texts = [f"{prose(30)}\n {passage}\n{prose(20)}" for _ in range(4)]
    texts += [prose(200), None, prose(90)]
    docs = table(spark, texts)
    # The last text comes three times: twice under one id, and once without any.
    again = docs.where("doc_id = 6").withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.union(docs.where("doc_id = 6")).union(again)
    cleaned = passages.without_repeats(docs, str(tmp_path / "paragraphs"))
    assert cleaned.columns == docs.columns
    found = defaultdict(list)
    for row in cleaned.collect():
        found[row.doc_id].append(row.text)
    assert [found[i] for i in (0, 4, 5)] == [[texts[i]] for i in (0, 4, 5)]
    for i in (1, 2, 3):
        rest, own = found[i][0].split(), texts[i].split()
        assert rest[:28] == own[:28] and rest[-18:] == own[-18:] and len(rest) < 50 + 30
    assert sorted(len(t.split()) > 60 for t in found[6] + found[None]) == [False, False, True]


def test_every_passage_of_fifty_words_is_found(spark, tmp_path):
    rng = random.Random(12)

    def prose(count: int) -> str:
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(count))

    passage = [prose(50) for _ in range(600)]
    texts = [f"{prose(40)} {p} {prose(40)}" for p in passage * 2]
    shared = passages.shared_passages(table(spark, texts), str(tmp_path / "paragraphs"))
    found = {r.doc_id: r for r in passages.passages_by_document(shared).collect()}
    assert sorted(found) == list(range(1200))
    assert all(r.first_ids == [i % 600] for i, r in found.items())
    # Similar paragraphs at the ends may reach a few words beyond the passage.
    lengths = [r.shared_words for r in found.values()]
    assert 15 <= min(lengths) and max(lengths) <= 60
    assert all(r.repeated_words == (r.shared_words if i >= 600 else 0) for i, r in found.items())


def test_similar_paragraphs_are_linked_in_crowded_bands(spark):
    rng = random.Random(11)
    template = [f"t{i}" for i in range(18)]
    texts = [" ".join([f"a{rng.randrange(40)}", *template, f"z{rng.randrange(40)}"]) for _ in range(150)]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 30))) for _ in range(50)]
    docs = table(spark, texts)
    sets = {}
    for text in texts:
        starts, ends, shingles = passages.paragraphs(text)
        for a, b in zip(starts, ends):
            inside = shingles[a : b - passages.SHINGLE + 1]
            sets[int(inside.sum().view(np.int64))] = frozenset(inside.tolist())
    everything = [(min(sets), c, True) for c in sets if c != min(sets)]
    pairs = spark.createDataFrame(everything, "a long, b long, crowded boolean")
    links = passages.similar(docs, "text", pairs, 0.8).collect()
    assert all(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a, b in links)
    root = {c: c for c in sets}

    def top(c):
        return c if root[c] == c else top(root[c])

    for a, b in links:
        root[top(a)] = top(b)
    near = [
        (a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    assert len(near) > 100 and all(top(a) == top(b) for a, b in near)


def test_quality_scores_follow_the_labels(spark):
    rng = random.Random(8)
    good = [" ".join(rng.choices(["house", "tree", "green", "walks."], k=60)) for _ in range(200)]
    bad = [" ".join(rng.choices(["BUY!!", "$$$", "NOW!!"], k=60)) for _ in range(200)]
    docs = table(spark, [*good, *bad, None]).select("doc_id", quality.statistics("text").alias("statistics"))
    labelled = docs.where("doc_id % 2 = 0").select(
        "statistics",
        (F.col("doc_id") < 200).cast("double").alias("label"),
        (F.col("doc_id") % 4 == 0).alias("calibrates"),
    )
    scores = dict(docs.select("doc_id", quality.fit_quality(labelled).score("statistics")).collect())
    assert all((scores[i] > 0.5) == (i < 200) for i in range(400)) and 0 <= scores[400] <= 1
    unlearnt = quality.fit_quality(labelled.where("false"))
    assert docs.select(unlearnt.score("statistics")).distinct().collect() == [(0.5,)]


def test_isotonic_values_never_fall():
    assert quality.isotonic(np.array([1.0, 3, 2, 5]), np.array([1.0, 1, 3, 1])).tolist() == [1, 2.25, 2.25, 5]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda s: s[0])
def test_stages_take_odd_and_empty_tables(spark, stage):
    texts = [*sample(9, 30), " ".join(map(str, range(300)))]
    docs = table(spark, texts)
    docs = docs.union(docs).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    found = stage[1](spark, docs, "")
    assert found.count() > 0
    if stage is not corpus_pipeline.STAGES[-1]:
        assert found.columns == docs.columns
    assert stage[1](spark, docs.where("false"), "").count() == 0


def test_dedup_stages_keep_one_of_each(spark):
    texts = [re.sub("a", str(i // 2), " ".join(["a b c d e f"] * 40)) for i in range(20)]
    docs = table(spark, texts)
    kept = corpus_pipeline.drop_copies(spark, docs.union(docs), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 20, 2))
