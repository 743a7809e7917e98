"""Operators that judge or encode each text for itself, against direct computations.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import bpe, jobs, pii, repetition, secrets, sequences
from cartlens.llm.batches import prepare_workers
from cartlens.llm.spans import spans_text
from cartlens.llm.trigrams import required_trigrams

ODD = [None, "", " ", "\n\n", "a", "word " * 4000, "x" * 5000, "é😀 ½ \x1c   日本語"]


def frame(spark, texts):
    prepare_workers(spark)
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")


def test_emails_and_addresses_match_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    four = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.b-_ 12", k=rng.randint(0, 18)))
        assert list(pii.emails(text)) == [m.span() for m in email.finditer(text)]
        wanted = [m.span() for m in four.finditer(text) if max(map(int, m[0].split("."))) < 256]
        assert list(pii.ip_addresses(text)) == wanted


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("to ann (at) mail (dot) org now", "email", "ann (at) mail (dot) org"),
        ("to ann at mail dot org.", "email", "ann at mail dot org"),
        ("to ann@mаil.org", "email", "ann@mаil.org"),
        ("call +one two three four five six seven eight nine one", "phone", None),
        ("call +1 415 five five five 0199 now", "phone", "+1 415 five five five 0199"),
        ("call +one (four one five) 555-0199 now", "phone", "+one (four one five) 555-0199"),
        ("host 192 dot 168 dot 0 dot 1 is up", "ip", "192 dot 168 dot 0 dot 1"),
        ("host ten, one nine two dot 168 (dot) zero dot one.", "ip", "one nine two dot 168 (dot) zero dot one"),
        ("to ann dot lee at mail dot org now", "email", "ann dot lee at mail dot org"),
        ("to ann dot lee (at) mail dot org now", "email", "ann dot lee (at) mail dot org"),
        ("call ＋1 (234) 555-１２３４ x", "phone", "＋1 (234) 555-１２３４"),
        ("𝒕𝒐 𝐚𝐧𝐧@𝐦𝐚𝐢𝐥.ⓞⓡⓖ 𝒏𝒐𝒘", "email", "𝐚𝐧𝐧@𝐦𝐚𝐢𝐥.ⓞⓡⓖ"),
        ("call +𝟏𝟐𝟑 𝟒𝟓𝟔 𝟕𝟖𝟗 𝟎𝟏, x", "phone", "+𝟏𝟐𝟑 𝟒𝟓𝟔 𝟕𝟖𝟗 𝟎𝟏"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, found):
    found = found or text[text.index("+") :]
    spans = [(pii.KINDS[k], text[s:e], base) for s, k, e, base in pii.find_spans(text)]
    assert spans == [(kind, found, False)]


def test_prose_is_left_alone():
    assert pii.find_spans("We met at noon. One two three dots at home; version 1.2.3.") == []
    assert pii.find_spans("In 1999 one of 3 dot com firms, at two dot five points, lost +5 or six.") == []


def plain_secrets(text: str) -> str:
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.I | re.A,
    )
    spans = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]{24,}", text)]
    spans += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
    order = ["assign", "access", "hex"]
    spans.sort(key=lambda s: (s[0], order.index(s[1])))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def test_secrets_match_a_plain_scan(spark):
    rng = random.Random(2)
    parts = ["token", "=", ": ", "api_key", "abcdef", "é", " ", "0123456789ab", "AKIA", "ABCDEFGH", '"', "PassWord"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(1500)] + ODD
    found = secrets.find_secrets(frame(spark, texts), rules=secrets.BASE_RULES)
    for row in found.select("doc_id", spans_text(F.col("spans")).alias("s")).collect():
        assert row.s == plain_secrets(texts[row.doc_id] or "")


def test_trigram_queries():
    assert required_trigrams("(abcd|xyz)q?[0-9]+") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert required_trigrams("[0-9a-f]{24,}") is None
    assert required_trigrams("ab?c") is None


def test_secret_scan_is_native(spark):
    plan = secrets.find_secrets(frame(spark, ["a"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_token_ids_equal_the_library(spark):
    path = jobs.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "1", "!", "\x1c", " ", "<|endoftext|>", "日"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(2000)]
    texts += [*ODD, "ab" * 2000, "don't <|endoftext|> stop"]
    codec = bpe.BytePairCodec(spark, path)
    rows = frame(spark, texts).select("doc_id", codec.encode("text").alias("ids"))
    both = frame(spark, texts).select("doc_id", codec.round_trip("text").alias("both")).collect()
    round_trips = {r.doc_id: (r.both.ids, r.both.text) for r in both}
    for row in rows.withColumn("back", codec.decode("ids")).collect():
        assert round_trips[row.doc_id] == (row.ids, row.back)
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_sequences_give_back_every_document(spark, tmp_path):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD, "ΟΔΟΣ a., b.c. x's", "<|endoftext|> İ ẞ", "one two three " * 700]
    folder = str(tmp_path)
    index = sequences.write_sequences(frame(spark, texts), folder, path, end_id=1, length=16)
    ids = sequences.stored_ids(folder, "file", "first", "n_tokens")
    start = 0
    for row in index.withColumn("ids", ids).orderBy("doc_id").collect():
        text = texts[row.doc_id] or ""
        wanted = library.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        assert (row.start, row.n_tokens) == (start, len(wanted))
        start += len(wanted)
    names = {row.file for row in index.collect()}
    real = sum(
        int(mask.sum())
        for file in (sequences.SequenceFile(folder, name) for name in names)
        for n in range(sum(file.file.get_batch(i).num_rows for i in range(file.file.num_record_batches)))
        for mask in [file.sequence(n)[1]]
    )
    assert real == start


def test_word_ids_of_random_words_equal_the_library():
    """Words of any letters, mostly with a full stop or comma behind them."""
    path = jobs.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        words = sequences.WordIds(file.read())
    rng = random.Random(21)
    letters = [chr(c) for c in range(0x21, 0x2100) if chr(c).isprintable()] + list("İıẞΣς'-") * 40
    for _ in range(4000):
        word = "".join(rng.choices(letters, k=rng.randint(1, 5))) + rng.choice([".", ",", "..", ".,", "", "x."])
        text = f"{word} son"
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
    assert words.encode("CUMHURİYETİ. son") != words.encode("CUMHURIYETI. son")


def plain_repetition(text: str) -> tuple[int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {
        j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)
    }
    longest = max(
        (
            n
            for i in range(len(words))
            for j in range(i)
            for n in range(5, len(words) - i + 1)
            if words[i : i + n] == words[j : j + n]
        ),
        default=0,
    )
    return len(inside), longest


def test_repetition_matches_brute_force():
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a ", "b ", "c\n", "é\t"], k=rng.randint(0, 40))) for _ in range(400)]
    found = repetition.measure([*texts, "", "x"], 5)
    for i, text in enumerate(texts):
        assert (found["n_repeat_words"][i], found["longest_repeat"][i]) == plain_repetition(text)


def test_repetition_verdicts_of_odd_texts(spark):
    rows = frame(spark, [*ODD, " ".join(map(str, range(50)))]).select(
        repetition.is_kept(repetition.repetition("text")).alias("kept")
    )
    assert [r.kept for r in rows.collect()] == [False] * len(ODD) + [True]


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
