"""Judge documents by the text that they repeat within themselves.

A suffix array over the words of a document puts equal beginnings side by side.
The longest common prefix of neighbours gives, for each word, the longest run
from there that occurs again in the document; these runs are the spans of the
maximal repeated substrings. Their union is the repeated part. A document is
rejected if it is too short, if too much of it is repeated, or if one repeat is
too long.

Words are runs of characters other than ASCII white space and compare exactly.
The suffixes of many documents are sorted together for speed; a word of one
document never equals one of another there. Null and empty texts have no words
and are rejected as too short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text

SYMBOLS = "#*$%&|<>"
#: Words whose suffixes are sorted together. A longer document is sorted alone.
TOGETHER = 100_000


@dataclass(frozen=True)
class RepetitionRules:
    """Limits for a document that stays."""

    least_words: int = 10
    #: A repeat counts from this many words on.
    repeat_words: int = 5
    #: Share of the words, in percent, that repeats may cover.
    most_repeated_percent: int = 20
    #: Words in the longest passage that may occur twice.
    longest_repeat: int = 200


def longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on occur again elsewhere in its document.

    ``words`` numbers the words and ``document`` the document of each, ascending.
    Suffixes are ranked by their first 1, 2, 4, ... words. A rank is the place of
    the first suffix with that beginning; only tied suffixes are sorted again.
    """
    n = len(words)
    place = np.empty(n, np.int64)
    tied = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    key = document.astype(np.int64) * (int(words.max()) + 1) + words
    levels: list[np.ndarray] = []
    width = 0
    while len(tied):
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        old = rank[tied]
        index = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, index, 0))
        slot = old + index - group
        first = np.diff(key, prepend=-1) != 0
        rank[tied] = slot[np.maximum.accumulate(np.where(first, index, 0))]
        place[slot] = tied
        rank[n] = -1
        levels.append(rank.copy())
        width = 2 * width or 1
        alone = first & np.append(first[1:], True)
        tied = np.sort(tied[~alone])
        after = np.minimum(tied + width, n)
        inside = (after < n) & (document[np.minimum(after, n - 1)] == document[tied])
        key = rank[tied] * (n + 1) + np.where(inside, rank[after] + 1, 0)
    left, right = place[:-1], place[1:]
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    for k in range(len(levels) - 1, -1, -1):
        at = np.minimum(left[live] + common[live], n), np.minimum(right[live] + common[live], n)
        common[live[levels[k][at[0]] == levels[k][at[1]]]] += 1 << k
    found = np.zeros(n, np.int64)
    found[left] = common
    found[right] = np.maximum(found[right], common)
    return found


def repeated_words(texts: list[list[bytes]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each document: the words inside repeats of ``least`` or more, and the longest repeat."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    covered, longest = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    if not sizes.sum():
        return covered, longest
    number: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter((number[w] for text in texts for w in text), np.int64, sizes.sum())
    document = np.repeat(np.arange(len(texts)), sizes)
    run = longest_repeats(words, document)
    starts = np.flatnonzero(run >= least)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + run[starts], 1)
    inside = np.cumsum(edges)[:-1] > 0
    covered += np.bincount(document[inside], minlength=len(texts))
    np.maximum.at(longest, document[starts], run[starts])
    return covered, longest


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    return len(lines) - len(set(lines))


REPORT = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "longest_repeat": pa.int64(),
}


def _groups(texts: Iterable[str]) -> Iterator[tuple[list[str], list[list[bytes]]]]:
    """The texts with their words, in groups of TOGETHER words or little more."""
    group, words, held = [], [], 0
    for text in texts:
        found = text.encode("utf-8", "surrogatepass").split()
        if held and held + len(found) > TOGETHER:
            yield group, words
            group, words, held = [], [], 0
        group.append(text)
        words.append(found)
        held += len(found)
    if group:
        yield group, words


def measure(texts: Iterable[str], repeat_words: int) -> dict[str, list[int]]:
    """The columns of REPORT for each text."""
    out: dict[str, list[int]] = {name: [] for name in REPORT}
    for group, words in _groups(texts):
        covered, longest = repeated_words(words, repeat_words)
        out["n_words"] += map(len, words)
        out["word_chars"] += [len(t) - sum(map(t.count, " \t\n\x0b\f\r")) for t in group]
        out["n_symbols"] += [sum(map(t.count, SYMBOLS)) for t in group]
        out["n_dup_lines"] += map(repeated_lines, group)
        out["n_repeat_words"] += covered.tolist()
        out["longest_repeat"] += longest.tolist()
    return out


def repetition(text: Column | str, rules: RepetitionRules = RepetitionRules()) -> Column:
    """What a text column repeats: a struct with the fields of REPORT."""

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in REPORT]))
    def measured(texts: pa.Array) -> pa.Array:
        columns = measure(each_text(texts), rules.repeat_words)
        return pa.StructArray.from_arrays(
            [pa.array(columns[name], kind) for name, kind in REPORT.items()], names=list(REPORT)
        )

    return measured(text)


def fails_limits(report: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """True for a document that is too short or repeats too large a share of itself."""
    repeated = 100 * report["n_repeat_words"]
    return (report["n_words"] < rules.least_words) | (
        repeated > rules.most_repeated_percent * report["n_words"]
    )


def is_kept(report: Column, rules: RepetitionRules = RepetitionRules()) -> Column:
    """True for a document within all limits, that on the longest repeat included."""
    return ~fails_limits(report, rules) & (report["longest_repeat"] <= rules.longest_repeat)
