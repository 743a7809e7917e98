"""Byte-pair encoding of texts into token ids, and back.

The vocabulary and merge rules come from a ``tokenizers`` JSON file of the
byte-level kind; the ids are those that library gives. A text falls into
pieces at its white space, and equal pieces have equal ids, so each task keeps
the pieces that it has seen and encodes only new ones, many at a time.

A short piece is a contiguous array of parts with the merge rank of each part and
its right neighbour. The least rank is found by a scan, the boundary behind it
is deleted and the ranks beside it are refreshed, until no pair can merge. The
arrays of many pieces stand in one matrix, one row each, so that numpy takes a
step in all of them at once. Long pieces, where scans would cost the square of
the length, keep their pairs in a heap.

Ids are binary: unsigned 32-bit integers, little end first. Null texts count as
empty and have no ids; null ids decode to an empty text.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text

SHORT = 48
#: Stretches of text that a task remembers; further ones are forgotten after use.
REMEMBERED = 300_000
#: Characters whose new pieces are encoded together.
TOGETHER = 1_000_000
NEVER = np.int32(2**31 - 1)

#: The split of byte-level BPE into pieces that merges never cross.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A boundary always lies between a visible character and white space after it. Python counts
# the separators 1C to 1F as white space and the split above does not.
STRETCHES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class Vocabulary:
    """Merge rules and tokens of one vocabulary file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = (
            re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        )
        letters = byte_letters()
        self.byte_ids = np.array([ids[letter] for letter in letters], np.int64)
        of_letter = {letter: b for b, letter in enumerate(letters)}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.tokens[i] = bytes(of_letter[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.rules = {
            int(pair): (rank, int(new)) for rank, (pair, new) in enumerate(zip(pairs, made))
        }
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks, self.made = pairs[order], order.astype(np.int32), made
        #: Packed ids of stretches; frequent ones come early and stay.
        self.known = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of neighbours; NEVER if they don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.pair_ranks[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of words of up to SHORT bytes, all in one matrix of parts."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        width = int(size.max()) + 1
        parts = np.full((len(words), width), -1, np.int64)
        filled = np.arange(width) < size[:, None]
        parts[filled] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(parts.shape, NEVER, np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        ranks[:, :-1][parts[:, 1:] < 0] = NEVER
        done = [b""] * len(words)
        rows = np.arange(len(words))
        columns = np.arange(width)
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            least = ranks[each, at]
            over = least == NEVER
            if over.any():
                for row, ids in zip(rows[over], parts[over]):
                    done[row] = ids[ids >= 0].astype("<u4").tobytes()
                go = ~over
                rows, parts, ranks, at, least = rows[go], parts[go], ranks[go], at[go], least[go]
                each = np.arange(len(rows))
                if not len(rows):
                    break
            # Delete the boundary behind the merged pair: all that follows moves up by one.
            parts[each, at] = self.made[least]
            moved = columns[None, :-1] > at[:, None]
            parts[:, :-1] = np.where(moved, parts[:, 1:], parts[:, :-1])
            ranks[:, :-1] = np.where(moved, ranks[:, 1:], ranks[:, :-1])
            for first in (at, np.maximum(at - 1, 0)):
                right = parts[each, np.minimum(first + 1, width - 1)]
                fresh = self.ranks(parts[each, first], np.maximum(right, 0))
                ranks[each, first] = np.where(right < 0, NEVER, fresh)
        return done

    def merge_long(self, word: bytes) -> bytes:
        """The packed ids of one word of any length, its pairs in a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        rules = self.rules
        heap = [
            (*rule, i, parts[i], parts[i + 1])
            for i in range(len(parts) - 1)
            if (rule := rules.get(parts[i] << 32 | parts[i + 1]))
        ]
        heap = [(rank, i, new, a, b) for rank, new, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j] = new, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                right = after[left] if left >= 0 else -1
                if right >= 0 and (rule := rules.get(parts[left] << 32 | parts[right])):
                    heapq.heappush(heap, (rule[0], left, rule[1], parts[left], parts[right]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def learn(self, stretches: set[str]) -> None:
        """Encode stretches of text that were not seen before."""
        split = {s: [w.encode("utf-8", "surrogatepass") for w in WORDS.findall(s)] for s in stretches}
        words = list({w for ws in split.values() for w in ws})
        short = sorted((w for w in words if len(w) <= SHORT), key=len)
        ids = {w: self.merge_long(w) for w in words if len(w) > SHORT}
        for i in range(0, len(short), 4096):
            some = short[i : i + 4096]
            ids.update(zip(some, self.merge_short(some)))
        for s, ws in split.items():
            self.known[s] = b"".join([ids[w] for w in ws])

    def encode_batch(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text. Texts are taken in groups, so that few stretches are in memory."""
        out: list[bytes] = []
        group: list[list[str]] = []
        held = 0
        for text in [*texts, None]:
            if text is not None:
                group.append(self.stretches(text))
                held += len(text)
            if held > TOGETHER or text is None:
                new = {s for stretches in group for s in stretches if s not in self.known}
                self.learn(new)
                out += [b"".join(map(self.known.__getitem__, stretches)) for stretches in group]
                if len(self.known) > REMEMBERED:
                    for s in new:
                        del self.known[s]
                group, held = [], 0
        return out

    def stretches(self, text: str) -> list[str]:
        if self.special_split is None or not any(s in text for s in self.special):
            return STRETCHES.findall(text)
        found: list[str] = []
        for i, part in enumerate(self.special_split.split(text)):
            if i % 2:
                found.append(part)
            else:
                found += STRETCHES.findall(part)
        return found

    def decode(self, ids: bytes) -> str:
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@lru_cache(2)
def vocabulary(source: str) -> Vocabulary:
    return Vocabulary(source)


class BytePairCodec:
    """Columns that encode and decode with the vocabulary file at ``path``.

    The file, of one or two megabytes, is read here and sent to the tasks.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            source = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(T.BinaryType())
        def encode(texts: pa.Array) -> pa.Array:
            ids = vocabulary(source.value).encode_batch(each_text(texts))
            return pa.array(ids, pa.binary())

        @F.arrow_udf(T.StringType())
        def decode(ids: pa.Array) -> pa.Array:
            words = vocabulary(source.value)
            return pa.array([words.decode(i.as_py() or b"") for i in ids], pa.string())

        @F.arrow_udf(
            T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])
        )
        def both(texts: pa.Array) -> pa.Array:
            words = vocabulary(source.value)
            ids = words.encode_batch(each_text(texts))
            back = pa.array(map(words.decode, ids), pa.string())
            return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), back], names=["ids", "text"])

        self._encode, self._decode, self._both = encode, decode, both

    def encode(self, text: Column | str) -> Column:
        """Packed token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of packed token ids; bytes that form no character become U+FFFD.

        For texts that are encoded in the same plan, ``round_trip`` does both in one pass.
        """
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """A struct (ids, text): the packed ids of a text, and the text that they decode to."""
        return self._both(text)


def count_ids(ids: Column | str) -> Column:
    """How many tokens a column of packed ids holds."""
    return (F.octet_length(ids) / 4).cast("long")
