"""Find personal data in texts, also where it is disguised, and report source offsets.

Plain patterns find email addresses, IPv4 addresses, payment cards and phone
numbers. A chain of transducers then rewrites each text that shows a
disguise: look-alike letters become Latin ones, spelled digits in numbers become
digits, and "(at)" and "dot" become "@" and ".". The same patterns run on the
rewritten text, and every hit is mapped back to the characters it came from.

Null texts count as empty and have no spans. Repeated rows are scanned each for
itself; other columns are carried through untouched.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import each_text
from cartlens.llm.spans import SPAN

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones, each above its look-alike.
LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁѵΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι",
    "ABEKMHOPCTXaeopcyxijsdvABEZHIKMNOPTYXovi",
)
ZERO_WIDTH = "­​‌‍⁠﻿"
FOREIGN = re.compile(f"[Ͱ-ԯ٠-٩۰-۹०-९！-～Ⓐ-ⓩ𝐀-𝟿{ZERO_WIDTH}]")

DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_WORD = "|".join(DIGIT_WORDS)
SPELLED = re.compile(rf"\b(?:{_WORD})(?:[ -](?:{_WORD}))*\b", re.I)
_DOT = r" ?[\[({<] ?dot ?[\])}>] ?| dot "
#: What makes the spelled digits beside it part of a number. Alone, fewer than four are prose.
NUMBER_BEFORE = re.compile(rf"(?:[0-9+][ ().-]{{0,3}}|{_DOT})\Z", re.I)
NUMBER_AFTER = re.compile(rf"[ ().-]{{0,3}}[0-9]|(?:{_DOT})(?:[0-9]|(?:{_WORD})\b)", re.I)
BRACKETED = re.compile(r" ?[\[({<] ?(at|dot) ?[\])}>] ?", re.I)
NUMBER_DOT = re.compile(r"(?<=[0-9]) dot (?=[0-9])", re.I)
#: An "at" before a spoken domain, or any "@": its domain and local part may have spoken dots.
SPOKEN = re.compile(r"(?: at |@)([a-z0-9-]+(?:(?:\.| dot )[a-z0-9-]+)* dot [a-z]{2,})\b|@", re.I)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their ``@``: the local part is the run of its characters just before it."""
    end, after = 0, 0
    for m in AT_DOMAIN.finditer(text):
        at = m.start()
        # A local part holds no "@", so the run cannot begin before the last one.
        low = max(end, text.rfind("@", after, at) + 1, after)
        start = low + len(text[low:at].rstrip(LOCAL_PART))
        after = at + 1
        if start < at:
            end = m.end()
            yield start, end


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for m in FOUR_NUMBERS.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for m in DIGIT_RUN.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for m in DIALLED.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


FINDERS = (emails, ip_addresses, cards, phones)


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every identifier that the plain patterns find."""
    return [(start, kind, end) for kind, find in enumerate(FINDERS) for start, end in find(text)]


class Aligned:
    """A text with, for each stretch of it, the source characters it came from."""

    def __init__(self, text: str):
        self.text = text
        self.steps: list[tuple[list[int], list[int], list[int], list[int]]] = []

    def rewrite(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace the (start, end) stretches, given in order and apart from each other."""
        if not changes:
            return
        parts: list[str] = []
        new_start, new_end, old_start, old_end = [], [], [], []
        length = done = 0
        for start, end, put in changes:
            parts += [self.text[done:start], put]
            length += start - done
            new_start.append(length)
            length += len(put)
            new_end.append(length)
            old_start.append(start)
            old_end.append(end)
            done = end
        parts.append(self.text[done:])
        self.text = "".join(parts)
        self.steps.append((new_start, new_end, old_start, old_end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span behind the span of the rewritten text."""
        for new_start, new_end, old_start, old_end in reversed(self.steps):
            i = bisect_right(new_start, start) - 1
            if i >= 0:
                inside = start < new_end[i]
                start = old_start[i] if inside else old_end[i] + start - new_end[i]
            i = bisect_right(new_start, end - 1) - 1
            if i >= 0:
                inside = end <= new_end[i]
                end = old_end[i] if inside else old_end[i] + end - new_end[i]
        return start, end


@lru_cache(4096)
def plain_character(c: str) -> str:
    """The ASCII character that ``c`` stands for: nothing for a zero-width one."""
    if c in ZERO_WIDTH:
        return ""
    if c >= "Ⓐ":  # full-width characters, letters in circles and in mathematical styles
        c = unicodedata.normalize("NFKC", c)
    if (digit := unicodedata.decimal(c, None)) is not None:
        return str(digit)
    return c.translate(LOOKALIKES)


def without_lookalikes(text: str) -> list[tuple[int, int, str]]:
    hits = ((m.start(), m[0], plain_character(m[0])) for m in FOREIGN.finditer(text))
    return [(at, at + 1, plain) for at, found, plain in hits if found != plain]


def without_spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """Spelled digits that are four or more, or stand beside digits, "+" or a disguised dot."""
    changes = []
    done = 0
    for m in SPELLED.finditer(text):
        start, end = m.span()
        words = re.split("[ -]", m[0].lower())
        if (
            len(words) > 3
            or (changes and start - done <= 3 and not text[done:start].strip(" ().-"))
            or NUMBER_BEFORE.search(text[max(0, start - 9) : start])
            or NUMBER_AFTER.match(text, end)
        ):
            changes.append((start, end, "".join(DIGIT_WORDS[w] for w in words)))
            done = end
    return changes


def without_brackets(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in BRACKETED.finditer(text)]


def without_number_dots(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), ".") for m in NUMBER_DOT.finditer(text)]


def spoken_dots_before(text: str, end: int, low: int) -> list[tuple[int, int, str]]:
    """The " dot "s of the local part that ends at ``end`` and begins at ``low`` or later."""
    changes = []
    while True:
        start = end
        while start > low and text[start - 1] in LOCAL_PART:
            start -= 1
        end_before = start - len(" dot ")
        if start == end or end_before <= low or text[end_before:start].lower() != " dot ":
            return changes[::-1]
        if text[end_before - 1] in LOCAL_PART:
            changes.append((end_before, start, "."))
        end = end_before


def without_spoken_signs(text: str) -> list[tuple[int, int, str]]:
    changes = []
    done = 0
    for m in SPOKEN.finditer(text):
        changes += spoken_dots_before(text, m.start(), done)
        done = m.end()
        if m[1]:
            changes.append((m.start(), m.start(1), "@"))
            changes += [
                (m.start(1) + dot.start(), m.start(1) + dot.end(), ".")
                for dot in re.finditer(" dot ", m[1], re.I)
            ]
    return changes


TRANSDUCERS = (
    without_lookalikes,
    without_spelled_digits,
    without_brackets,
    without_number_dots,
    without_spoken_signs,
)


def find_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, kind number, end, base) of all identifiers, by start and kind.

    A hit in the rewritten text counts only if it touches no plain hit of its kind.
    """
    base = identifiers(text)
    found = [(start, kind, end, True) for start, kind, end in base]
    aligned = Aligned(text)
    for transducer in TRANSDUCERS:
        aligned.rewrite(transducer(aligned.text))
    if aligned.steps:
        plain = {kind: sorted((s, e) for s, k, e in base if k == kind) for kind in range(len(KINDS))}
        for start, kind, end in identifiers(aligned.text):
            start, end = aligned.source(start, end)
            before = bisect_right(plain[kind], (end, -1)) - 1
            if before < 0 or plain[kind][before][1] <= start:
                found.append((start, kind, end, False))
    return sorted(found)


ARROW_SPAN = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]
)


@F.arrow_udf(T.ArrayType(SPAN))
def _spans(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            [{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in find_spans(t)]
            for t in each_text(texts)
        ],
        pa.list_(ARROW_SPAN),
    )


def personal_data(text: Column | str) -> Column:
    """All personal data in a text column: an array of spans (see ``spans``)."""
    return _spans(F.col(text) if isinstance(text, str) else text)
