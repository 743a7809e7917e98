"""Which trigrams must a text hold for a regular expression to match in it?

The answer is a Boolean query in disjunctive form: a list of alternatives, each
the set of trigrams that must all occur. None means that the expression can
match without any fixed trigram, so an index can't narrow its search.
Trigrams are lower-case, to be looked up in lower-cased text.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser

#: Sets of strings above this size are given up; that only widens a query.
MOST_STRINGS = 64

Query = list[frozenset[str]] | None


def trigrams_of(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def required_trigrams(pattern: str) -> Query:
    """The trigram query of a regular expression."""
    return _simplified(_of_sequence(list(parser.parse(pattern))))


def _simplified(query: Query) -> Query:
    """Without alternatives that another one already covers."""
    if query is None or frozenset() in query:
        return None
    kept = {q for q in query if not any(other < q for other in query)}
    return sorted(kept, key=sorted)


def _strings(item) -> set[str] | None:
    """Every string that a part of the expression can match, if they are few."""
    kind, arg = item
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg):
        return {chr(c).lower() for _, c in arg}
    if kind is op.SUBPATTERN:
        return _joined(map(_strings, arg[-1]))
    if kind is op.BRANCH:
        options = [_joined(map(_strings, option)) for option in arg[1]]
        return None if None in options else set().union(*options)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[1] <= 4:
        once = _joined(map(_strings, arg[2]))
        if once is not None:
            repeats = (_joined([once] * n) for n in range(arg[0], arg[1] + 1))
            options = list(repeats)
            return None if None in options else set().union(*options)
    if kind is op.AT:
        return {""}
    return None


def _joined(parts) -> set[str] | None:
    strings = {""}
    for part in parts:
        if part is None or len(strings) * len(part) > MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, part)}
    return strings


def _of_sequence(items: list) -> Query:
    """The strictest query among the runs of parts with few strings, and the parts between."""
    queries, run = [], {""}
    for item in [*items, None]:
        strings = item and _strings(item)
        longer = _joined([run, strings]) if strings else None
        if longer is not None:
            run = longer
            continue
        queries.append(_simplified([trigrams_of(s) for s in run]))
        run = strings or {""}
        if item and strings is None:
            queries.append(_of_part(item))
    known = [q for q in queries if q is not None]
    return max(known, key=lambda q: min(map(len, q)), default=None)


def _of_part(item) -> Query:
    kind, arg = item
    if kind is op.SUBPATTERN:
        return _simplified(_of_sequence(list(arg[-1])))
    if kind is op.BRANCH:
        options = [_simplified(_of_sequence(list(option))) for option in arg[1]]
        return None if None in options else [q for option in options for q in option]
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and arg[0] > 0:
        return _simplified(_of_sequence(list(arg[2])))
    return None
