"""Which trigrams a text must hold for a regular expression to match.

A pattern is read as runs of enumerable text (letters, small sets, alternatives,
options) between parts that can be anything. Every run gives one condition: for
at least one of its strings all trigrams are present. All is in lower case.
"""

from __future__ import annotations

from re import _constants as op, _parser

MOST = 128

#: All conditions must hold; each is a list of alternatives; an alternative is a set of trigrams.
Query = list[list[frozenset[str]]]


def _product(a: set[str] | None, b: set[str] | None) -> set[str] | None:
    return {x + y for x in a for y in b} if a is not None and b is not None and len(a) * len(b) <= MOST else None


def _strings(kind, arg) -> set[str] | None:
    """All texts a part can match, or None if they are too many to list."""
    if kind is op.LITERAL:
        return {chr(arg).lower()}
    if kind is op.IN:
        out: set[str] = set()
        for k, a in arg:
            if k is op.LITERAL:
                out.add(chr(a).lower())
            elif k is op.RANGE and a[1] - a[0] < MOST // 8:
                out |= {chr(c).lower() for c in range(a[0], a[1] + 1)}
            else:
                return None
        return out if len(out) <= MOST // 8 else None
    if kind is op.SUBPATTERN:
        return _sequence(arg[3])
    if kind is op.BRANCH:
        parts = [_sequence(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and arg[1] is not op.MAXREPEAT and arg[1] <= 4:
        one, out, now = _sequence(arg[2]), set(), {""}
        for n in range(arg[1] + 1):
            if n >= arg[0] and now is not None:
                out |= now
            now = _product(now, one)
            if now is None and n < arg[1]:
                return None
        return out
    return {""} if kind in (op.AT, op.ASSERT, op.ASSERT_NOT) else None


def _sequence(parts) -> set[str] | None:
    out: set[str] | None = {""}
    for kind, arg in parts:
        out = _product(out, _strings(kind, arg))
    return out


def trigram_query(pattern: str) -> Query:
    """Conditions on a text's trigrams; none if the pattern has no mandatory ones."""
    runs: list[set[str]] = []

    def read(parts) -> None:
        now = {""}
        for kind, arg in parts:
            more = _product(now, _strings(kind, arg))
            if more is None:
                runs.append(now)
                now = _strings(kind, arg) or {""}
                if kind is op.SUBPATTERN and _sequence(arg[3]) is None:
                    read(arg[3])
                elif kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and arg[0] > 0:
                    read(arg[2])
            else:
                now = more
        runs.append(now)

    read(_parser.parse(pattern))
    query = []
    for run in runs:
        needs = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        least = sorted((n for n in needs if not any(m < n for m in needs)), key=sorted)
        if least and frozenset() not in least:
            query.append(least)
    return query
