"""Derive the trigrams a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are
lowercase ASCII, so the same query works for case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings tracked per subpattern; larger sets are treated as inexact.
MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A query that requires all ``trigrams`` and one subquery from each group in ``choices``."""

    trigrams: frozenset[str] = frozenset()
    choices: tuple[tuple["TrigramQuery", ...], ...] = ()

    def __and__(self, other: "TrigramQuery") -> "TrigramQuery":
        return TrigramQuery(
            self.trigrams | other.trigrams, self.choices + other.choices
        )

    def mentioned(self) -> frozenset[str]:
        """Return all trigrams the query references; empty if it matches every text."""
        return self.trigrams.union(
            *(query.mentioned() for group in self.choices for query in group)
        )


# Either the exact set of strings a subpattern matches, or a query that all its matches satisfy.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; match-all if Python can't parse it."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return TrigramQuery()


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(queries)
    if not all(query.mentioned() for query in alternatives):
        return TrigramQuery()
    return (
        alternatives[0]
        if len(alternatives) == 1
        else TrigramQuery(choices=(alternatives,))
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(
            frozenset(string[start : start + 3] for start in range(len(string) - 2))
        )
        for string in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    query, literals, is_exact = TrigramQuery(), {""}, True
    for node in nodes:
        info = _analyze_node(*node)
        if isinstance(info, TrigramQuery):
            query, literals, is_exact = query & _as_query(literals) & info, {""}, False
        elif len(literals) * len(info) > MAX_EXACT_STRINGS:
            query, literals, is_exact = query & _as_query(literals), info, False
        else:
            literals = {prefix + suffix for prefix in literals for suffix in info}
    return literals if is_exact else query & _as_query(literals)


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(info, set) for info in alternatives):
        if len(strings := set().union(*alternatives)) <= MAX_EXACT_STRINGS:
            return strings
    return _any_of(map(_as_query, alternatives))


def _analyze_node(opcode, argument) -> _MatchInfo:
    match opcode, argument:
        case syntax.LITERAL, code_point if code_point < 128:
            return {chr(code_point).lower()}
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
            return _analyze_alternation([{""}, _analyze_sequence(subpattern)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            _,
            subpattern,
        ) if min_repeats:
            return _as_query(_analyze_sequence([*subpattern] * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return TrigramQuery()
