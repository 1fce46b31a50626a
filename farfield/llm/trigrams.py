"""Compile a regular expression into a Boolean query over the trigrams a match must contain (Cox, 2012).

Trigrams are lowercase ASCII, so one index serves both case-sensitive and case-insensitive rules.
A query may produce false positives, but never false negatives.
"""

import operator
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import TypeVar

Truth = TypeVar("Truth")

MAX_ALTERNATIVES = 32
MAX_CLASS_MEMBERS = 8
# Regex syntax that differs between Java, which executes the rules, and Python, which analyzes them.
DIALECT_DIFFERENCES = re.compile(r"\\[v0-9]|&&|\[[^\]]*\[|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """Trigrams and subqueries, combined with AND if ``needs_all`` is true and with OR otherwise."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def evaluate(self, predicate: Callable[[str], Truth]) -> Truth:
        """Evaluate the query using ``predicate(trigram)``, which may return Booleans or columns.

        ``ANY_TEXT`` has no terms and cannot be evaluated.
        """
        results = (
            predicate(term) if isinstance(term, str) else term.evaluate(predicate)
            for term in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, results)


ANY_TEXT = Query(needs_all=True, terms=())
# Analysis result for a subexpression: the set of strings it matches if that is small, otherwise a query.
_MatchInfo = frozenset[str] | Query
_EMPTY_STRING = frozenset([""])


def trigram_query(pattern: str) -> Query:
    """Return the query for a pattern, or ``ANY_TEXT`` if no trigram is required or the syntax is Java-specific."""
    if DIALECT_DIFFERENCES.search(pattern):
        return ANY_TEXT
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return ANY_TEXT


def _and_query(terms: Iterable[Query | str]) -> Query:
    return Query(True, tuple(dict.fromkeys(term for term in terms if term != ANY_TEXT)))


def _or_query(terms: Iterable[Query]) -> Query:
    terms = tuple(dict.fromkeys(terms))
    return ANY_TEXT if ANY_TEXT in terms else Query(False, terms)


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _or_query(
        _and_query(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Expand consecutive nodes into literal strings while the combinations fit within ``MAX_ALTERNATIVES``."""
    conjuncts, literals = [], _EMPTY_STRING
    for match_info in (_part(*node) for node in nodes):
        if isinstance(match_info, Query):
            conjuncts, literals = [*conjuncts, literals, match_info], _EMPTY_STRING
        elif len(literals) * len(match_info) > MAX_ALTERNATIVES:
            conjuncts, literals = [*conjuncts, literals], match_info
        else:
            literals = frozenset(
                prefix + suffix for prefix in literals for suffix in match_info
            )
    return _and_query(map(_as_query, [*conjuncts, literals])) if conjuncts else literals


def _part(opcode: int, arg: object) -> _MatchInfo:
    match opcode, arg:
        case syntax.LITERAL, code:
            return _analyze_char_class([(opcode, code)])
        case syntax.IN, members:
            return _analyze_char_class(members)
        case ((syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _):
            return _EMPTY_STRING
        case (syntax.SUBPATTERN, (_, _, _, inner)) | (syntax.ATOMIC_GROUP, inner):
            return _analyze_sequence(inner)
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (
            (syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT),
            (min_reps, max_reps, inner),
        ):
            if max_reps <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(inner) * n)
                        for n in range(min_reps, max_reps + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(inner) * min(min_reps, 3)))
    return ANY_TEXT


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(branch, Query) for branch in branches):
        return _or_query(map(_as_query, branches))
    return frozenset().union(*branches)


def _analyze_char_class(members: list[tuple]) -> _MatchInfo:
    ranges = [(arg, arg) if op == syntax.LITERAL else arg for op, arg in members]
    if any(op not in (syntax.LITERAL, syntax.RANGE) for op, _ in members) or any(
        high > 0x7F for _, high in ranges
    ):
        return ANY_TEXT
    chars = frozenset(
        chr(code).lower() for low, high in ranges for code in range(low, high + 1)
    )
    return chars if len(chars) <= MAX_CLASS_MEMBERS else ANY_TEXT
