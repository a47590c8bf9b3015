"""Compile a regular expression into a trigram query that every match must satisfy (Cox, 2012).

A query may produce false positives but never false negatives. It uses only lowercase ASCII
trigrams, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

MAX_ALTERNATIVES = 32
MAX_CLASS_SIZE = 8

# Patterns run in Java, which parses these constructs differently from Python: nested and
# intersected character classes, the class \v, octal escapes, and the comments and Unicode case flags.
_JAVA_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0-9]|\(\?[a-zA-Z-]*[ux]"
)
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of trigrams or subqueries."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of trigrams or subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the pattern's trigram query, or ``MATCH_ALL`` if no trigram is known to be required."""
    if _JAVA_INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, Warning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = {
        part for q in queries for part in (q.parts if isinstance(q, AllOf) else [q])
    }
    return parts.pop() if len(parts) == 1 else AllOf(frozenset(parts))


def _any_of(queries: Iterable[Query]) -> Query:
    parts = set(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else AnyOf(frozenset(parts))


def _contains_any_query(strings: set[str]) -> Query:
    trigram_sets = {
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    }
    return _any_of(
        _all_of(trigrams)
        for trigrams in trigram_sets
        if not any(other < trigrams for other in trigram_sets)
    )


def _sequence_query(items: Iterable[tuple]) -> Query:
    """Expand each run of items that matches a small set of strings, and require one per run."""
    queries, prefixes = [], {""}
    for opcode, value in items:
        strings = _expand_item(opcode, value)
        extended = _concat_alternatives(prefixes, strings)
        if extended is None:
            queries += [_contains_any_query(prefixes), _item_query(opcode, value)]
        prefixes = extended or strings or {""}
    return _all_of([*queries, _contains_any_query(prefixes)])


def _item_query(opcode: int, value) -> Query:
    if opcode == syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _sequence_query(value[-1])
    if opcode == syntax.BRANCH:
        return _any_of(map(_sequence_query, value[-1]))
    return MATCH_ALL


def _concat_alternatives(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > MAX_ALTERNATIVES
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_alternatives(
    alternatives: list[set[str] | None], limit: int = MAX_ALTERNATIVES
) -> set[str] | None:
    strings = None if None in alternatives else set().union(*alternatives)
    return strings if strings and len(strings) <= limit else None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for opcode, value in items:
        strings = _concat_alternatives(strings, _expand_item(opcode, value))
    return strings


def _expand_item(opcode: int, value) -> set[str] | None:
    """Return all strings an item can match, lowercased, or None unless it is a small ASCII set."""
    if opcode == syntax.LITERAL:
        return {chr(value).lower()} if chr(value).isascii() else None
    if opcode == syntax.RANGE and value[1] - value[0] < MAX_CLASS_SIZE:
        return _union_alternatives(
            [_expand_item(syntax.LITERAL, c) for c in range(value[0], value[1] + 1)]
        )
    if opcode == syntax.IN:
        return _union_alternatives(
            [_expand_item(*member) for member in value], MAX_CLASS_SIZE
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode == syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode == syntax.BRANCH:
        return _union_alternatives([_expand_sequence(branch) for branch in value[-1]])
    if opcode in _REPEAT_OPCODES and value[1] <= MAX_ALTERNATIVES:
        min_repeats, max_repeats, body = value
        return _union_alternatives(
            [
                _expand_sequence(list(body) * n)
                for n in range(min_repeats, max_repeats + 1)
            ]
        )
    return None
