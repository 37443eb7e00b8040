"""Derive the trigrams a text must contain to match a regular expression."""

import re
from collections.abc import Iterable
from re import _parser as regex_syntax
from typing import NamedTuple

# Maximum number of literal strings a subpattern is expanded into.
MAX_SPELLINGS = 16


class Query(NamedTuple):
    """An AND or OR of terms, each a lowercase trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no required trigram can be derived."""
    # Spark uses Java regex syntax. Python misparses nested or intersected classes and treats \v as a single character.
    if re.search(r"\[[^\]]*\[|&&|\\v", pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(regex_syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _and_query(terms: Iterable[Query | str]) -> Query:
    flattened = [
        child
        for term in terms
        for child in (
            term.terms if isinstance(term, Query) and term.needs_all else [term]
        )
    ]
    return Query(True, tuple(dict.fromkeys(flattened)))


def _or_query(queries: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return alternatives[0] if len(alternatives) == 1 else Query(False, alternatives)


def _contains_any_query(literals: set[str]) -> Query:
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _analyse_sequence(nodes) -> tuple[set[str] | None, Query]:
    """Return the strings a node sequence matches (None if they cannot be enumerated) and its trigram query."""
    required, prefixes, is_exact = [], {""}, True
    for opcode, value in nodes:
        literals, query = _analyse_node(str(opcode), value)
        if literals and len(prefixes) * len(literals) <= MAX_SPELLINGS:
            prefixes = {prefix + suffix for prefix in prefixes for suffix in literals}
        else:
            required += [_contains_any_query(prefixes), query]
            prefixes, is_exact = literals or {""}, False
    return prefixes if is_exact else None, _and_query(
        [*required, _contains_any_query(prefixes)]
    )


def _analyse_node(opcode: str, value) -> tuple[set[str] | None, Query]:
    if opcode == "LITERAL" and value < 128:
        return {chr(value).lower()}, MATCH_ALL
    if opcode == "IN" and all(
        str(member_opcode) == "LITERAL" and code < 128 for member_opcode, code in value
    ):
        return {chr(code).lower() for _, code in value}, MATCH_ALL
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}, MATCH_ALL
    if opcode == "SUBPATTERN":
        return _analyse_sequence(value[-1])
    if opcode == "BRANCH":
        literals, queries = zip(*map(_analyse_sequence, value[1]))
        return set().union(*literals) if all(literals) else None, _or_query(queries)
    if opcode.endswith("_REPEAT"):
        min_repeats, max_repeats, body = value
        literals, query = _analyse_sequence(body)
        if (min_repeats, max_repeats) == (0, 1) and literals:
            return literals | {""}, MATCH_ALL
        return None, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL
