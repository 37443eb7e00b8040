"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993)."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at ``item_start`` in the item and ``doc_start`` in the document."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], doc: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until no match of at least ``min_length`` tokens remains.

    Each token is used at most once, and ``None`` never matches. Ties are broken by earliest position in the item,
    then in the document. Each tile length costs a few linear scans. Pairs of matching positions are never enumerated,
    as that would be quadratic when both texts are repetitive (tables of zeros, for example).
    """
    item, doc, tiles = list(item), list(doc), []
    max_length = min(len(item), len(doc))
    while length := _longest_match_length(item, doc, min_length, max_length):
        tiles += _mark_matches(item, doc, length)
        max_length = length - 1
    return sorted(tiles)


def _rolling_hashes(tokens: list, width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window of ``width`` unmarked tokens."""
    outgoing_weight = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _BASE
            + token
            - (tokens[i - width] * outgoing_weight if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, window_hash


def _longest_match_length(
    item: list, doc: list, min_length: int, max_length: int
) -> int:
    """Binary search for the largest width at which the texts share a hash, or return 0 if there is none.

    The maximum length is tried first, so a full copy is found immediately.
    """
    best_length, width = 0, max_length
    while min_length <= max_length:
        item_hashes = {window_hash for _, window_hash in _rolling_hashes(item, width)}
        if item_hashes and any(
            window_hash in item_hashes for _, window_hash in _rolling_hashes(doc, width)
        ):
            best_length, min_length = width, width + 1
        else:
            max_length = width - 1
        width = (min_length + max_length) // 2
    return best_length


def _mark_matches(item: list, doc: list, length: int) -> list[Tile]:
    """Mark matches of ``length`` tokens in both texts. Candidates are found by hash and verified token by token."""

    # A new tile has the same length as any window it overlaps, so checking the window's endpoints is enough.
    def is_marked(tokens: list, start: int) -> bool:
        return tokens[start] is None or tokens[start + length - 1] is None

    item_windows = list(_rolling_hashes(item, length))
    tiles = []
    doc_starts_by_hash = {window_hash: deque() for _, window_hash in item_windows}
    for doc_start, window_hash in _rolling_hashes(doc, length):
        if window_hash in doc_starts_by_hash:
            doc_starts_by_hash[window_hash].append(doc_start)
    for item_start, window_hash in item_windows:
        candidates = doc_starts_by_hash[window_hash]
        while candidates and is_marked(doc, candidates[0]):
            candidates.popleft()
        if is_marked(item, item_start):
            continue
        for doc_start in candidates:
            if (
                doc[doc_start : doc_start + length]
                == item[item_start : item_start + length]
            ):
                item[item_start : item_start + length] = doc[
                    doc_start : doc_start + length
                ] = [None] * length
                tiles.append(Tile(item_start, doc_start, length))
                break
    return tiles
