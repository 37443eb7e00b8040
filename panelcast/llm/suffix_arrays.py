"""Suffix array construction for a single text shard, and merging of sorted windows across shards."""

import numpy as np

from panelcast.llm.batches import GOLDEN_RATIO_64, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key.
POSITION_BITS = 21
MAX_TEXT_BYTES = (1 << POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_LANE = 8


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of a text's suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, identified by its start in the sorted order. Each pass
    sorts only the groups that still have multiple members, keyed by the group of the suffix ``depth`` bytes later,
    which doubles the depth.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"A shard holds at most {MAX_TEXT_BYTES} bytes.")
    slots = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    # The initial key is the first five bytes, followed by how many of them are text rather than padding.
    keys = (sliding_uint64(text, ">u8")[:size] >> 24 << 24).view(np.int64)
    keys |= np.minimum(size - slots, _INITIAL_DEPTH) << POSITION_BITS | slots
    depth = _INITIAL_DEPTH
    while len(keys):
        keys.view(np.uint64).sort()
        suffixes = keys & MAX_TEXT_BYTES
        keys >>= POSITION_BITS
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        groups = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        rank[suffixes] = groups.astype(np.int32)
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            groups[unsorted] << POSITION_BITS | rank[depth:].take(suffixes)
        ) << POSITION_BITS | suffixes
        depth *= 2
    suffix_array[rank[:size] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) array, capped at ``limit`` bytes, using Kasai's algorithm.

    In text order, the LCP drops by at most one from one suffix to the next, so each comparison resumes from there.
    The text is split into short lanes that are processed in lockstep, comparing eight bytes at a time.
    """
    size = len(text)
    words = sliding_uint64(text).copy()

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff = words.take(left) ^ words.take(right)
        return np.bitwise_count(~diff & (diff - 1)) >> 3

    prev_suffix = np.empty(size, np.int32)
    permuted_lcp = np.empty(size, np.int32)
    prev_suffix[suffix_array[:1]], prev_suffix[suffix_array[1:]] = size, suffix_array[
        :-1
    ].astype(np.int32)
    lcp = np.zeros(size // _LANE + 1, np.int64)
    for step in range(_LANE):
        positions = np.arange(step, size, _LANE)
        prev_positions = prev_suffix[step::_LANE].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lcp = np.maximum(lcp[: len(positions)] - 1, 0)
        n_matched = count_matching_bytes(positions + lcp, prev_positions + lcp)
        lcp += n_matched
        active = np.flatnonzero((n_matched == 8) & (lcp < max_lcp))
        while len(active):
            active_lcp = lcp[active]
            n_matched = count_matching_bytes(
                positions[active] + active_lcp, prev_positions[active] + active_lcp
            )
            lcp[active] = active_lcp = active_lcp + n_matched
            active = active[(n_matched == 8) & (active_lcp < max_lcp[active])]
        permuted_lcp[step::_LANE] = lcp = np.minimum(lcp, max_lcp)
    return permuted_lcp.take(suffix_array)


def first_windows(text: bytes, is_window: np.ndarray, width: int) -> np.ndarray:
    """Return the offset of the first occurrence of each distinct ``width``-byte window, sorted by window content."""
    suffix_array = build_suffix_array(text)
    group_ids = np.cumsum(
        build_lcp_array(text, suffix_array, width) < width, dtype=np.int32
    )
    is_valid = is_window.take(suffix_array)
    first_starts = np.full(len(text) + 1, len(text))
    np.minimum.at(first_starts, group_ids[is_valid], suffix_array[is_valid])
    return first_starts[first_starts < len(text)]


class SeenWindows:
    """A sorted index of the distinct windows in the shards merged so far."""

    def __init__(self, width: int):
        self.width, self.text = width, b""
        self.starts = np.empty(0, np.int64)
        self.heads = np.empty(0, np.uint64)

    def merge(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        """Merge in a shard's :func:`first_windows` by binary search, and return the offsets of the unseen windows."""
        prefixes = sliding_uint64(text, ">u8")[starts] >> 8 * max(0, 8 - self.width)
        low = np.searchsorted(self.heads, prefixes)
        high = np.searchsorted(self.heads, prefixes, "right")
        is_new = np.ones(len(starts), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            targets = self._windows(text, starts[active])
            pivots = self._windows(self.text, self.starts[middle])
            is_after = targets > pivots
            is_before = targets < pivots
            is_new[active] = is_after | is_before
            low[active[~is_before]], high[active[~is_after]] = (
                middle[~is_before] + 1,
                middle[~is_after],
            )
            active = active[low[active] < high[active]]
        self.starts = np.insert(
            self.starts, low[is_new], starts[is_new] + len(self.text)
        )
        self.heads = np.insert(self.heads, low[is_new], prefixes[is_new])
        self.text += text if is_new.any() else b""
        return starts[is_new]

    def _windows(self, text: bytes, starts: np.ndarray) -> np.ndarray:
        return np.ndarray(
            len(text) - self.width + 1, f"S{self.width}", text, strides=1
        )[starts]


def compute_fingerprints(text: bytes, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position, zero-padding past the end of the text."""
    covered = min(width, 8)
    hashes = (
        sliding_uint64(text + bytes(width)) << 8 * (8 - covered)
    ) * GOLDEN_RATIO_64
    while covered < width:
        step = min(covered, width - covered)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]) * GOLDEN_RATIO_64
        covered += step
    return hashes[: len(text)].view(np.int64)


def compute_anchors(text: bytes, width: int) -> np.ndarray:
    """Return each window's anchor (minimizer): the minimum fingerprint of its k-grams, with k about ``width / 3``.

    Equal windows have equal anchors, as do dozens of neighbouring windows, so there are far fewer anchors than windows.
    """
    kgram_size = width * 3 // 10 + 1
    min_hashes = compute_fingerprints(text + bytes(width), kgram_size)
    covered = 1
    n_kgrams = width - kgram_size + 1
    while covered < n_kgrams:
        step = min(covered, n_kgrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes[: len(text)]
