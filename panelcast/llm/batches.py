"""Small numpy and Arrow steps that tasks apply to batches of texts."""

import string
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.corpus import WHITESPACE, ROW_BYTES

BATCH_BYTES = 1 << 20
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """A byte table that turns separators into spaces and A-Z into lower case."""
    return bytes.maketrans(separators.encode(), b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(WHITESPACE)
PUNCTUATION_TRANSLATION = _build_translation_table(WHITESPACE + string.punctuation)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return np.flatnonzero(changes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in rising order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive parts of these lengths begin, and then where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive parts of these lengths, its place in its part."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def build_list_array(lengths, values) -> pa.ListArray:
    """Consecutive values as lists of these lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of a column before its last row."""
    for batch in batches:
        before = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )[:-1]
        for start, end in pairwise([*find_run_starts(before // limit), len(batch)]):
            yield batch.slice(start, end - start)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each key of batches sorted by an integer column, with a stream of its rows. No group is held in memory."""

    def slices():
        for batch in batches:
            keys = batch[column].to_numpy()
            for start, end in pairwise([*find_run_starts(keys), len(batch)]):
                yield int(keys[start]), batch.slice(start, end - start)

    for key, parts in groupby(slices(), itemgetter(0)):
        yield key, map(itemgetter(1), parts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Texts as UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_bytes(texts: pa.Array) -> bytes:
    """Texts end to end."""
    return pc.binary_join(build_list_array([len(texts)], texts.cast(pa.binary())), b"")[
        0
    ].as_py()


def sliding_uint64(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on, and from the end, as one number. Zeros follow the data."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix in which every bit depends on every other."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class WordSpans(NamedTuple):
    """The words of a batch of texts, as places in their joined, lower-cased bytes."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def strings(self) -> pa.Array:
        """The words themselves."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(self.data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers).cast(
            pa.binary()
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        n_parts = (self.lengths + 7) >> 3
        skipped = positions_within_segments(n_parts) << 3
        left = np.repeat(self.lengths, n_parts) - skipped
        parts = sliding_uint64(self.data)[np.repeat(self.starts, n_parts) + skipped]
        parts <<= (np.maximum(8 - left, 0) << 3).view(np.uint64)
        return np.add.reduceat(
            splitmix64(parts + left.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_parts)[:-1],
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``width`` words, and how many each text has. A shorter text is one run."""
        hashes = np.concatenate((self.hashes(), np.zeros(width, np.uint64)))
        place = positions_within_segments(self.per_text)
        left = np.repeat(self.per_text, self.per_text) - place
        runs = np.zeros(len(place), np.uint64)
        for step in range(width):
            runs = runs * GOLDEN_RATIO_64 + hashes[step : step + len(place)] * (
                left > step
            )
        counts = np.maximum(self.per_text - width + 1, self.per_text > 0)
        return splitmix64(runs[(left >= width) | (place == 0)]).view(np.int64), counts


def split_words(texts: pa.Array, folding: bytes = WHITESPACE_TRANSLATION) -> WordSpans:
    """Find the words of texts that are not null."""
    raw = to_utf8_bytes(texts)
    data = b" ".join([b"", *raw, b""]).translate(folding)
    inside = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2].copy()
    firsts = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw])
    )
    return WordSpans(data, starts, edges[1::2] - starts, np.diff(firsts))
