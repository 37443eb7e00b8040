"""Fast batch tokenization that encodes each distinct word once instead of at every occurrence."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.batches import (
    lengths_to_offsets,
    concat_bytes,
    positions_within_segments,
)

ID_TYPE = np.dtype("<u4")

# A Latin word and its trailing punctuation are one pre-token each, and normalisation only changes their case.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
_PLAIN_WORD_BYTES = 48
_PROBE_TEXT = "It's  a Probe,\tof 12 ... WORDS?!\r\n\nand\vÉté\fblanks. "


class WordEncoder:
    """Produces the same token ids as the wrapped tokenizer, without special tokens.

    For a lowercasing BPE tokenizer with an end-of-word suffix, the words in a batch are deduplicated: plain words
    are vectorised with numpy and the rest go through the tokenizer. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        self.by_word = bool(model.get("end_of_word_suffix")) and not model.get(
            "continuing_subword_prefix"
        )
        if self.by_word:
            vocab = model["vocab"]
            suffix = model["end_of_word_suffix"]
            self.inner_ids = np.array(
                [vocab.get(symbol, 0) for symbol in _byte_symbols()]
            )
            self.last_ids = np.array(
                [vocab.get(symbol + suffix, 0) for symbol in _byte_symbols()]
            )
            self.pairs = pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
            )
            self.merged_ids = np.array(
                [vocab[left + right] for left, right in model["merges"]]
            )
            probe = pa.array([_PROBE_TEXT])
            self.by_word = self.pairs.is_unique and self._by_word(probe) == self._whole(
                probe
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as packed ``ID_TYPE`` values."""
        return (
            self._by_word(texts) if self.by_word else self._whole(texts)
        ).to_pylist()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        matches = pc.extract_regex(dict_array.dictionary, _PLAIN_WORD_PATTERN)
        is_plain = pc.and_(
            matches.is_valid(),
            pc.less_equal(pc.binary_length(dict_array.dictionary), _PLAIN_WORD_BYTES),
        )
        letters, punctuation = matches.filter(is_plain).flatten()
        plain_ids = pc.binary_join_element_wise(
            self._merge(pc.utf8_lower(letters)), self._merge(punctuation), b""
        )
        ids = pc.replace_with_mask(
            pa.nulls(len(matches), pa.binary()), is_plain, plain_ids
        )
        needs_fallback = pc.invert(is_plain)
        ids = pc.replace_with_mask(
            ids,
            needs_fallback,
            self._whole(dict_array.dictionary.filter(needs_fallback)),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(dict_array.indices)), b""
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges to a batch of pre-tokens.

        Pre-tokens of equal length form a matrix. Each row merges its best-ranked pair and moves to the next shorter matrix.
        """
        dict_array = pre_tokens.dictionary_encode()
        lengths = pc.binary_length(dict_array.dictionary).to_numpy()
        data = np.frombuffer(concat_bytes(dict_array.dictionary), np.uint8)
        offsets = lengths_to_offsets(lengths)
        symbols = self.inner_ids[data]
        n_ids = lengths.copy()
        last_positions = offsets[1:][lengths > 0] - 1
        symbols[last_positions] = self.last_ids[data[last_positions]]
        for width in range(lengths.max(initial=0), 1, -1):
            indices = np.flatnonzero(n_ids == width)
            positions = offsets[indices, None] + np.arange(width)
            rows = symbols[positions]
            # Pairs with no merge rule get rank -1, which sorts last when viewed as unsigned.
            ranks = self.pairs.get_indexer(
                (rows[:, :-1] << 32 | rows[:, 1:]).ravel()
            ).reshape(-1, width - 1)
            best_pair = ranks.view(np.uint64).argmin(axis=1)
            mergeable = np.flatnonzero(ranks[np.arange(len(rows)), best_pair] >= 0)
            rows = rows[mergeable]
            positions = positions[mergeable, :-1]
            best_pair = best_pair[mergeable]
            symbols[positions] = np.where(
                np.arange(width - 1) < best_pair[:, None], rows[:, :-1], rows[:, 1:]
            )
            symbols[positions[:, 0] + best_pair] = self.merged_ids[
                ranks[mergeable, best_pair]
            ]
            n_ids[indices[mergeable]] -= 1
        ids = symbols[
            np.repeat(offsets[:-1], n_ids) + positions_within_segments(n_ids)
        ].astype(ID_TYPE)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(n_ids * ID_TYPE.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.binary(), len(n_ids), buffers).take(
            dict_array.indices
        )


def _byte_symbols() -> list[str]:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    non_printable = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
