"""SentencePiece encoding and decoding for BPE models.

Adjacent symbol pairs are held in a priority queue by score, and the best pair is merged until none remain. A merge
can never join two characters that are not adjacent in any piece, so texts are split at those boundaries and a worker
merges each distinct segment only once. User-defined pieces, such as the special tokens of a code or chat model, are
matched first (leftmost-longest) and are never merged. No shuffle is required.

Every Arrow batch is validated against the sentencepiece library, and a mismatch fails the job. Validation covers all
segments merged for the batch. To cover pre- and post-processing, the first text and every ``check_every``-th text
after it are also checked end to end.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from panelcast.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    concat_bytes,
    build_list_array,
    sliding_uint64,
)
from panelcast.llm.corpus import broadcast_factory, select_texts
from panelcast.llm.piece_model import SPACE_SYMBOL, PieceType, PieceModel
from panelcast.llm.tokenizing import (
    CACHE_MAX_WORD_LENGTH,
    CACHE_MAX_WORDS,
    resolve_tokenizer_path,
)
from panelcast.llm.word_encoder import ID_TYPE

CHECK_EVERY = 16

_ENCODED_DDL = "doc_id long, ids binary"
_DECODED_DDL = f"{_ENCODED_DDL}, text string"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from that of the sentencepiece library."""


def encode_documents(
    docs: DataFrame,
    model_path: str,
    add_bos_eos: bool = True,
    decode_again: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``n_tokens`` and ``ids`` packed as little-endian 32-bit integers.

    ``add_bos_eos`` adds the model's BOS and EOS ids. Score ties are broken by merging the leftmost pair first.
    ``decode_again`` adds the ``text`` column of :func:`decode_documents` in the same pass, which saves one Python
    worker per task.

    Every row is encoded independently and without truncation, including duplicates and rows with a null id. A null or
    empty text produces no ids other than BOS and EOS. Empty input produces empty output.
    """
    get_encoder = _broadcast_coder(
        docs.sparkSession, PieceEncoder, model_path, check_every
    )
    get_decoder = (
        _broadcast_coder(docs.sparkSession, PieceDecoder, model_path, check_every)
        if decode_again
        else None
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids = get_encoder().encode(batch["text"], add_bos_eos)
            decoded = {"text": get_decoder().decode(ids)} if decode_again else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return _with_token_counts(
        select_texts(docs).mapInArrow(
            encode, _DECODED_DDL if decode_again else _ENCODED_DDL
        )
    )


def decode_documents(
    encoded: DataFrame, model_path: str, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Decode ``ids``, returning the columns of :func:`encode_documents` plus the decoded ``text``.

    Control ids decode to an empty string, and a byte piece that is not part of a valid character decodes to U+FFFD.
    Null ``ids`` are treated as empty, and an out-of-range id fails the job. Each input row produces one output row.
    """
    get_decoder = _broadcast_coder(
        encoded.sparkSession, PieceDecoder, model_path, check_every
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, column="ids"):
            yield batch.append_column("text", get_decoder().decode(batch["ids"]))

    ids_df = encoded.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
    return _with_token_counts(ids_df.mapInArrow(decode, _DECODED_DDL))


def merge_by_score(text: str, costs: Mapping[str, float]) -> list[str]:
    """Merge a text's characters into pieces, given each piece's negated score.

    Symbols are identified by their start offset. Heap entries invalidated by an earlier merge are skipped when popped
    (lazy deletion), so a text of n characters takes O(n log n) steps.
    """
    size, get_cost = len(text), costs.get
    pair_costs = enumerate(map(get_cost, map(add, text, text[1:])))
    heap = [
        (cost, left, left + 1, left + 2)
        for left, cost in pair_costs
        if cost is not None
    ]
    heapify(heap)
    symbol_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    while heap:
        _, left, right, end = heappop(heap)
        if symbol_ends[left] != right or symbol_ends[right] != end:
            continue
        symbol_ends[left], symbol_ends[right] = end, 0
        if left and (cost := get_cost(text[prev_starts[left] : end])) is not None:
            heappush(heap, (cost, prev_starts[left], left, end))
        if end < size:
            prev_starts[end] = left
            if (cost := get_cost(text[left : symbol_ends[end]])) is not None:
                heappush(heap, (cost, left, end, symbol_ends[end]))
    return [text[start:end] for start, end in enumerate(symbol_ends) if end]


class PieceEncoder:
    """Encodes batches of texts as token ids. The segment cache is bounded; frequent segments tend to be seen first."""

    def __init__(self, model: PieceModel, check_every: int = CHECK_EVERY):
        self.model, self.check_every = model, check_every
        self.library = SentencePieceProcessor(model_proto=model.serialized)
        self.bare_library = SentencePieceProcessor(
            model_proto=model.without_normalising()
        )
        self.ids = model.ids_of(PieceType.NORMAL)
        self.byte_ids = model.ids_of(PieceType.BYTE)
        self.costs = {
            piece: -model.scores[token_id] for piece, token_id in self.ids.items()
        }
        user_defined = model.ids_of(PieceType.USER_DEFINED)
        self.ids |= user_defined
        longest_first_pattern = "|".join(
            map(re.escape, sorted(user_defined, key=len, reverse=True))
        )
        self.user_defined = (
            re.compile(f"({longest_first_pattern})") if user_defined else None
        )
        self.may_join = np.zeros(1 << 16, bool)
        self.may_join[
            np.concatenate(
                [sliding_uint64(piece.encode(), "<u2")[:-2] for piece in self.ids]
            )
        ] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, add_bos_eos: bool = True) -> pa.Array:
        """Return each text's token ids as packed ``ID_TYPE`` values."""
        segments = self._segments(self._normalised(texts))
        dict_encoded = segments.values.dictionary_encode()
        segment_token_ids = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        encoded = self._unknown_runs_as_one(
            pc.binary_join(
                pa.ListArray.from_arrays(segments.offsets, segment_token_ids), b""
            )
        )
        sample = slice(None, None, self.check_every)
        self._check(self.library, texts[sample].to_pylist(), encoded[sample])
        if not add_bos_eos:
            return encoded
        if min(bos_eos_ids := (self.library.bos_id(), self.library.eos_id())) < 0:
            raise ValueError("This SentencePiece model lacks a begin or an end id.")
        bos, eos = (np.array([token_id], ID_TYPE).tobytes() for token_id in bos_eos_ids)
        return pc.binary_join_element_wise(bos, encoded, eos, b"")

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self.model.maps_characters or self.model.squeezes_spaces:
            return pa.array(map(self.library.normalize, texts.to_pylist()), pa.string())
        if self.model.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        return pc.replace_substring(texts, " ", SPACE_SYMBOL)

    def _segments(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at every character boundary where the two adjacent bytes never occur together in a piece."""
        data = concat_bytes(texts)
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.may_join[sliding_uint64(data, "<u2")[:-2]] & (
            np.frombuffer(data, np.uint8)[1:] & 0xC0 != 0x80
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(data),
        )
        return build_list_array(np.diff(np.searchsorted(boundaries, offsets)), segments)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        cached = pa.array(
            list(map(self.known.get, segments.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        cache_misses = (
            segments.filter(cached.is_null()).to_numpy(zero_copy_only=False).tolist()
        )
        merged = self._unknown_runs_as_one(
            _pack_ids(list(map(self._merged, cache_misses)))
        )
        self._check(self.bare_library, cache_misses, merged)
        if len(self.known) < CACHE_MAX_WORDS:
            self.known.update(
                entry
                for entry in zip(cache_misses, merged.to_pylist())
                if len(entry[0]) <= CACHE_MAX_WORD_LENGTH
            )
        return pc.replace_with_mask(cached, cached.is_null(), merged)

    def _merged(self, segment: str) -> list[int]:
        pieces = (
            self._around_user_defined(segment)
            if self.user_defined
            else merge_by_score(segment, self.costs)
        )
        ids = list(map(self.ids.get, pieces))
        return (
            [token_id for piece in pieces for token_id in self._spelled(piece)]
            if None in ids
            else ids
        )

    def _around_user_defined(self, segment: str) -> list[str]:
        parts = enumerate(self.user_defined.split(segment))
        return [
            piece
            for i, part in parts
            for piece in ([part] if i % 2 else merge_by_score(part, self.costs))
        ]

    def _spelled(self, piece: str) -> list[int]:
        if piece in self.ids or not self.model.byte_fallback:
            return [self.ids.get(piece, self.library.unk_id())]
        return [self.byte_ids[f"<0x{byte:02X}>"] for byte in piece.encode()]

    def _unknown_runs_as_one(self, encoded: pa.Array) -> pa.Array:
        if self.model.byte_fallback:
            return encoded
        ids, offsets = _unpack_ids(encoded)
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1], keep_mask[offsets] = (ids[1:] != self.library.unk_id()) | (
            ids[1:] != ids[:-1]
        ), True
        return _as_binary(ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets])

    @staticmethod
    def _check(
        processor: SentencePieceProcessor, texts: list[str], encoded: pa.Array
    ) -> None:
        _check_matches_library(
            encoded,
            _pack_ids(processor.encode(texts, num_threads=1) if texts else []),
            texts,
            "encodes",
        )


class PieceDecoder:
    """Decodes batches of token ids into texts."""

    def __init__(self, model: PieceModel, check_every: int = CHECK_EVERY):
        self.library = SentencePieceProcessor(model_proto=model.serialized)
        self.check_every = check_every
        self.size = len(model.pieces)
        piece_types = np.array(model.kinds)

        def get_surface(piece: str, piece_type: int) -> bytes:
            if piece_type == PieceType.BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
                .get(piece_type, piece.replace(SPACE_SYMBOL, " "))
                .encode()
            )

        # Lookup table layout: mid-text surface forms, then start-of-text forms, then U+FFFD for an invalid byte.
        dummy_prefix = SPACE_SYMBOL if model.adds_space or model.squeezes_spaces else ""
        inner_surfaces = list(map(get_surface, model.pieces, model.kinds))
        leading_surfaces = map(
            get_surface,
            (piece.removeprefix(dummy_prefix) for piece in model.pieces),
            model.kinds,
        )
        self.surfaces = pa.array([*inner_surfaces, *leading_surfaces, "�".encode()])
        self.is_byte = piece_types == PieceType.BYTE
        self.continues = self.is_byte & np.array(
            [b"\x80" <= surface < b"\xc0" for surface in inner_surfaces]
        )
        self.ends_start = (piece_types != PieceType.CONTROL) & ~(
            model.squeezes_spaces & (np.array(model.pieces) == SPACE_SYMBOL)
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed ``ID_TYPE`` values into text."""
        ids, offsets = _unpack_ids(encoded)
        if ids.max(initial=0) >= self.size:
            raise ValueError(
                f"Id {ids.max()} is beyond the model's {self.size} pieces."
            )
        lengths = np.diff(offsets)
        n_emitted = lengths_to_offsets(self.ends_start[ids])
        surface_indices = np.where(
            n_emitted[:-1] == np.repeat(n_emitted[offsets[:-1]], lengths),
            ids + self.size,
            ids,
        )
        surface_indices[1:][self.continues[ids[1:]] & ~self.is_byte[ids[:-1]]] = (
            2 * self.size
        )
        texts = _decode_utf8(
            pc.binary_join(
                build_list_array(lengths, self.surfaces.take(surface_indices)), b""
            )
        )
        sampled_ids = [
            ids[offsets[i] : offsets[i + 1]].tolist()
            for i in range(0, len(encoded), self.check_every)
        ]
        expected = pa.array(
            [
                self.library.decode(row_ids) if row_ids else ""
                for row_ids in sampled_ids
            ],
            pa.string(),
        )
        _check_matches_library(
            texts[:: self.check_every], expected, sampled_ids, "decodes"
        )
        return texts


def _broadcast_coder(
    spark: SparkSession, coder_cls: type, model_path: str, check_every: int
) -> Callable:
    if check_every < 1:
        raise ValueError("check_every must be 1 or more.")
    model = PieceModel.parse(Path(resolve_tokenizer_path(model_path)).read_bytes())
    return broadcast_factory(spark, partial(coder_cls, model, check_every))


def _with_token_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id", f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens", "* EXCEPT (doc_id)"
    )


def _check_matches_library(
    actual: pa.Array, expected: pa.Array, inputs: list, operation: str
) -> None:
    if not actual.equals(expected):
        mismatched_input = inputs[pc.index(pc.equal(actual, expected), False).as_py()]
        raise LibraryMismatchError(
            f"The sentencepiece library {operation} this otherwise: {mismatched_input[:80]!r}"
        )


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * ID_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_ids(id_lists: list[list[int]]) -> pa.Array:
    list_array = pa.array(id_lists, pa.list_(pa.uint32()))
    return _as_binary(list_array.values.to_numpy(), list_array.offsets.to_numpy())


def _unpack_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    n_ids, remainder = np.divmod(pc.binary_length(encoded).to_numpy(), ID_TYPE.itemsize)
    if remainder.any():
        raise ValueError(
            f"Ids take {ID_TYPE.itemsize} bytes each, but some are cut short."
        )
    return np.frombuffer(concat_bytes(encoded), ID_TYPE).astype(
        np.int64
    ), lengths_to_offsets(n_ids)


def _decode_utf8(raw_texts: pa.Array) -> pa.Array:
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            raw.decode(errors="surrogateescape") for raw in raw_texts.to_pylist()
        )
        return pa.array(
            [_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped], pa.string()
        )
