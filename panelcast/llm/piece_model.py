"""Parse the pieces, scores and whitespace settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

# The character that represents a space in pieces.
SPACE_SYMBOL = "▁"

# Field numbers from the public sentencepiece_model.proto, for the model, piece, trainer and normaliser messages.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """Piece types, with the enum values used in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary. A piece's id is its index in ``pieces``, ``scores`` and ``kinds``."""

    serialized: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    unknown_surface: str
    maps_characters: bool
    adds_space: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialised model, raising ``ValueError`` if score-ordered BPE merges cannot reproduce it."""
        fields = list(_iter_protobuf_fields(serialized))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        piece_types = [entry.get(_KIND, PieceType.NORMAL) for entry in entries]
        unsupported_checks = {
            "is not of the BPE type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has unused pieces": PieceType.UNUSED in piece_types,
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_ESCAPE_SPACES, 1),
            "rewrites decoded text": denormaliser.get(_CHARACTER_MAP),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(
                f"This SentencePiece model is not supported: it {' and '.join(reasons)}."
            )
        return cls(
            serialized,
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            maps_characters=bool(normaliser.get(_CHARACTER_MAP)),
            adds_space=bool(normaliser.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser.get(_SQUEEZE_SPACES, 1)),
        )

    def without_normalising(self) -> bytes:
        """Serialise the model for already normalised text. Appended protobuf fields override the earlier ones."""
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_PREFIX << 3, 0, _SQUEEZE_SPACES << 3, 0]
        )
        return (
            self.serialized + bytes([_NORMALISER << 3 | 2, len(overrides)]) + overrides
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for the pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == piece_type
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs, so that executors do not need a protobuf runtime."""
    stream = BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
