"""Load the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_SYMBOL = "▁"

# Field numbers and enum values of the public SentencePiece model format.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_MODEL_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_TRAINER_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_TRAINER_BYTE_FALLBACK = 35
_TRAINER_UNKNOWN_TEXT = 44
_NORMALIZER_RULES = 2
_NORMALIZER_DUMMY_PREFIX = 3
_NORMALIZER_SQUEEZE_SPACES = 4
_NORMALIZER_MARK_SPACES = 5
_TYPE_BPE = 2

# Protocol buffer wire types.
_VARINT, _LENGTH_FIRST = 0, 2
_FIXED_WIRE_TYPE_BYTES = {1: 8, 5: 4}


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
    """A byte-pair encoding (BPE) vocabulary with byte fallback. The tuples are indexed by piece id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_text: str = " ⁇ "

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a model file. The vocabulary is serialized in task closures, so executors do not need the file.

        Raises:
            ValueError: if the model uses a feature that would make this library's ids differ from SentencePiece's.
        """
        fields = list(_iter_proto_fields(Path(path).read_bytes()))
        entries = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _MODEL_PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_iter_proto_fields(dict(fields).get(field_number, b"")))
            for field_number in (_MODEL_TRAINER, _MODEL_NORMALIZER, _MODEL_DENORMALIZER)
        )
        kinds = tuple(
            entry.get(_PIECE_KIND, PieceType.NORMAL.value) for entry in entries
        )
        unsupported = {
            "a type other than BPE": trainer.get(_TRAINER_TYPE) != _TYPE_BPE,
            "no byte fallback": not trainer.get(_TRAINER_BYTE_FALLBACK),
            "spaces as suffixes": trainer.get(_TRAINER_SPACE_AS_SUFFIX),
            "normalization rules": normalizer.get(_NORMALIZER_RULES)
            or denormalizer.get(_NORMALIZER_RULES),
            "removal of extra spaces": normalizer.get(_NORMALIZER_SQUEEZE_SPACES, True),
            "unmarked spaces": not normalizer.get(_NORMALIZER_MARK_SPACES, True),
            "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
            & set(kinds),
        }
        if violations := [
            feature for feature, is_used in unsupported.items() if is_used
        ]:
            raise ValueError(f"{path} is not supported: it has {', '.join(violations)}")
        return cls(
            pieces=tuple(entry[_PIECE_TEXT].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(_PIECE_SCORE, bytes(4)))[0]
                for entry in entries
            ),
            kinds=kinds,
            dummy_prefix=bool(normalizer.get(_NORMALIZER_DUMMY_PREFIX, True)),
            unknown_text=trainer.get(
                _TRAINER_UNKNOWN_TEXT, cls.unknown_text.encode()
            ).decode(),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def normalized(self, text: str) -> str:
        """Normalize text for BPE: replace spaces with ``SPACE_SYMBOL`` and add the dummy prefix if enabled."""
        return (SPACE_SYMBOL if text and self.dummy_prefix else "") + text.replace(
            " ", SPACE_SYMBOL
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == PieceType.NORMAL:
            return piece.replace(SPACE_SYMBOL, " ").encode()
        if kind == PieceType.BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return self.unknown_text.encode() if kind == PieceType.UNKNOWN else b""


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protocol buffer message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        elif wire_type == _LENGTH_FIRST or wire_type in _FIXED_WIRE_TYPE_BYTES:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _LENGTH_FIRST
                else (_FIXED_WIRE_TYPE_BYTES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model file")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << (7 * i)
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model file")
