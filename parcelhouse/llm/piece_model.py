"""Parse the vocabulary and normaliser settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path


class PieceType(IntEnum):
    """Piece types, with values matching the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary with byte fallback. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    adds_dummy_prefix: bool
    removes_extra_spaces: bool


# Protobuf field numbers for the model, piece, trainer and normaliser messages.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


def read_piece_model(path: Path | str) -> PieceModel:
    """Read a `.model` file. Raise `ValueError` for settings whose encoding the transducer cannot reproduce."""
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    trainer, normaliser = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALISER)
    )
    pieces = tuple(
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    )
    unsupported = {
        "an algorithm other than unigram or BPE": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
        "a character map": normaliser.get(_CHARACTER_MAP),
        "unescaped spaces": not normaliser.get(_ESCAPE_SPACES, True),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if reasons := [reason for reason, is_present in unsupported.items() if is_present]:
        raise ValueError(
            f"{path} is not supported, because it has {' and '.join(reasons)}."
        )
    flags = (
        bool(normaliser.get(field_number, True))
        for field_number in (_DUMMY_PREFIX, _REMOVE_SPACES)
    )
    return PieceModel(pieces, trainer.get(_ALGORITHM) == _BPE, *flags)


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field_number, value)` for each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = offset
    while message[end] & 0x80:
        end += 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[offset : end + 1])),
        end + 1,
    )
