"""Parser for the vocabulary and settings of a SentencePiece BPE model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import count
from pathlib import Path

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Enum values for piece types and the model type, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec, one line each.
_PIECE = 1
_TRAINING = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary: the text, score and type of every piece, indexed by token id.

    If ``adds_space`` is set, a space is prepended to each text (the dummy prefix) so that the first
    word is tokenised like any other.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool
    unknown_text: str

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a serialised model. Raise ``ValueError`` if its ids cannot be reproduced exactly."""
        sections = dict(fields := list(_fields(content)))
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_fields(sections.get(field_number, b"")))
            for field_number in (_TRAINING, _NORMALISER, _DENORMALISER)
        )
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        model = cls(
            tuple(entry[_TEXT].decode() for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ),
            tuple(entry.get(_KIND, NORMAL) for entry in entries),
            bool(normaliser_spec.get(_ADDS_SPACE, True)),
            trainer_spec.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
        )
        normal_pieces = model.ids_of(NORMAL).keys()
        checks = {
            "is not of the merge type": trainer_spec.get(_MODEL_TYPE)
            != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer_spec.get(_BYTE_FALLBACK),
            "puts spaces after words": trainer_spec.get(_SPACE_AS_SUFFIX),
            "maps characters": normaliser_spec.get(_CHARACTER_MAP)
            or denormaliser_spec.get(_CHARACTER_MAP),
            "removes spaces": normaliser_spec.get(_SQUEEZES_SPACES, True),
            "has unmarked spaces": " " in normal_pieces
            or not normaliser_spec.get(_MARKS_SPACES, True),
            "has user-defined or unused pieces": {*model.kinds}
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "has pieces with unknown characters": set("".join(normal_pieces))
            - normal_pieces,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"this model cannot be used: it {', and '.join(errors)}")
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece to token id for all pieces of the given type."""
        return {
            self.pieces[i]: i
            for i, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the byte-fallback token id for each of the 256 byte values."""
        ids = self.ids_of(BYTE)
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_exact(size: int) -> bytes:
        if size > len(message) - stream.tell():
            raise ValueError("this is no SentencePiece model, or it is cut off")
        return stream.read(size)

    def read_varint() -> int:
        value = 0
        for shift in count(step=7):
            (byte,) = read_exact(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield field_number, (
            read_varint() if wire_type == 0 else read_exact(fixed_size or read_varint())
        )
