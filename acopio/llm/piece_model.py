"""Parse the fields of a SentencePiece model file that are needed for encoding."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass

SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """Piece text, score and type, indexed by id. ``SPACE_MARK`` is stored as a plain space."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> PieceModel:
        """Parse a unigram or BPE model that has no user-defined or unused pieces."""
        model = _parse_protobuf_fields(model_bytes)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        kinds = [entry.get(3, [NORMAL])[-1] for entry in entries]
        model_type = _parse_protobuf_fields(b"".join(model[2])).get(3, [_UNIGRAM])[-1]
        if model_type not in (_UNIGRAM, _BPE) or not set(kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined pieces are read"
            )
        return cls(
            [entry[1][-1].decode().replace(SPACE_MARK, " ") for entry in entries],
            [struct.unpack("<f", entry.get(2, [bytes(4)])[-1])[0] for entry in entries],
            kinds,
            model_type == _BPE,
        )

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    def ids_of_kind(self, kind: int) -> dict[str, int]:
        return {
            self.pieces[id_]: id_
            for id_, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its piece id. Empty for a model without byte fallback."""
        return {
            int(piece[1:-1], 16): id_ for piece, id_ in self.ids_of_kind(BYTE).items()
        }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a protobuf message's values by field number: varints as ints, the rest as bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
