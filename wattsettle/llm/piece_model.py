"""Read the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

TOKENIZER_FILE = "piece_bpe_32k.model"

# Represents a space within a piece.
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each piece, indexed by id, plus the text preprocessing settings."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    algorithm: int
    adds_leading_space: bool

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a mapping from piece text to id for pieces of the given type."""
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.types[piece_id] == piece_type
        }


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        fields[tag >> 3].append(value)
    return fields


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a unigram or BPE model. Raise ``ValueError`` if it normalizes text or has user-defined pieces."""
    model = _parse_protobuf_fields(Path(path).read_bytes())
    entries = [_parse_protobuf_fields(entry) for entry in model[1]]
    trainer_spec, normalizer_spec = (
        _parse_protobuf_fields(b"".join(model[field_number])) for field_number in (2, 3)
    )
    (algorithm,), (whitespace_as_suffix,) = trainer_spec.get(
        3, [UNIGRAM]
    ), trainer_spec.get(24, [0])
    (character_map,), (adds_leading_space,) = normalizer_spec.get(
        2, [b""]
    ), normalizer_spec.get(3, [1])
    (collapses_whitespace,), (escapes_whitespace,) = normalizer_spec.get(
        4, [1]
    ), normalizer_spec.get(5, [1])
    types = tuple(entry.get(3, [NORMAL])[0] for entry in entries)
    if algorithm not in (UNIGRAM, BPE) or not set(types) <= {
        NORMAL,
        UNKNOWN,
        CONTROL,
        BYTE,
    }:
        raise ValueError(
            f"{path} is no unigram or BPE model, or has user-defined or unused pieces."
        )
    if (
        character_map
        or collapses_whitespace
        or whitespace_as_suffix
        or not escapes_whitespace
    ):
        raise ValueError(
            f"{path} normalizes texts; only models that leave them as they are can be used."
        )
    return PieceModel(
        tuple(entry[1][0].decode() for entry in entries),
        tuple(struct.unpack("<f", entry.get(2, [bytes(4)])[0])[0] for entry in entries),
        types,
        algorithm,
        bool(adds_leading_space),
    )


def load_default_tokenizer(model_dir: str | None = None) -> PieceModel:
    """Load the corpus's SentencePiece model from ``model_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return read_piece_model(Path(model_dir, TOKENIZER_FILE))
