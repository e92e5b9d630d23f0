"""SentencePiece encoding and decoding of full texts, producing the same token ids as the reference library."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from wattsettle.llm.batches import (
    to_list_array,
    unpack_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from wattsettle.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from wattsettle.llm.viterbi import NO_PIECE, Segmenter

# Each distinct word is segmented once per batch, so larger batches than usual are more efficient.
_ENCODE_BYTES = 2 << 20
_MAX_ALPHABET = 1024
# Decoded text of the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _PieceBoundaries:
    """Lookup table of safe split points: character pairs that are not adjacent in any piece."""

    def __init__(self, pieces: Iterable[str]):
        pairs = _code_points(
            "".join(a + b for piece in pieces for a, b in pairwise(piece))
        )
        alphabet, counts = np.unique(pairs, return_counts=True)
        # In a very large alphabet the rarest characters share an index, which only misses some split points.
        self.size = min(len(alphabet) + 1, _MAX_ALPHABET)
        self.numbers = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self.numbers[alphabet[np.argsort(-counts)]] = np.minimum(
            np.arange(len(alphabet)) + 1, self.size - 1
        )
        self.table = np.ones(self.size**2, bool)
        self.table[self._pairs(pairs)[::2]] = False

    def _pairs(self, code_points: np.ndarray) -> np.ndarray:
        char_indices = self.numbers.take(code_points, mode="clip")
        return char_indices[:-1] * self.size + char_indices[1:]

    def between(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether it is safe to split after each code point, excluding the last."""
        return self.table[self._pairs(code_points)]


class PieceCodec:
    """Encodes batches of texts to piece ids and decodes them back."""

    def __init__(self, model: PieceModel):
        self.segmenter = Segmenter(model)
        self.prefix = SPACE_MARK if model.adds_leading_space else ""
        (self.unknown_id,) = model.ids_of(UNKNOWN).values()
        byte_ids = model.ids_of(BYTE)
        self.byte_ids = (
            np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32)
            if byte_ids
            else None
        )
        self.breaks = _PieceBoundaries(model.ids_of(NORMAL))
        self.surfaces = pa.array(
            map(self._surface, model.pieces, model.types), pa.binary()
        )
        self.is_marked = np.array(
            [piece.startswith(SPACE_MARK) for piece in model.pieces]
        )
        self.is_control = np.array(model.types) == CONTROL

    @staticmethod
    def _surface(piece: str, piece_type: int) -> bytes:
        if piece_type == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return (
            {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
            .get(piece_type, piece.replace(SPACE_MARK, " "))
            .encode()
        )

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Split texts at every safe split point. Return each text's word offset and the words as UTF-32."""
        escaped_texts = [
            text and self.prefix + text.replace(" ", SPACE_MARK)
            for text in texts.to_pylist()
        ]
        code_points = _code_points("".join(escaped_texts))
        text_starts = lengths_to_offsets([len(text) for text in escaped_texts])
        is_start = np.ones(len(code_points) + 1, bool)
        is_start[1:-1] = self.breaks.between(code_points)
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start)
        buffers = [
            None,
            pa.py_buffer(starts * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        return np.searchsorted(starts, text_starts), pc.dictionary_encode(words)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' piece offsets and ids. Unknown characters use UTF-8 byte fallback if the model has it."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() // 4)
        code_points = np.frombuffer(words.buffers()[2] or b"", np.uint32, offsets[-1])
        ends, ids = self.segmenter.segment(code_points, offsets)
        offsets = np.searchsorted(ends, offsets)
        is_unknown = ids == NO_PIECE
        if self.byte_ids is None:
            return offsets, np.where(is_unknown, self.unknown_id, ids)
        unknown_chars = code_points[ends[is_unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, widths)
        ids[ids == NO_PIECE] = self.byte_ids[
            np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
        ]
        return lengths_to_offsets(widths)[offsets], ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode an array of non-null texts to lists of piece ids."""
        text_offsets, words = self._words(texts)
        word_offsets, word_ids = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        counts = np.diff(word_offsets)[codes]
        offsets = lengths_to_offsets(counts)[text_offsets]
        ids = word_ids[concat_ranges(word_offsets[codes], counts)]
        if self.byte_ids is None:
            # Collapse consecutive unknown characters into a single unknown piece.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (
                ids[:-1] != self.unknown_id
            )
            keep_mask[offsets] = True
            offsets = lengths_to_offsets(keep_mask)[offsets]
            ids = ids[keep_mask[:-1]]
        return to_list_array(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an array of non-null id lists to texts. Invalid UTF-8 bytes are replaced with U+FFFD."""
        offsets, ids = unpack_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        keep_mask = ~self.is_control[ids]
        offsets = lengths_to_offsets(keep_mask)[offsets]
        ids = ids[keep_mask]
        joined = pc.binary_join(
            to_list_array(offsets, self.surfaces.take(ids)), pa.scalar(b"")
        ).to_pylist()
        prefix_lengths = np.append(self.is_marked[ids], False)[offsets[:-1]] * len(
            self.prefix
        )
        texts = [
            data[skip:].decode(errors="replace")
            for data, skip in zip(joined, prefix_lengths.tolist(), strict=True)
        ]
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    max_bytes: int = _ENCODE_BYTES,
) -> DataFrame:
    """Tokenize each row's text and return doc_id, ``token_ids`` and ``n_tokens``. No BOS or EOS token is added.

    With ``verify``, the ids are decoded again and ``round_trip`` reports whether the result matches the text. It is
    false if the text contains the space marker U+2581, or an unknown character when the model has no byte fallback.
    Each task processes about ``max_bytes`` of text per batch. Lower values use less memory and run slower, but give
    the same results.

    Null texts are treated as empty and have no tokens. Ties between unigram paths go to the longer last piece.
    Document ids are passed through, so null ids and duplicate rows are preserved. Texts and words are never
    truncated. Extra columns are ignored regardless of their names. Empty input returns an empty DataFrame.
    """
    codec = PieceCodec(model)

    def encode(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        columns = [ids, pc.list_value_length(ids).cast(pa.int64())]
        return [*columns, pc.equal(codec.decode(ids), texts)] if verify else columns

    output_schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_texts(docs, encode, output_schema, max_bytes=max_bytes)


def decode_tokens(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` and return doc_id and ``text``.

    Null lists decode to empty text, control pieces are skipped, and null or out-of-range ids decode as the unknown
    piece.
    """
    codec = PieceCodec(model)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_lists = batch["token_ids"]
            filled = to_list_array(
                lengths_to_offsets(pc.list_value_length(id_lists).to_numpy()),
                id_lists.flatten().fill_null(-1),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(filled)}
            )

    tokens_df = encoded_df.select(
        "doc_id",
        coalesce(col("token_ids").cast("array<int>"), array()).alias("token_ids"),
    )
    return tokens_df.mapInArrow(
        decode, f"{encoded_df.select('doc_id').schema.toDDL()}, text string"
    )
