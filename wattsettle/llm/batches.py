"""Executor-side helpers for processing texts in size-limited batches and tokenizing them into flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20


def split_offsets_by_size(sizes: np.ndarray, target_size: int) -> list[int]:
    """Return chunk boundaries, including both ends. A chunk may exceed ``target_size`` by less than its first item."""
    return [
        *np.flatnonzero(np.diff(np.cumsum(sizes) // target_size, prepend=-1)).tolist(),
        len(sizes),
    ]


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into batches with about ``max_bytes`` of ``text``, which must be non-null."""
    for batch in batches:
        for start, end in pairwise(
            split_offsets_by_size(pc.binary_length(batch["text"]).to_numpy(), max_bytes)
        ):
            yield batch[start:end]
    # The Python worker is reused across tasks, so release memory that the executor JVM may need.
    pa.default_memory_pool().release_unused()


def sanitize_texts_for_python(docs: DataFrame, *carried: str) -> DataFrame:
    """Select the ``carried`` columns and ``text``, with null text made empty and invalid UTF-8 replaced by U+FFFD."""
    return docs.select(
        *carried, make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Iterable],
    result_ddl: str,
    carried: tuple[str, ...] = ("doc_id",),
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts, passing the ``carried`` columns through row for row.

    ``result_ddl`` is the schema of the columns that ``batch_fn`` returns, e.g. ``"n bigint, ids array<int>"``.
    """
    sanitized = sanitize_texts_for_python(docs, *carried)
    schema = StructType(
        [*sanitized.select(*carried).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, max_bytes):
            yield pa.record_batch(
                [*batch.columns[:-1], *batch_fn(batch["text"])], schema=arrow_schema
            )

    return sanitized.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flat values of an array of non-null numeric lists."""
    return (
        lengths_to_offsets(pc.list_value_length(list_array).to_numpy()),
        list_array.flatten().to_numpy(),
    )


def unpack_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded tokens of a text batch. Text ``i`` has tokens ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    String operations therefore run once per distinct token in a batch, however often the token occurs.
    """

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def from_pieces(cls, token_lists: pa.ListArray) -> Self:
        """Build a batch from one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = pc.dictionary_encode(
            tokens if is_nonempty.all() else tokens.filter(is_nonempty)
        )
        list_offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls(
            lengths_to_offsets(is_nonempty)[list_offsets],
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        return cls.from_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Self:
        """Tokenize texts into lowercase runs of Unicode letters."""
        raw_tokens = cls.between_blanks(texts)
        subtokens = cls.from_pieces(
            pc.split_pattern_regex(pc.utf8_lower(raw_tokens.vocabulary), r"[^\pL\pM]+")
        )
        return raw_tokens.replaced(subtokens)

    def replaced(self, replacements: Self) -> Self:
        """Replace each token with zero or more tokens. ``replacements`` has one text per vocabulary entry."""
        lengths = replacements.lengths[self.codes]
        codes = replacements.codes[
            concat_ranges(replacements.offsets[self.codes], lengths)
        ]
        return type(self)(
            lengths_to_offsets(lengths)[self.offsets], codes, replacements.vocabulary
        )

    def counted(
        self, code_map: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's term frequencies in CSR format: offsets, ascending token codes and counts.

        ``code_map`` maps each vocabulary entry to a new code, or to -1 to exclude the token.
        """
        codes = self.codes if code_map is None else code_map[self.codes]
        packed_keys, counts = np.unique(
            (self.owners << 32 | codes)[codes >= 0], return_counts=True
        )
        return (
            np.searchsorted(packed_keys, np.arange(len(self.offsets)) << 32),
            packed_keys & 0xFFFFFFFF,
            counts,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)
