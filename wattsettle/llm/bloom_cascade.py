"""A Bloom filter cascade for exact membership tests over a known universe of keys.

The first filter holds the member keys. The second holds the first filter's false positives from the universe, the
third holds the members that pass the second, and so on until a filter has no false positives (Larisch et al.,
"CRLite", 2017). A key is a member if the first filter to reject it is even-numbered, counting from 1. The size
grows linearly with the number of members and only logarithmically with the size of the universe.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    col,
    flatten,
    lit,
    transform,
    xxhash64,
)

from wattsettle.llm.batches import to_list_array, unpack_list_array, splitmix64_mix
from wattsettle.operators.joins import join_lookup
from wattsettle.storage.scratch import Scratch

MAX_BYTES = 256 << 20

# False positive probability of every filter after the first. Set below the optimal 1/2 to save passes over the data.
_LATER_LEVEL_FPP = 1 / 64


def _fingerprint(key: Column) -> Column:
    """Hash a key to a 128-bit fingerprint, stored as an array of two longs."""
    return array(xxhash64(key), xxhash64(lit(1), key))


def _unpack_fingerprints(fingerprints: pa.ListArray) -> np.ndarray:
    return unpack_list_array(fingerprints)[1].view(np.uint64).reshape(-1, 2)


@dataclass(frozen=True)
class _BloomFilter:
    level: int
    hashes: int
    words: np.ndarray

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints whose bits are all set in the filter."""
        candidates = np.arange(len(fingerprints))
        for hash_index in range(self.hashes):
            word_index, bit_mask = _probe(
                fingerprints[candidates], self.level, hash_index, len(self.words)
            )
            candidates = candidates[self.words[word_index] & bit_mask != 0]
        return candidates


def _probe(
    fingerprints: np.ndarray, level: int, hash_index: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's word index and bit mask for one hash function of a level."""
    hashed = splitmix64_mix(
        splitmix64_mix(fingerprints[:, 0] + np.uint64(level << 32 | hash_index))
        ^ fingerprints[:, 1]
    )
    return ((hashed >> np.uint64(6)) % np.uint64(num_words)).view(np.int64), np.uint64(
        1
    ) << (hashed & np.uint64(63))


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the universe it was built over. Other keys may be false positives."""

    filters: tuple[_BloomFilter, ...]

    @property
    def size_in_bytes(self) -> int:
        """The total size of the bit arrays, which every task must hold in memory."""
        return sum(bloom_filter.words.nbytes for bloom_filter in self.filters)

    def _lists(self, fingerprints: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(fingerprints), bool)
        candidates = np.arange(len(fingerprints))
        for bloom_filter in self.filters:
            candidates = candidates[bloom_filter.passes(fingerprints[candidates])]
            is_member[candidates] ^= True
        return is_member

    def contains(self, keys: Column) -> Column:
        """Return an array of membership flags for ``keys``, which must be an array of non-null strings."""

        @arrow_udf("array<boolean>")
        def look_up(fingerprints: pa.Array) -> pa.Array:
            return to_list_array(
                unpack_list_array(fingerprints)[0] // 2,
                self._lists(_unpack_fingerprints(fingerprints)),
            )

        return look_up(flatten(transform(keys, _fingerprint)))


def _build_bloom_filter(
    keys: DataFrame, level: int, num_hashes: int, num_words: int
) -> _BloomFilter:
    """Build a bit array per partition and merge the arrays with a bitwise OR."""

    def set_bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.uint64)
        for batch in batches:
            for hash_index in range(num_hashes):
                np.bitwise_or.at(
                    words,
                    *_probe(
                        _unpack_fingerprints(batch["fingerprint"]),
                        level,
                        hash_index,
                        num_words,
                    ),
                )
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {"word": nonzero_indices, "bits": words[nonzero_indices].view(np.int64)}
        )

    merged = (
        keys.mapInArrow(set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.uint64)
    words[merged[0].to_numpy()] = merged[1].to_numpy().view(np.uint64)
    return _BloomFilter(level, num_hashes, words)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: _BloomFilter) -> DataFrame:
    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                bloom_filter.passes(_unpack_fingerprints(batch["fingerprint"]))
            )

    return keys.mapInArrow(filter_batches, keys.schema)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> BloomCascade:
    """Build a cascade for ``members`` over ``universe``. Both have a string ``key`` and may contain duplicates.

    The universe is scanned twice, and only the few keys that pass the first filter are shuffled. Null keys are
    ignored. Raises ``ValueError`` before collecting a filter that would take the cascade over ``max_bytes``.
    """
    members, universe = (
        keys.where("key IS NOT NULL").select(
            _fingerprint(col("key")).alias("fingerprint")
        )
        for keys in (members, universe)
    )
    cascade = BloomCascade(())
    with Scratch(members.sparkSession) as scratch:
        included, excluded = scratch.keep(members.distinct()), universe
        (universe_size,) = universe.agg(
            approx_count_distinct(col("fingerprint")[0])
        ).first()
        while num_keys := included.count():
            level = len(cascade.filters)
            fpp = (
                _LATER_LEVEL_FPP
                if level
                else min(0.5, num_keys / max(universe_size, 1))
            )
            num_hashes = math.ceil(-math.log2(fpp))
            num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
            if cascade.size_in_bytes + 8 * num_words > max_bytes:
                raise ValueError(
                    f"The cascade needs more than {max_bytes} bytes; split the list or allow more."
                )
            cascade = BloomCascade(
                (
                    *cascade.filters,
                    _build_bloom_filter(included, level, num_hashes, num_words),
                )
            )
            false_positives = _apply_bloom_filter(excluded, cascade.filters[-1])
            if not level:
                false_positives = join_lookup(
                    false_positives.distinct(), included, "fingerprint", "left_anti"
                )
            included, excluded = scratch.keep(false_positives), included
    return cascade
