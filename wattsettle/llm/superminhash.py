"""Vectorized shingle sets and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wattsettle.llm.batches import (
    TokenizedBatch,
    splitmix64_mix,
    lengths_to_offsets,
    concat_ranges,
)

# The increment of the SplitMix64 generator; any large odd number would do.
_STEP = 0x9E3779B97F4A7C15
# Each element's permutation takes one byte per slot, so process in chunks to bound memory, even within one long text.
_ELEMENTS_AT_ONCE = 1 << 17
_UNSET = np.iinfo(np.uint64).max
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_HALF_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of each text's sorted, distinct 64-bit hashes of ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedBatch.between_blanks(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Short texts are padded with zeros to the width of one shingle.
    padded_offsets = lengths_to_offsets(
        np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    )
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.lengths)] = word_hashes[words.codes]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        window_hashes = splitmix64_mix(
            window_hashes + padded[step : step + padded_offsets[-1]]
        )
    counts = np.maximum(np.diff(padded_offsets) - width + 1, 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        lengths_to_offsets(is_first_occurrence)[offsets],
        shingles[is_first_occurrence],
    )


def compute_signatures(
    offsets: np.ndarray, elements: np.ndarray, size: int
) -> np.ndarray:
    """Return a signature of ``size`` values per set. The per-slot collision probability is the Jaccard similarity.

    Each element seeds a Fisher-Yates shuffle of the slots. The candidate value for its j-th slot is j plus a random
    fraction, packed into the high and low halves of one integer. Because an element uses each rank only once, the
    slots are negatively correlated and the estimate has lower variance than with independent hashes. All elements
    advance one rank at a time, and a set stops early once all its slots are filled, as later ranks cannot lower them.
    """
    if not 0 < size <= 256:
        raise ValueError("A signature has 1 to 256 values.")
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    for start in range(0, len(elements), _ELEMENTS_AT_ONCE):
        chunk = elements[start : start + _ELEMENTS_AT_ONCE]
        np.minimum(
            signatures,
            _compute_min_hashes((offsets - start).clip(0, len(chunk)), chunk, size),
            out=signatures,
        )
    return signatures


def _compute_min_hashes(
    offsets: np.ndarray, elements: np.ndarray, size: int
) -> np.ndarray:
    signatures = np.full((len(offsets) - 1, size), _UNSET)
    active_sets = np.flatnonzero(np.diff(offsets))
    counts = np.diff(offsets)[active_sets]
    permutations = np.tile(np.arange(size, dtype=np.uint8), len(elements))
    perm_offsets = np.arange(len(elements)) * size
    sig_offsets = np.repeat(active_sets * size, counts)
    for rank in range(size):
        if not len(active_sets):
            break
        draws = splitmix64_mix(elements + np.uint64((rank + 1) * _STEP % 2**64))
        swap_idx = (
            perm_offsets
            + rank
            + ((draws >> _HALF_BITS) * np.uint64(size - rank) >> _HALF_BITS).view(
                np.int64
            )
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            sig_offsets + slots,
            draws & _LOW_32_MASK | np.uint64(rank << 32),
        )
        is_active = signatures[active_sets].max(axis=1) == _UNSET
        if not is_active.all():
            keep_mask = np.repeat(is_active, counts)
            elements = elements[keep_mask]
            perm_offsets = perm_offsets[keep_mask]
            sig_offsets = sig_offsets[keep_mask]
            active_sets = active_sets[is_active]
            counts = counts[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per signature and LSH band, seeded with the band number."""
    keys = np.broadcast_to(
        splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64)),
        (len(signatures), num_bands),
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = splitmix64_mix(keys + values)
    return keys


def compute_set_fingerprints(
    offsets: np.ndarray, elements: np.ndarray
) -> list[np.ndarray]:
    """Return two independent 64-bit checksums per set, used together to detect identical sets."""
    zero = np.zeros(1, np.uint64)
    return [
        np.diff(np.concatenate((zero, np.cumsum(values)))[offsets])
        for values in (elements, splitmix64_mix(elements))
    ]
