"""Bounded-depth suffix arrays and their longest-previous-factor (LPF) arrays (Crochemore and Ilie, 2008)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array, given one row of leading bytes per suffix."""
    count, depth = suffixes.shape
    order = pc.array_sort_indices(
        pa.Array.from_buffers(pa.binary(depth), count, [None, pa.py_buffer(suffixes)])
    )
    order = order.to_numpy().astype(np.int64)
    sorted_suffixes = suffixes.take(order, axis=0)
    mismatches = np.ones((count, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Find each suffix's LCP with the previous smaller position by pointer jumping; stop below ``min_length``."""
    active = np.arange(len(positions))
    previous, min_lcp = active - 1, lcp.copy()
    while len(active):
        active = active[
            (min_lcp[active] >= min_length)
            & (positions[previous[active]] >= positions[active])
        ]
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
    return min_lcp


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at a smaller position, or 0 if it is below ``min_length``.

    The longest match is with the nearest suffix on either side in sort order that has a smaller position. Suffixes
    with equal ``positions``, such as a shared document index, do not count as earlier than one another.
    """
    order, lcp = suffix_array(suffixes)
    left_lcp = _lcp_with_previous_smaller(positions[order], lcp, min_length)
    right_lcp = _lcp_with_previous_smaller(
        positions[order[::-1]], np.roll(lcp, -1)[::-1], min_length
    )[::-1]
    factors = np.empty_like(lcp)
    factors[order] = np.maximum(left_lcp, right_lcp)
    return factors * (factors >= min_length)
