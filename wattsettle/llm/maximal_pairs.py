"""Find periodic runs as maximal pairs, bottom-up in the LCP-interval tree (Abouelhoda, Kurtz and Ohlebusch, 2004).

Two positions form a maximal pair if the same token sequence starts at both, and both the preceding tokens and the
following tokens differ. If their distance is at most the match length, the span from the first position to the end
of the second occurrence has that distance as a period and cannot be extended either way, so it is already a run.
"""

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np

from wattsettle.llm.batches import TokenizedBatch

# Number of left-context tokens per interval tree with a dedicated list. The rest share one, which bounds merge cost.
_OWN_LISTS = 4
_BLOCK_PLACES = 512


class _SortedPositions:
    """A sorted list of positions, stored in blocks to keep insertions cheap as the list grows."""

    __slots__ = ("_blocks", "_bounds")

    def __init__(self, *positions: int):
        # _bounds holds the first position of every block except the first.
        self._blocks, self._bounds = [list(positions)], []

    def __iter__(self) -> Iterator[int]:
        return chain.from_iterable(self._blocks)

    def add(self, position: int) -> None:
        block_index = bisect(self._bounds, position)
        insort(block := self._blocks[block_index], position)
        if len(block) > 2 * _BLOCK_PLACES:
            self._blocks[block_index : block_index + 1] = (
                block[:_BLOCK_PLACES],
                block[_BLOCK_PLACES:],
            )
            self._bounds.insert(block_index, block[_BLOCK_PLACES])

    def pairs_around(self, position: int) -> Iterator[tuple[int, int]]:
        """Pair a position that is not in the list with its predecessor and its successor, smaller value first."""
        block_index = bisect(self._bounds, position)
        insertion_index = bisect(block := self._blocks[block_index], position)
        if insertion_index:
            yield block[insertion_index - 1], position
        if insertion_index < len(block):
            yield position, block[insertion_index]
        elif block_index < len(self._bounds):
            yield position, self._bounds[block_index]


# The positions in a node's subtree, grouped by the class of their left-context token.
_PositionsByClass = dict[int, _SortedPositions]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with the ranks of each suffix's first 1, 2, 4, ... symbols.

    Only suffixes that are still tied are re-sorted. The last symbol must be a unique sentinel.
    """
    suffix_array = np.arange(len(symbols))
    tied_indices = np.arange(len(symbols))
    keys = symbols
    rank = np.zeros(len(symbols), np.int32)
    rank_levels = []
    while len(tied_indices):
        sort_order = np.argsort(keys)
        suffix_array[tied_indices], keys = (
            suffix_array[tied_indices[sort_order]],
            keys[sort_order],
        )
        is_group_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank = rank.copy()
        rank[suffix_array[tied_indices]] = np.maximum.accumulate(
            tied_indices * is_group_start[:-1]
        )
        tied_indices = tied_indices[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            rank[suffix_array[tied_indices]].astype(np.int64) << 32
            | rank[suffix_array[tied_indices] + (1 << len(rank_levels))]
        )
        rank_levels.append(rank)
    return suffix_array, rank_levels


def _build_lcp_array(
    suffix_array: np.ndarray, rank_levels: list[np.ndarray], min_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the next, or 0 if below ``min_length``."""
    coarse_ranks = rank_levels[min(min_length.bit_length(), len(rank_levels)) - 1][
        suffix_array
    ]
    candidates = np.flatnonzero(coarse_ranks[:-1] == coarse_ranks[1:])
    suffixes = suffix_array[candidates]
    next_suffixes = suffix_array[candidates + 1]
    match_lengths = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(rank_levels))):
        match_lengths += (
            rank[suffixes + match_lengths] == rank[next_suffixes + match_lengths]
        ) * (1 << level)
    lcp_array = np.zeros(len(suffix_array), np.int64)
    lcp_array[candidates] = match_lengths * (match_lengths >= min_length)
    return lcp_array


def _iter_adjacent_positions(
    smaller_child: _PositionsByClass, larger_child: _PositionsByClass
) -> Iterator[tuple[int, int]]:
    """Pair each position in the smaller child with its neighbors in the larger child's lists for other left tokens.

    No position lies between two that are a run's smallest period apart, so non-adjacent pairs add no new runs.
    """
    for left_class, positions in smaller_child.items():
        for other_class, other_positions in larger_child.items():
            if left_class != other_class or left_class == _OWN_LISTS:
                for position in positions:
                    yield from other_positions.pairs_around(position)


def _find_periodic_pairs(
    left_tokens: dict[int, int], lcp_array: list[int], min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first, second, length) for maximal pairs whose length is at least ``min_repeats - 1`` times their distance.

    ``left_tokens`` must be in suffix array order. The smaller child of a node is always merged into the larger.
    """
    interval_stack: list[tuple[int, int, _PositionsByClass]] = []
    class_by_token: dict[int, int] = {}
    for (position, left_token), next_lcp in zip(
        left_tokens.items(), lcp_array, strict=True
    ):
        size = 1
        node = {
            class_by_token.setdefault(
                left_token, min(len(class_by_token), _OWN_LISTS)
            ): _SortedPositions(position)
        }
        while interval_stack and interval_stack[-1][0] >= next_lcp:
            length, sibling_size, sibling = interval_stack.pop()
            smaller_child, node = (
                (node, sibling) if size < sibling_size else (sibling, node)
            )
            for first, second in _iter_adjacent_positions(smaller_child, node):
                if (min_repeats - 1) * (second - first) <= length and left_tokens[
                    first
                ] != left_tokens[second]:
                    yield first, second, length
            for left_class, positions in smaller_child.items():
                if (
                    merged_positions := node.setdefault(left_class, positions)
                ) is not positions:
                    for child_position in positions:
                        merged_positions.add(child_position)
            size += sibling_size
        if next_lcp:
            interval_stack.append((next_lcp, size, node))
        else:
            class_by_token.clear()


def find_periodic_runs(
    tokens: TokenizedBatch, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return all runs in a batch as four array rows (text, start, length, period), sorted by text, start and period."""
    # Each text gets a disjoint symbol range and a unique end sentinel, so matches never cross text boundaries.
    text_indices = np.arange(len(tokens.lengths))
    token_text_indices = tokens.owners
    text_starts = tokens.offsets[:-1] + text_indices
    symbols = np.empty(len(token_text_indices) + len(text_indices), np.int64)
    symbols[np.arange(len(token_text_indices)) + token_text_indices] = (
        token_text_indices * len(tokens.vocabulary) + tokens.codes
    )
    symbols[text_starts + tokens.lengths] = -1 - text_indices
    suffix_array, rank_levels = _build_suffix_array(symbols)
    lcp_array = _build_lcp_array(
        suffix_array,
        rank_levels,
        max(min_words - min_words // min_repeats, min_repeats - 1),
    )

    # Skip trees whose suffixes are all preceded by the same token, since they contain no maximal pairs.
    left_symbols = symbols[suffix_array - 1]
    tree_ids = np.cumsum(np.roll(lcp_array, 1) == 0)
    is_left_diverse = np.zeros(tree_ids[-1] + 1, bool)
    is_left_diverse[
        tree_ids[(lcp_array > 0) & (left_symbols != np.roll(left_symbols, -1))]
    ] = True
    should_visit = is_left_diverse[tree_ids]
    left_tokens = dict(
        zip(
            suffix_array[should_visit].tolist(),
            left_symbols[should_visit].tolist(),
            strict=True,
        )
    )

    period_by_span: dict[tuple[int, int], int] = {}
    for first, second, length in _find_periodic_pairs(
        left_tokens, lcp_array[should_visit].tolist(), min_repeats
    ):
        # Keep the first period: pairs at its multiples cover the same span, and come later as their matches are shorter.
        period_by_span.setdefault((first, second + length - first), second - first)
    runs = sorted(
        (start, period, length)
        for (start, length), period in period_by_span.items()
        if length >= min_words
    )
    starts, periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    run_text_indices = np.searchsorted(text_starts, starts, "right") - 1
    return np.stack(
        (run_text_indices, starts - text_starts[run_text_indices], lengths, periods)
    )
