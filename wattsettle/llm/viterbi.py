"""Vectorized Viterbi segmentation of words into pieces, using NumPy.

Words of equal length are stacked into a matrix and processed together. At each position, the hashes of the substrings
ending there are looked up in the sorted piece keys, and the best candidate gives one backpointer per word.

A unigram model scores a path by summing its pieces' scores. BPE scores are merge ranks, so their sum is meaningless.
However, the BPE output is the only segmentation in which every pair of adjacent pieces, re-encoded in isolation,
yields the same two pieces (Berglund and van der Merwe, 2023). A BPE transition therefore scores 0 if this holds and
negative infinity otherwise, which makes the best path exactly the BPE encoding.
"""

from functools import cached_property, lru_cache

import numpy as np

from wattsettle.llm.batches import lengths_to_offsets
from wattsettle.llm.piece_model import BPE, NORMAL, PieceModel

NO_PIECE = -1

_BASE = 0x9E3779B97F4A7C15
_NOT_A_SUFFIX = -2
_MEMO_BITS = 20
_DIRECTORY_BITS = 19
# Each NumPy step has a fixed overhead that cannot be amortized over just a few long words of the same length.
_LONG_WORD, _FEW_WORDS = 512, 32
# Unigram penalty for an unknown character, subtracted from the lowest piece score.
_UNKNOWN_PENALTY = 10.0


def _polynomial_hash(text: str) -> int:
    """Compute a polynomial hash. The last character has the lowest power, so the hash can be extended leftwards."""
    key = 0
    for character in text:
        key = (key + ord(character) + 1) * _BASE % 2**64
    return key


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on one piece. Return (first symbol, last symbol, score) before each merge, then the final state."""
    symbols, history = list(piece), []
    while True:
        pair_scores = [
            scores.get(symbols[i] + symbols[i + 1], -np.inf)
            for i in range(len(symbols) - 1)
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((symbols[0], symbols[-1], best_score))
        if best_score == -np.inf:
            return history
        i = pair_scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class Segmenter:
    """Builds a model's lookup tables and runs the Viterbi search over them."""

    def __init__(self, model: PieceModel):
        ids = model.ids_of(NORMAL)
        # Index every piece suffix so the search can stop extending a substring that is not one.
        suffixes = {
            piece[start:]: NO_PIECE for piece in ids for start in range(1, len(piece))
        } | ids
        keys = np.array([*map(_polynomial_hash, suffixes), 2**64 - 1], np.uint64)
        self.keys = np.sort(keys)
        self.ids = np.array([*suffixes.values(), _NOT_A_SUFFIX], np.int32)[
            np.argsort(keys)
        ]
        self.lengths = np.array([*map(len, model.pieces), 1])
        self.powers = np.array(
            [pow(_BASE, n, 2**64) for n in range(max(map(len, ids)) + 1)], np.uint64
        )
        self.is_bpe = model.algorithm == BPE
        self.unknown_step = (
            0.0
            if self.is_bpe
            else min(model.scores[piece_id] for piece_id in ids.values())
            - _UNKNOWN_PENALTY
        )
        self.scores = np.array([*model.scores, -np.inf])
        if self.is_bpe:
            self._record_merges(model, ids)

    def _record_merges(self, model: PieceModel, ids: dict[str, int]) -> None:
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself.")
        scores = {piece: model.scores[piece_id] for piece, piece_id in ids.items()}
        histories = [
            _merge_history(piece, scores) if piece in ids else []
            for piece in model.pieces
        ]
        steps = [step for history in histories for step in history]
        self.first_steps = lengths_to_offsets(
            [len(history) for history in histories]
        ).astype(np.int32)
        self.first_symbols = np.array([ids[first] for first, _, _ in steps], np.int32)
        self.last_symbols = np.array([ids[last] for _, last, _ in steps], np.int32)
        self.merge_scores = np.array([score for _, _, score in steps], np.float32)
        self.piece_keys = np.array(
            [_polynomial_hash(piece) for piece in model.pieces], np.uint64
        )
        self.is_reachable = np.array(
            [
                bool(h) and h[-1][0] == p
                for h, p in zip(histories, model.pieces, strict=True)
            ]
        )

    @cached_property
    def _directory(self) -> np.ndarray:
        """Start offset of each bucket in the sorted keys, indexed by the keys' leading bits."""
        prefixes = np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << np.uint64(
            64 - _DIRECTORY_BITS
        )
        return np.searchsorted(self.keys, prefixes).astype(np.int32)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Cache of recently seen piece pairs. An entry's lowest bit is set if the pair stays unmerged."""
        return np.full(1 << _MEMO_BITS, -1)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's id. Hashes are uniform, so probing from the bucket start takes only a step or two."""
        positions = self._directory.take(
            (keys >> np.uint64(64 - _DIRECTORY_BITS)).view(np.int64)
        ).astype(np.int64)
        probed_keys = self.keys.take(positions)
        pending = np.flatnonzero(probed_keys < keys)
        while len(pending):
            positions[pending] += 1
            probed_keys[pending] = self.keys.take(positions[pending])
            pending = pending[probed_keys[pending] < keys[pending]]
        return self.ids.take(np.where(probed_keys == keys, positions, -1))

    def _replay_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE builds both pieces of each pair without preferring a merge across their boundary."""
        is_compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        left_step = self.first_steps[left]
        right_step = self.first_steps[right]
        while len(pairs):
            last = self.last_symbols[left_step]
            first = self.first_symbols[right_step]
            merged_ids = self._probe(
                self.piece_keys[last] * self.powers[self.lengths[first]]
                + self.piece_keys[first]
            )
            boundary_scores = self.scores[np.maximum(merged_ids, NO_PIECE)]
            left_scores = self.merge_scores[left_step]
            right_scores = self.merge_scores[right_step]
            # Ties go to the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            finished = np.maximum(left_scores, right_scores) == -np.inf
            is_compatible[pairs[finished & ~crosses_boundary]] = True
            is_active = ~(finished | crosses_boundary)
            advance_left = left_scores >= right_scores
            left_step = (left_step + advance_left)[is_active]
            right_step = (right_step + ~advance_left)[is_active]
            pairs = pairs[is_active]
        return is_compatible

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return memoized ``_replay_merges`` results as 1 or 0.

        Any reachable piece may start a word or follow an unknown piece.
        """
        pairs = (left.astype(np.int64) + 1) << 31 | right
        slots = (
            pairs.view(np.uint64) * np.uint64(_BASE) >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            allowed = self.is_reachable[right[misses]]
            has_left = left[misses] != NO_PIECE
            allowed[has_left] &= self._replay_merges(
                left[misses[has_left]], right[misses[has_left]]
            )
            self._memo[slots[misses]] = entries[misses] = pairs[misses] << 1 | allowed
        return entries & 1

    def _step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self.is_bpe:
            return np.array([-np.inf, 0.0]).take(self._may_follow(previous, pieces))
        return self.scores.take(pieces)

    def _backpointers(self, characters: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each position, given one word's code points per column."""
        length, num_words = characters.shape
        char_hashes = (characters.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.full((length + 1, num_words), NO_PIECE, np.int32)
        for end in range(1, length + 1):
            words = np.arange(num_words)
            keys = np.zeros(num_words, np.uint64)
            best_scores[end] = -np.inf
            for start in range(end - 1, max(end - len(self.powers), -1), -1):
                keys += char_hashes[start].take(words) * self.powers[end - start - 1]
                pieces = self._probe(keys)
                if start == end - 1:
                    unknown = np.flatnonzero(pieces < 0)
                    best_scores[end, unknown] = (
                        best_scores[start, unknown] + self.unknown_step
                    )
                hits = np.flatnonzero(pieces >= 0)
                matched = words.take(hits)
                piece = pieces.take(hits)
                score = best_scores[start].take(matched) + self._step_scores(
                    backpointers[start].take(matched), piece
                )
                updates = np.flatnonzero(score >= best_scores[end].take(matched))
                updated_words = matched.take(updates)
                best_scores[end][updated_words], backpointers[end][updated_words] = (
                    score.take(updates),
                    piece.take(updates),
                )
                extensible = np.flatnonzero(pieces != _NOT_A_SUFFIX)
                if not len(extensible):
                    break
                words = words.take(extensible)
                keys = keys.take(extensible)
        return backpointers

    def _backpointers_of_one(self, characters: np.ndarray) -> list[int]:
        """Return backpointers for one long word, with lookups vectorized across positions and sequential scoring."""
        char_hashes = (characters.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        lattice = np.full((len(char_hashes), len(self.powers) - 1), NO_PIECE, np.int32)
        keys = np.zeros_like(char_hashes)
        for offset, power in enumerate(self.powers[:-1]):
            keys[offset:] += char_hashes[: len(char_hashes) - offset] * power
            lattice[offset:, offset] = self._probe(keys[offset:])

        @lru_cache(1 << _MEMO_BITS)
        def score_transition(previous: int, piece: int) -> float:
            return float(self._step_scores(np.array([previous]), np.array([piece]))[0])

        best_scores, backpointers = [0.0], [NO_PIECE]
        for pieces in map(np.ndarray.tolist, lattice):
            paths = [
                (
                    best_scores[-n] + score_transition(backpointers[-n], piece_id),
                    n,
                    piece_id,
                )
                for n, piece_id in enumerate(pieces, 1)
                if piece_id >= 0
            ]
            if pieces[0] < 0:
                paths.append((best_scores[-1] + self.unknown_step, 0, NO_PIECE))
            score, _, piece = max(paths)
            best_scores.append(score)
            backpointers.append(piece)
        return backpointers

    def segment(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words ``code_points[offsets[i]:offsets[i + 1]]``.

        Return the position of each piece's last character, in order, and the piece ids. An out-of-vocabulary
        character becomes its own piece with the id ``NO_PIECE``.
        """
        piece_by_end = np.full(len(code_points), _NOT_A_SUFFIX, np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = offsets[:-1][lengths == length]
            characters = code_points[starts + np.arange(length)[:, None]]
            if length > _LONG_WORD and len(starts) < _FEW_WORDS:
                backpointers = np.array(
                    [self._backpointers_of_one(word) for word in characters.T]
                ).T
            else:
                backpointers = self._backpointers(characters)
            words = np.arange(len(starts))
            ends = np.full(len(starts), length)
            while len(words):
                piece_by_end[starts[words] + ends - 1] = pieces = backpointers[
                    ends, words
                ]
                ends = ends - self.lengths[pieces]
                words, ends = words[ends > 0], ends[ends > 0]
        ends = np.flatnonzero(piece_by_end != _NOT_A_SUFFIX)
        return ends, piece_by_end[ends]
