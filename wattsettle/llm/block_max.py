"""Exact top-k cosine search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011)."""

from itertools import product
from typing import NamedTuple, Self

import numpy as np

from wattsettle.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256

_DENSE_TERMS = 1024


class SparseVectors(NamedTuple):
    """Vectors in CSR format: row ``i`` has the ``terms`` and positive ``weights`` in ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> Self:
        """Return the rows at the given indices, in that order."""
        lengths = np.diff(self.offsets)[rows]
        entry_indices = concat_ranges(self.offsets[rows], lengths)
        return type(self)(
            lengths_to_offsets(lengths),
            self.terms[entry_indices],
            self.weights[entry_indices],
        )

    def split(self, dense_term_ids: np.ndarray) -> tuple[np.ndarray, Self]:
        """Split into a dense weight matrix, with one column per term in ``dense_term_ids``, and a sparse remainder."""
        columns = np.full(
            max(self.terms.max(initial=0), dense_term_ids.max(initial=0)) + 1,
            -1,
            np.int32,
        )
        columns[dense_term_ids] = np.arange(len(dense_term_ids))
        columns = columns[self.terms]
        matrix = np.zeros((self.size, len(dense_term_ids)))
        is_sparse = columns < 0
        matrix[self.owners[~is_sparse], columns[~is_sparse]] = self.weights[~is_sparse]
        return matrix, type(self)(
            lengths_to_offsets(is_sparse)[self.offsets],
            self.terms[is_sparse],
            self.weights[is_sparse],
        )


def order_by_similarity(
    rows: SparseVectors, block_size: int = BLOCK_SIZE
) -> np.ndarray:
    """Return a row order that clusters similar rows into blocks, keeping score bounds low for unrelated queries.

    Rows are bisected recursively along the first principal component of their most frequent terms.
    """
    points = rows.split(_get_most_frequent_terms(rows, _DENSE_TERMS))[0].astype(
        np.float32
    )

    def bisect_rows(indices: np.ndarray) -> np.ndarray:
        if len(indices) <= block_size:
            return indices
        centered = points[indices] - points[indices].mean(axis=0)
        projections = centered @ centered[0]
        for _ in range(10):
            projections = (
                centered @ (projections @ centered) / (np.abs(projections).max() or 1)
            )
        split_index = -(-len(indices) // block_size) // 2 * block_size
        halves = np.split(
            indices[np.argsort(projections, kind="stable")], [split_index]
        )
        return np.concatenate([bisect_rows(half) for half in halves])

    return bisect_rows(np.arange(rows.size))


def _get_most_frequent_terms(rows: SparseVectors, count: int) -> np.ndarray:
    return np.argsort(-np.bincount(rows.terms), kind="stable")[:count]


class BlockMaxIndex:
    """An inverted index partitioned into blocks of consecutive rows, with each term's maximum weight per block.

    The maxima give an upper bound on a query's score in a block. Each query scores the block with the highest bound
    first, then prunes blocks whose bound is below its k-th best score, so results match a brute-force search. The long
    posting lists of the ``dense_terms`` most frequent terms are stored densely and scored by matrix multiplication.
    """

    def __init__(
        self,
        rows: SparseVectors,
        block_size: int = BLOCK_SIZE,
        dense_terms: int = _DENSE_TERMS,
    ):
        self.block_size = block_size
        self.blocks = -(-rows.size // block_size)
        self.common = _get_most_frequent_terms(rows, dense_terms)
        self.terms = rows.terms.max(initial=-1) + 1
        self.maxima = np.zeros((self.blocks, self.terms + 1), rows.weights.dtype)
        self.dense, self.sparse = [], []
        for block, maxima in enumerate(self.maxima):
            block_rows = rows.take(
                np.arange(block * block_size, min((block + 1) * block_size, rows.size))
            )
            np.maximum.at(maxima, block_rows.terms, block_rows.weights)
            dense, sparse = block_rows.split(self.common)
            order = np.argsort(sparse.terms)
            offsets = lengths_to_offsets(
                np.bincount(sparse.terms, minlength=self.terms + 1)
            )
            self.dense.append(dense.T.astype(rows.weights.dtype))
            self.sparse.append(
                (
                    offsets.astype(np.int32),
                    sparse.owners[order].astype(np.int32),
                    sparse.weights[order],
                )
            )

    def _scores(
        self, dense: np.ndarray, sparse: SparseVectors, block: int
    ) -> np.ndarray:
        """Compute the cosine similarity between each query and every row in one block."""
        (offsets, local_rows, weights), scores = self.sparse[block], dense @ self.dense[
            block
        ].astype(np.float64)
        counts = offsets[sparse.terms + 1] - offsets[sparse.terms]
        matched = np.flatnonzero(counts)
        postings = concat_ranges(offsets[sparse.terms[matched]], counts[matched])
        flat_indices = (
            np.repeat(sparse.owners[matched] * scores.shape[1], counts[matched])
            + local_rows[postings]
        )
        products = (
            np.repeat(sparse.weights[matched].astype(np.float64), counts[matched])
            * weights[postings]
        )
        return scores + np.bincount(flat_indices, products, scores.size).reshape(
            scores.shape
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's top ``k`` matches, best first.

        Ties go to the lower row index. Rows that share no term with the query never match. Results with fewer than
        ``k`` matches are padded with row -1 and similarity 0.
        """
        rows = np.full((queries.size, k), -1)
        cosines = np.zeros((queries.size, k))
        if not self.blocks:
            return rows, cosines
        # Map term ids beyond the indexed vocabulary to a sentinel term with empty posting lists.
        queries = queries._replace(terms=np.minimum(queries.terms, self.terms))
        (dense, sparse), query_ids, weights = (
            queries.split(self.common),
            queries.owners,
            queries.weights.astype(np.float64),
        )
        bounds = np.array(
            [
                np.bincount(query_ids, weights * maxima[queries.terms], queries.size)
                for maxima in self.maxima
            ]
        )
        for is_first_pass, block in product((True, False), range(self.blocks)):
            in_current_pass = (bounds.argmax(axis=0) == block) == is_first_pass
            active = np.flatnonzero(
                in_current_pass
                & (bounds[block] > 0)
                & (bounds[block] >= cosines[:, -1])
            )
            if not len(active):
                continue
            scores = self._scores(dense[active], sparse.take(active), block)
            hit_queries, hit_rows = np.nonzero(
                (scores >= cosines[active, -1:]) & (scores > 0)
            )
            candidate_queries = np.concatenate(
                (np.repeat(active, k), active[hit_queries])
            )
            candidate_rows = np.concatenate(
                (rows[active].ravel(), block * self.block_size + hit_rows)
            )
            scores = np.concatenate(
                (cosines[active].ravel(), scores[hit_queries, hit_rows])
            )
            order = np.lexsort((candidate_rows, -scores, candidate_queries))
            top_k = order[
                np.searchsorted(candidate_queries[order], active)[:, None]
                + np.arange(k)
            ]
            rows[active], cosines[active] = candidate_rows[top_k], scores[top_k]
        return rows, cosines
