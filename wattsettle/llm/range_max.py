"""Exact top-k search in one shard of an inverted index, using range-maximum queries on its posting lists.

The weighted sum of each query term's maximum impact in an interval of documents is an upper bound on every score in
that interval. The branch-and-bound search visits the intervals with the highest bounds first and splits each at the
document with the highest weighted impact. That pivot is scored and both subintervals get new bounds. An interval is
pruned as soon as its bound cannot reach the k-th best score, so the result matches exhaustive scoring.
"""

from typing import NamedTuple

import numpy as np

from wattsettle.llm.batches import lengths_to_offsets, concat_ranges

# Pack the impact (below 2**20) and the document's slot in its shard into 32 bits, so a single maximum returns both.
_SLOT_BITS = 12
SHARD_DOCUMENTS = 1 << _SLOT_BITS
_LAST_SLOT = SHARD_DOCUMENTS - 1
_LEVELS = np.log2(np.maximum(np.arange(SHARD_DOCUMENTS + 1), 1)).astype(np.int64)
# Number of highest-bound intervals to split per query in each iteration.
_INTERVAL_BATCH_SIZE = 16


class QueryBatch(NamedTuple):
    """Queries in CSR layout: query ``i`` is the non-empty ``terms[offsets[i]:offsets[i + 1]]``. Weights are integers."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class TopKResults:
    """The running top ``k`` documents for each query, ordered by descending score and then ascending id.

    Entries not yet filled by a document with a positive score have a score of 0.
    """

    def __init__(self, num_queries: int, k: int):
        self.scores = np.zeros((num_queries, k), np.int64)
        self.doc_ids = np.full((num_queries, k), np.iinfo(np.int64).min)

    def set_bars(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Set each query's admission threshold by filling its entries with an externally computed k-th best result."""
        self.scores[query_ids], self.doc_ids[query_ids] = (
            scores[:, None],
            doc_ids[:, None],
        )

    def would_admit(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each score and document id would outrank its query's current k-th result."""
        kth_scores = self.scores[query_ids, -1]
        return (scores > kth_scores) | (
            (scores == kth_scores) & (doc_ids < self.doc_ids[query_ids, -1])
        )

    def admit(
        self, query_ids: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge scored documents into the top-k results."""
        is_admitted = self.would_admit(query_ids, scores, doc_ids)
        k = self.scores.shape[1]
        updated_queries = np.unique(query_ids[is_admitted])
        query_ids = np.concatenate(
            (np.repeat(updated_queries, k), query_ids[is_admitted])
        )
        scores = np.concatenate(
            (self.scores[updated_queries].ravel(), scores[is_admitted])
        )
        doc_ids = np.concatenate(
            (self.doc_ids[updated_queries].ravel(), doc_ids[is_admitted])
        )
        order = np.lexsort((doc_ids, -scores, query_ids))
        top_indices = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            scores[top_indices],
            doc_ids[top_indices],
        )


class Shard:
    """Posting lists for at most ``SHARD_DOCUMENTS`` documents, each with a sparse table of its impacts.

    ``doc_ids`` must be ascending, and a posting's ``slot`` is its index into them. Level ``j`` of a table stores the
    maximum of every ``2**j`` consecutive postings. The lists, and therefore their tables, are stored contiguously.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        slots: np.ndarray,
        impacts: np.ndarray,
    ):
        keys = terms.astype(np.int64) << _SLOT_BITS | slots
        order = np.argsort(keys)
        self.doc_ids, self.keys = doc_ids, keys[order]
        self.tables = np.zeros((_LEVELS[len(doc_ids)] + 1, len(keys) + 1), np.uint32)
        self.tables[0, :-1] = (impacts << _SLOT_BITS | _LAST_SLOT - slots)[order]
        for level, maxima in enumerate(self.tables[:-1]):
            half_width = 1 << level
            np.maximum(
                maxima[:-half_width],
                maxima[half_width:],
                out=self.tables[level + 1, :-half_width],
            )

    def _maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the maximum of each posting range from two overlapping table cells, or 0 for an empty range."""
        level = _LEVELS[end - start]
        row_offset = level * self.tables.shape[1]
        cells = self.tables.ravel()
        return np.maximum(
            cells[row_offset + start], cells[row_offset + end - (1 << level)]
        ) * (end > start)

    def _intervals(
        self, queries: QueryBatch, query_ids: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        """Return the query, start, end, upper bound and pivot slot of each interval between a row's ``splits``."""
        lengths = queries.offsets[query_ids + 1] - queries.offsets[query_ids]
        term_indices = concat_ranges(queries.offsets[query_ids], lengths)
        starts = lengths_to_offsets(lengths)[:-1]
        posting_offsets = np.searchsorted(
            self.keys,
            (queries.terms[term_indices, None] << _SLOT_BITS)
            + np.repeat(splits, lengths, 0),
        )
        maxima = self._maxima(posting_offsets[:, :-1], posting_offsets[:, 1:])
        term_bounds = queries.weights[term_indices, None] * (maxima >> _SLOT_BITS)
        packed_max = np.maximum.reduceat(
            np.minimum(term_bounds, 1 << 50) << _SLOT_BITS | maxima & _LAST_SLOT, starts
        )
        bounds = np.add.reduceat(term_bounds, starts)
        pivots = _LAST_SLOT - (packed_max & _LAST_SLOT)
        return np.stack(
            (
                np.broadcast_to(query_ids[:, None], bounds.shape),
                splits[:, :-1],
                splits[:, 1:],
                bounds,
                pivots,
            )
        )

    def search(
        self, queries: QueryBatch, selected_ids: np.ndarray, top_k: TopKResults
    ) -> int:
        """Update ``top_k`` from this shard for the selected queries and return the number of documents scored."""
        pending = self._intervals(
            queries,
            selected_ids,
            np.tile([0, len(self.doc_ids)], (len(selected_ids), 1)),
        )[:, :, 0]
        num_scored = 0
        while True:
            query_ids, starts, _, bounds, _ = pending
            active = np.flatnonzero(
                top_k.would_admit(
                    query_ids, bounds, self.doc_ids.take(starts, mode="clip")
                )
            )
            if not len(active):
                return num_scored
            pending = pending[
                :, active[np.lexsort((-bounds[active], query_ids[active]))]
            ]
            in_batch = (
                np.arange(len(active)) - np.searchsorted(pending[0], pending[0])
                < _INTERVAL_BATCH_SIZE
            )
            query_ids, starts, ends, _, pivots = pending[:, in_batch]
            children = self._intervals(
                queries, query_ids, np.column_stack((starts, pivots, pivots + 1, ends))
            )
            # The middle subinterval contains only the pivot document, so its bound is the exact score.
            top_k.admit(query_ids, children[3, :, 1], self.doc_ids[pivots])
            pending = np.hstack(
                (pending[:, ~in_batch], children[:, :, 0], children[:, :, 2])
            )
            num_scored = num_scored + len(pivots)
