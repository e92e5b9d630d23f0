"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using TF-IDF cosine similarity.

Terms are lowercase words and their five-letter stems, so inflections of a word can match. Every term has its own
dimension and none is pruned. However, toxicity depends on a few words, while similarity over all words mostly
reflects language and topic. Each term's weight is therefore multiplied by a boost of at least 1, which increases
smoothly with the evidence in the examples that the term is associated with toxicity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sort_array, xxhash64

from wattsettle.llm.batches import (
    TokenizedBatch,
    to_list_array,
    limit_batch_bytes,
    split_offsets_by_size,
    map_texts,
    lengths_to_offsets,
    sanitize_texts_for_python,
)
from wattsettle.llm.block_max import BlockMaxIndex, SparseVectors, order_by_similarity
from wattsettle.llm.corpus import sample_labelled_documents
from wattsettle.llm.logistic import fit_logistic, sigmoid
from wattsettle.storage.scratch import Scratch

# The index is sent to every task, so example sets with more total postings than this are rejected.
MAX_POSTINGS = 8_000_000

# Prior odds that a term is a toxicity marker, and the assumed toxic rate among texts that contain one.
MARKER_ODDS, MARKER_PURITY = 1e-4, 0.9

_STEM_LETTERS = 5
# Added to each neighbour's cosine distance so that an exact match does not get infinite weight.
_MIN_DISTANCE = 0.05
# Unit vectors are quantized to multiples of this so that dot products are exact in any summation order.
_QUANTIZATION_STEP = 2.0**-24
_TERM_BATCH_SIZE = 200_000
_SCORE_SCHEMA = "score double, evidence array<struct<doc_id: bigint, cosine: double, toxic_share: double>>"


def _extract_terms(texts: pa.Array) -> TokenizedBatch:
    """Extract two terms per word: the word itself and its stem followed by a hyphen."""
    words = TokenizedBatch.of_letters(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS), "", "-"
    )
    terms = pc.dictionary_encode(pa.concat_arrays([words.vocabulary, stems]))
    interleaved_codes = terms.indices.to_numpy().reshape(2, -1).T.reshape(-1)
    return words.replaced(
        TokenizedBatch(
            2 * np.arange(len(stems) + 1), interleaved_codes, terms.dictionary
        )
    )


def _get_term_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map distinct terms to vocabulary indices. Out-of-vocabulary terms get new indices past the end."""
    matches = pc.index_in(vocabulary, terms)
    indices = len(vocabulary) + np.arange(len(terms))
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def _build_unit_vectors(
    offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, term_weights: np.ndarray
) -> SparseVectors:
    """Build L2-normalized vectors of sublinear TF times ``term_weights``. Unseen terms use the last weight."""
    raw = SparseVectors(
        offsets, terms, (1 + np.log(counts)) * term_weights.take(terms, mode="clip")
    )
    norms = np.repeat(
        np.sqrt(np.bincount(raw.owners, raw.weights**2, raw.size)), np.diff(offsets)
    )
    return raw._replace(
        weights=(
            np.rint(raw.weights / norms / _QUANTIZATION_STEP).clip(1)
            * _QUANTIZATION_STEP
        ).astype(np.float32)
    )


def _collect_example_bags(sample_df: DataFrame) -> pa.Table:
    """Collect each example's ``doc_id``, toxic ``share`` and ``bag`` of term counts, ordered by content hash.

    Examples with identical bags are merged so that duplicates cannot dominate the nearest neighbours.
    """

    def build_bags(texts: pa.Array) -> list:
        terms = _extract_terms(texts)
        offsets, codes, counts = terms.counted()
        return [
            to_list_array(
                offsets,
                pa.StructArray.from_arrays(
                    [terms.vocabulary.take(codes), counts], ["term", "uses"]
                ),
            )
        ]

    bags_df = map_texts(
        sample_df,
        build_bags,
        "bag array<struct<term: string, uses: bigint>>",
        ("doc_id", "label"),
    )
    grouped = bags_df.where("size(bag) > 0").groupBy(sort_array("bag").alias("bag"))
    with Scratch(sample_df.sparkSession) as scratch:
        deduped_df = scratch.keep(
            grouped.agg(
                F.min("doc_id").cast("long").alias("doc_id"),
                avg("label").alias("share"),
            )
        )
        if (deduped_df.agg(F.sum(F.size("bag"))).first()[0] or 0) > MAX_POSTINGS:
            raise ValueError(
                f"The examples have more than {MAX_POSTINGS} postings. Lower max_examples."
            )
        return (
            deduped_df.withColumn("place", xxhash64("bag")).toArrow().sort_by("place")
        )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents, plus a final entry for a document frequency of 1."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in limit_batch_bytes(batches):
            terms = _extract_terms(batch["text"])
            doc_freqs[:vocab_size] += np.bincount(
                terms.counted(_get_term_indices(terms.vocabulary, vocabulary))[1],
                None,
                vocab_size,
            )[:vocab_size]
            doc_freqs[vocab_size] += len(batch)
        yield pa.record_batch(
            {"place": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    totals_df = (
        sanitize_texts_for_python(docs)
        .mapInArrow(count_doc_freqs, "place long, holders long")
        .groupBy("place")
        .sum("holders")
    )
    indices, counts = (column.to_numpy() for column in totals_df.toArrow().columns)
    *doc_freqs, num_docs = np.bincount(indices, counts, vocab_size + 1)
    return 1 + np.log((1 + num_docs) / (1 + np.array([*doc_freqs, 1])))


def compute_term_boosts(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, max_boost: float
) -> np.ndarray:
    """Compute boosts from 1 to ``max_boost``, scaled by each term's posterior probability of marking toxicity."""
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    purity = max(MARKER_PURITY, (1 + base_rate) / 2)
    log_odds = (
        np.log(MARKER_ODDS)
        + toxic_counts * np.log(purity / base_rate)
        + clean_counts * np.log((1 - purity) / (1 - base_rate))
    )
    return 1 + (max_boost - 1) * sigmoid(log_odds)


@dataclass(frozen=True)
class _KnnModel:
    """A kNN classifier holding the indexed examples, their vocabulary and the term weights."""

    vocabulary: pa.Array
    term_weights: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def verdicts(self, texts: pa.Array) -> list[pa.Array]:
        """Score a batch of texts and return the ``_SCORE_SCHEMA`` columns."""
        terms = _extract_terms(texts)
        vectors = _build_unit_vectors(
            *terms.counted(_get_term_indices(terms.vocabulary, self.vocabulary)),
            self.term_weights,
        )
        rows, cosines = self.index.nearest(vectors, self.neighbours)
        is_valid = rows >= 0
        toxic_shares = np.append(self.toxic_shares, 0)[rows]
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids[rows[is_valid]],
                cosines[is_valid].clip(0, 1),
                toxic_shares[is_valid],
            ],
            ["doc_id", "cosine", "toxic_share"],
        )
        scores = sigmoid(
            self.intercept
            + self.slope * _compute_weighted_votes(cosines, toxic_shares, is_valid)
        )
        return [
            pa.array(scores),
            to_list_array(lengths_to_offsets(is_valid.sum(axis=1)), evidence),
        ]


def _compute_weighted_votes(
    cosines: np.ndarray, toxic_shares: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    """Average the valid neighbours' toxic shares, weighted by inverse squared distance; 0 if there are none."""
    weights = is_valid / (1 - cosines + _MIN_DISTANCE) ** 2
    return (weights * toxic_shares).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)


def _fit_knn_model(
    docs: DataFrame, examples: pa.Table, num_neighbours: int, max_boost: float
) -> _KnnModel:
    """Index the examples and fit Platt scaling to their leave-one-out votes."""
    bags, toxic_shares = examples["bag"].combine_chunks(), examples["share"].to_numpy()
    lengths = pc.list_value_length(bags).to_numpy()
    terms = pc.dictionary_encode(bags.flatten().field("term"))
    codes = terms.indices.to_numpy()
    size = len(terms.dictionary) + 1
    toxic_counts, clean_counts = (
        np.bincount(codes, np.repeat(class_shares, lengths), size)
        for class_shares in (toxic_shares, 1 - toxic_shares)
    )
    term_weights = _compute_idf(docs, terms.dictionary) * compute_term_boosts(
        toxic_counts, clean_counts, max_boost
    )
    vectors = _build_unit_vectors(
        lengths_to_offsets(lengths),
        codes,
        bags.flatten().field("uses").to_numpy(),
        term_weights,
    )
    order = order_by_similarity(vectors)
    vectors, doc_ids, toxic_shares = (
        vectors.take(order),
        examples["doc_id"].to_numpy()[order],
        toxic_shares[order],
    )
    model = _KnnModel(
        terms.dictionary,
        term_weights,
        BlockMaxIndex(vectors),
        doc_ids,
        toxic_shares,
        num_neighbours,
    )

    votes = np.zeros(vectors.size)
    for start, end in pairwise(
        split_offsets_by_size(np.diff(vectors.offsets), _TERM_BATCH_SIZE)
    ):
        query_rows = np.arange(start, end)
        rows, cosines = model.index.nearest(
            vectors.take(query_rows), num_neighbours + 1
        )
        votes[query_rows] = _compute_weighted_votes(
            cosines, toxic_shares[rows], (rows >= 0) & (rows != query_rows[:, None])
        )
    # A pseudo-example at each extreme keeps the fit finite and sets its direction when real examples are scarce.
    intercept, (slope,) = fit_logistic(
        np.r_[votes, 0, 1][:, None], np.r_[toxic_shares, 0.05, 0.95]
    )
    return replace(model, intercept=intercept, slope=float(slope))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    num_neighbours: int = 10,
    max_boost: float = 30.0,
) -> DataFrame:
    """Return doc_id, the toxicity probability as ``score`` and the supporting ``evidence`` for each row.

    ``labels`` has doc_id and label (1 for toxic). ``sample_labelled_documents`` selects at most ``max_examples``
    examples. This bounds the size of the index sent to every task, and the time per document grows linearly with it.
    The evidence lists the nearest examples with their cosine similarity and label. Document frequencies are computed
    over all of ``docs``. A term absent from the examples cannot change the nearest neighbours, and contributes to the
    vector norm as if its document frequency were 1. A ``max_boost`` of 1 gives plain TF-IDF weights.

    Scoring uses only the text, without truncation, so identical texts get identical scores. Ties between examples are
    broken by text, never by id. A text that is null or has no letters has no neighbours and gets the score of a
    non-toxic vote, as do all texts if there are no examples. Ids are passed through, so null ids and duplicate rows
    are preserved. Extra columns are ignored regardless of their names. Empty input returns an empty DataFrame.
    """
    if max_boost < 1:
        raise ValueError("An emphasis is at least 1.")
    model = _fit_knn_model(
        docs,
        _collect_example_bags(sample_labelled_documents(docs, labels, max_examples)),
        num_neighbours,
        max_boost,
    )
    return map_texts(docs, model.verdicts, _SCORE_SCHEMA)
