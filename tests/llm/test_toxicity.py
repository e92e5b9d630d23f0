"""Tests for the block-max index against brute-force search, and for toxicity scores on unlabelled documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import documents, create_labels_df, generate_random_words
from tests.support import collect_sorted_rows
from wattsettle.llm.batches import lengths_to_offsets
from wattsettle.llm.block_max import BlockMaxIndex, SparseVectors
from wattsettle.llm.corpus import sample_labelled_documents, read_corpus_table
from wattsettle.llm.logistic import fit_logistic, sigmoid
from wattsettle.llm.queries import toxicity_scores
from wattsettle.llm.toxicity import score_toxicity


def sparse(dense: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)), terms, dense[rows, terms]
    )


@pytest.mark.parametrize("dense_terms", [0, 9, 100])
@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_returns_exact_top_k_and_breaks_ties_by_row_order(
    block_size, dense_terms
):
    rng = np.random.default_rng(6)
    rows, queries = np.split(
        rng.integers(1, 4, (380, 30)) * (rng.random((380, 30)) < 0.08) / 4, [300]
    )
    neighbours, similarities = BlockMaxIndex(
        sparse(rows), block_size, dense_terms
    ).nearest(sparse(queries), 5)
    scores = queries @ rows.T
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    expected = np.take_along_axis(scores, top_indices, 1)
    assert (similarities == expected).all() and (
        neighbours == np.where(expected > 0, top_indices, -1)
    ).all()


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(sparse(np.linspace(1, 0.1, 640)[:, None]))
    calls = []
    monkeypatch.setattr(
        index,
        "_scores",
        lambda *args, score_fn=index._scores: calls.append(1) or score_fn(*args),
    )
    assert (
        index.nearest(sparse(np.ones((1, 1))), 3)[0].tolist() == [[0, 1, 2]]
        and len(calls) == 1
    )


def reference_cosine_similarities(
    texts: dict, labels: dict
) -> tuple[dict, list, np.ndarray]:
    """Return each text's cosine similarity to every example over all terms, plus the examples' IDs and mean toxicity labels."""
    words_by_doc = {
        doc_id: re.findall(r"[^\W\d_]+", text.lower()) for doc_id, text in texts.items()
    }
    term_counts = {
        doc_id: Counter(words + [word[:5] + "-" for word in words])
        for doc_id, words in words_by_doc.items()
    }
    duplicate_groups = {}
    for doc_id in filter(term_counts.get, sorted(labels)):
        duplicate_groups.setdefault(frozenset(term_counts[doc_id].items()), []).append(
            doc_id
        )
    mean_labels = {
        ids[0]: np.mean([labels[doc_id] for doc_id in ids])
        for ids in duplicate_groups.values()
    }
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    toxic_counts = Counter()
    clean_counts = Counter()
    for doc_id, mean_label in mean_labels.items():
        toxic_counts.update(dict.fromkeys(term_counts[doc_id], mean_label))
        clean_counts.update(dict.fromkeys(term_counts[doc_id], 1 - mean_label))
    base_rate = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )

    def compute_term_weight(term: str) -> float:
        odds = (
            1e-4
            * (0.9 / base_rate) ** toxic_counts[term]
            * (0.1 / (1 - base_rate)) ** clean_counts[term]
        )
        idf = 1 + math.log(
            (1 + len(texts)) / (1 + (doc_freqs[term] if term in toxic_counts else 1))
        )
        return idf * (1 + 29 * odds / (1 + odds))

    weights = {term: compute_term_weight(term) for term in doc_freqs}
    postings = defaultdict(lambda: np.zeros(len(mean_labels)))
    vectors = {
        doc_id: {t: (1 + math.log(n)) * weights[t] for t, n in counts.items()}
        for doc_id, counts in term_counts.items()
    }
    norms = {
        doc_id: math.hypot(*vector.values()) or 1 for doc_id, vector in vectors.items()
    }
    for i, doc_id in enumerate(mean_labels):
        for term, value in vectors[doc_id].items():
            postings[term][i] = value / norms[doc_id]
    similarities = {}
    for doc_id, vector in vectors.items():
        products = (
            value * postings[term] for term, value in vector.items() if term in postings
        )
        similarities[doc_id] = sum(products, np.zeros(len(mean_labels))) / norms[doc_id]
    return similarities, list(mean_labels), np.array(list(mean_labels.values()))


def test_query_matches_brute_force_knn(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    labels = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "toxic"
    )
    similarities, example_ids, mean_labels = reference_cosine_similarities(
        texts,
        {doc_id: toxic for doc_id, toxic in labels if zlib.crc32(b"%d" % doc_id) % 5},
    )

    def compute_knn_vote(doc_id: int, offset: int = 0) -> float:
        nearest = [
            i
            for i in np.argsort(-similarities[doc_id])[offset : 10 + offset]
            if similarities[doc_id][i]
        ]
        return (
            np.average(
                mean_labels[nearest],
                weights=(1.05 - similarities[doc_id][nearest]) ** -2,
            )
            if nearest
            else 0
        )

    leave_one_out_votes = np.array(
        [*(compute_knn_vote(doc_id, 1) for doc_id in example_ids), 0, 1]
    )
    intercept, (slope,) = fit_logistic(
        leave_one_out_votes[:, None], np.r_[mean_labels, 0.05, 0.95]
    )
    rows = collect_sorted_rows(
        toxicity_scores(spark, sample_dir), "doc_id", "score", "neighbour_ids"
    )
    for doc_id, score, neighbours in rows:
        top_similarities = sorted(filter(None, similarities[doc_id]), reverse=True)[:10]
        assert [
            similarities[doc_id][example_ids.index(neighbour_id)]
            for neighbour_id in neighbours
        ] == pytest.approx(top_similarities, abs=1e-6)
        assert score == pytest.approx(
            sigmoid(intercept + slope * compute_knn_vote(doc_id)), abs=1e-4
        )
        assert doc_id not in example_ids or neighbours[0] == doc_id
    assert len(rows) == len(texts) and len({row[2] for row in rows}) > 0.8 * len(texts)


def test_returns_scores_and_evidence_including_edge_case_rows(spark):
    insults = ["dolt", "nitwit", "dunce"]

    def make_text(seed: int, is_toxic: bool) -> str:
        return " ".join(
            generate_random_words(seed, 30 + seed, 200)
            + (insults * 2)[seed % 3 : seed % 3 + 2] * (2 * is_toxic)
        )

    train_texts = [make_text(seed, seed < 30) for seed in range(90)]
    held_out_texts = [
        make_text(100, True).upper(),
        make_text(101, False),
        " ".join(generate_random_words(1, 100_000, 200)),
        None,
        "",
        "123",
    ]
    docs_df = documents(
        spark,
        [*train_texts, *held_out_texts, held_out_texts[0], held_out_texts[0]],
        [*range(96), 90, None],
    )
    labels_df = create_labels_df(
        spark,
        [(seed, int(seed < 30)) for seed in range(90)]
        + [(0, 1), (91, None), (None, 1), (999, 1)],
    )
    scored_rows = collect_sorted_rows(
        score_toxicity(docs_df, labels_df).where("doc_id >= 90 OR doc_id IS NULL")
    )
    assert [(doc_id, score >= 0.5) for doc_id, score, _ in scored_rows] == [
        (None, True),
        (90, True),
        (90, True),
        *[(doc_id, False) for doc_id in range(91, 96)],
    ]
    assert scored_rows[0][1:] == scored_rows[1][1:] and all(
        doc_id < 30 and mean_label == 1 for doc_id, _, mean_label in scored_rows[0][2]
    )
    assert [evidence for _, _, evidence in scored_rows[-3:]] == [()] * 3


def test_handles_empty_labels_or_documents(spark):
    ((_, score, evidence),) = collect_sorted_rows(
        score_toxicity(documents(spark, ["text"]), create_labels_df(spark, []))
    )
    assert 0 < score < 0.5 and evidence == ()
    assert score_toxicity(
        documents(spark, []), create_labels_df(spark, [(1, 1)])
    ).isEmpty()


def test_labelled_sample_respects_size_limit(spark):
    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(50)])
    assert (
        sample_labelled_documents(documents(spark, ["a"] * 50), labels_df, 20).count()
        == 20
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    columns = ("score", "predicted", "toxic", "quality")
    score, predicted, toxic, quality = np.array(
        collect_sorted_rows(scored_df.where("held_out"), *columns)
    ).T
    assert (predicted == toxic).mean() > 0.98 and predicted[toxic == 0].mean() < 0.01
    # Exclude low-quality documents from recall: some are labelled toxic but contain only one harmless word, repeated.
    assert predicted[(toxic == 1) & (quality == 1)].mean() > 0.95
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
