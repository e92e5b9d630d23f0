"""Test ranked search against brute-force scoring and the reference SQL."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    generate_random_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, create_df, collect_sorted_rows
from wattsettle.llm import lexical_search, queries
from wattsettle.llm.lexical_search import rank_documents
from wattsettle.llm.range_max import SHARD_DOCUMENTS, TopKResults, QueryBatch, Shard


def items(spark, rows: list[tuple], id_type: str = "long"):
    return with_conflicting_columns(
        create_df(spark, f"item_id {id_type}, text string", rows)
    )


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_ranking(texts: dict, query_texts: dict, k: int = 10) -> list[tuple]:
    term_freqs_by_doc = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in texts.items()
        if extract_terms(text)
    }
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )
    total_terms = sum(map(Counter.total, term_freqs_by_doc.values()))

    def score_term(term_freqs: Counter, term: bytes) -> int:
        idf = math.floor(
            1000
            * math.log((2 * len(term_freqs_by_doc) + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (
            10**9
            * term_freqs[term]
            // (
                1000 * term_freqs[term]
                + 8
                * (25 + 75 * term_freqs.total() * len(term_freqs_by_doc) // total_terms)
            )
        )

    ranking = []
    for item_id, text in query_texts.items():
        scores = sorted(
            (-sum(score_term(term_freqs, term) for term in extract_terms(text)), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        ]
    return ranking


@pytest.mark.parametrize(
    "size, impact_levels",
    [(1, 5), (37, 2), (SHARD_DOCUMENTS, 3), (SHARD_DOCUMENTS, 10**6)],
)
def test_shard_search_matches_brute_force_scoring(size, impact_levels):
    rng = np.random.default_rng(size)
    has_posting = rng.random((60, size)) < 0.85 ** np.arange(60)[:, None]
    impacts = rng.integers(1, impact_levels, (60, size)) * has_posting
    weights = (np.arange(60) + 1) * (rng.random((25, 60)) < 0.15)
    weights[:, 0] = 1
    (terms, doc_indices), (query_indices, query_terms) = np.nonzero(
        impacts
    ), np.nonzero(weights)
    shard = Shard(
        np.arange(size) * 3 - 50, terms, doc_indices, impacts[terms, doc_indices]
    )
    top_k = TopKResults(25, 7)
    query_batch = QueryBatch(
        np.searchsorted(query_indices, np.arange(26)),
        query_terms,
        weights[query_indices, query_terms],
    )
    n_scored = shard.search(query_batch, np.arange(25), top_k)
    for scores, actual_scores, actual_ids in zip(
        weights @ impacts, top_k.scores, top_k.doc_ids, strict=True
    ):
        expected = [
            (scores[doc_index], doc_index * 3 - 50)
            for doc_index in np.argsort(-scores, kind="stable")[:7]
            if scores[doc_index]
        ]
        assert [
            pair for pair in zip(actual_scores, actual_ids, strict=True) if pair[0]
        ] == expected
    assert size < 100 or n_scored < 25 * size / 20


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_ranking_with_ties_matches_reference_across_block_sizes(spark, block_bytes):
    doc_ids = random.Random(1).sample(range(-99, 999), 500)
    texts = {
        doc_id: " ".join(generate_random_words(doc_id % 150, 1 + doc_id % 150, 90))
        for doc_id in doc_ids
    }
    query_texts = {
        item_id: " ".join(generate_random_words(item_id, 1 + item_id, 100))
        for item_id in range(12)
    }
    docs = documents(spark, list(texts.values()), list(texts))
    ranked_df = rank_documents(
        docs, items(spark, list(query_texts.items())), k=5, block_bytes=block_bytes
    )
    assert collect_sorted_rows(ranked_df) == reference_ranking(texts, query_texts, 5)


def test_multi_wave_search_preserves_top_k_and_ties(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(lexical_search, "_WAVE_GROWTH", 3)
    monkeypatch.setattr(lexical_search, "_WORK_PER_TASK", 1000)
    recorded_waves = []
    original_waves_fn = lexical_search._waves
    monkeypatch.setattr(
        lexical_search,
        "_waves",
        lambda *args: recorded_waves.extend(original_waves_fn(*args)) or recorded_waves,
    )
    texts = {
        doc_id: " ".join(generate_random_words(doc_id % 12, 5 + doc_id % 12, 30))
        for doc_id in range(-20, 380)
    } | {999: "rare"}
    query_texts = {
        item_id: " ".join(generate_random_words(item_id, 1 + item_id, 30))
        for item_id in range(6)
    } | {6: "rare", 7: "absent"}
    docs = documents(spark, list(texts.values()), list(texts))
    assert collect_sorted_rows(
        rank_documents(docs, items(spark, list(query_texts.items())), k=4)
    ) == reference_ranking(texts, query_texts, 4)
    assert len(recorded_waves) >= 3


def test_unreachable_score_threshold_prunes_all_documents():
    shard = Shard(np.arange(100), np.zeros(100, int), np.arange(100), np.full(100, 7))
    top_k = TopKResults(1, 3)
    top_k.set_bars(np.array([0]), np.array([7]), np.array([-1]))
    assert (
        shard.search(
            QueryBatch(np.array([0, 1]), np.array([0]), np.array([1])),
            np.array([0]),
            top_k,
        )
        == 0
    )


def test_handles_edge_case_rows(spark):
    texts = {
        1: None,
        2: "",
        3: "?!",
        4: "Ünï_code, ÜNÏ b2b",
        5: "x " * 300_000 + "end",
        6: "same",
        7: "same",
        8: "zz",
    }
    docs = documents(
        spark, [*texts.values(), "same", "aa", "end"], [*texts, 7, 8, None]
    )
    query_texts = {
        None: "ZZ",
        "a": None,
        "b": "",
        "c": "Ünï B2B b2b",
        "d": "end " * 40_000,
        "e": "unknown aa",
        "f": "same",
    }
    ranked_df = rank_documents(
        docs,
        items(spark, [*query_texts.items(), ("f", "same"), ("f", "end")], "string"),
    )
    assert ranked_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(ranked_df) == reference_ranking(texts, query_texts)
    assert [row[:3] for row in collect_sorted_rows(ranked_df)] == [
        (None, 1, 8),
        ("c", 1, 4),
        ("d", 1, 5),
        ("f", 1, 6),
        ("f", 2, 7),
    ]


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), (["a"], []), ([None, "."], ["a"]), (["a"], ["."])]
)
def test_returns_no_rows_without_document_or_query_terms(spark, texts, asked):
    assert rank_documents(
        documents(spark, texts), items(spark, list(enumerate(asked)))
    ).isEmpty()


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        queries.benchmark_search(spark, sample_dir),
        run_reference_sql(sample_dir, "benchmark_search"),
    )
