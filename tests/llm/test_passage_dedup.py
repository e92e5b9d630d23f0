"""Test passage deduplication against a reference implementation that tracks every fixed-width substring seen."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, generate_random_words
from tests.support import get_executed_plan, collect_sorted_rows
from wattsettle.llm import queries
from wattsettle.llm.anchors import find_shared_segments
from wattsettle.llm.corpus import read_corpus_table
from wattsettle.llm.passage_dedup import remove_repeated_passages
from wattsettle.llm.previous_factors import longest_previous_factors

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")


def reference_passage_dedup(texts: dict, width: int = 50) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                removal_mask[offset : offset + width] = b"\1" * width
        seen.update(windows)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        rows.append((doc_id, len(data), sum(removal_mask), spans, kept_bytes))
    return rows


def make_overlapping_texts(count: int) -> dict[int, str]:
    """Generate texts by concatenating random slices of a few source strings, separated by random words."""
    rng = random.Random(3)
    sources = [
        " ".join(generate_random_words(1, 150)),
        "é".join(generate_random_words(2, 80)),
        "ab" * 200,
        "\0" * 400,
    ]

    def make_segment(seed: int) -> str:
        start = rng.randrange(200)
        return rng.choice(sources)[start : start + rng.randrange(30, 200)] + " ".join(
            generate_random_words(seed, seed % 9)
        )

    doc_ids = rng.sample(range(-1000, 1000), count)
    return {
        doc_id: "".join(
            make_segment(rng.randrange(10**6)) for _ in range(rng.randrange(5))
        )
        for doc_id in doc_ids
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=5, max_size=5), st.integers(0, 9)), min_size=1
    ),
    st.integers(1, 5),
)
def test_longest_previous_factors(rows, min_length):
    def longest_match_length(text: str, position: int) -> int:
        earlier_texts = [
            other for other, other_position in rows if other_position < position
        ]
        return max(
            (
                n
                for n in range(min_length, 6)
                if any(other[:n] == text[:n] for other in earlier_texts)
            ),
            default=0,
        )

    suffixes = np.array([list(text.encode()) for text, _ in rows], np.uint8)
    actual = longest_previous_factors(
        suffixes, np.array([position for _, position in rows]), min_length
    )
    assert actual.tolist() == [longest_match_length(*row) for row in rows]


@pytest.mark.parametrize("width, lane_rows", [(50, 10**6), (50, 5), (8, 40), (101, 3)])
def test_overlapping_texts_match_reference_across_bucket_splits(
    spark, width, lane_rows
):
    texts = make_overlapping_texts(1500)
    docs = documents(spark, list(texts.values()), list(texts))
    cleaned_df = remove_repeated_passages(
        docs, width, block_bytes=20_000, lane_rows=lane_rows
    )
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == reference_passage_dedup(
        texts, width
    )


def test_handles_edge_case_rows(spark, either_join):
    passage = " ".join(generate_random_words(4, 30))
    long_text = " ".join(generate_random_words(5, 60_000, 10**6))
    texts = {
        0: None,
        1: "",
        2: "short",
        3: "short",
        4: passage[:40],
        5: passage[40:80],
        6: passage * 2,
        7: passage * 2,
        8: f"({passage[:49]})",
        9: f"<{passage[:50]}>",
        10: long_text,
        11: f"new {long_text[1000:]} new",
        12: "x" * 49 + "é",
        13: "x" * 49 + "è",
    }
    docs = documents(
        spark, [*texts.values(), passage * 2, "a", passage], [*texts, 6, 2, None]
    )
    cleaned_df = remove_repeated_passages(docs)
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == reference_passage_dedup(
        texts
    )
    changed_rows = collect_sorted_rows(
        cleaned_df.where("n_removed > 0"), "doc_id", "text"
    )
    assert changed_rows == [(7, ""), (9, "<>"), (11, "new  new"), (13, "�")]


def test_handles_empty_input_and_short_texts(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        remove_repeated_passages(documents(spark, ["a", "a"])), "text"
    ) == [("a",), ("a",)]


def test_shuffles_only_shared_text_and_avoids_hot_keys(spark):
    common_passage = " ".join(generate_random_words(0, 20))
    texts = [
        f"{' '.join(generate_random_words(seed, 400, 10**6))} {common_passage}"
        for seed in range(1, 601)
    ]
    docs = documents(spark, texts).selectExpr("doc_id", "binary(text) AS text")
    segments_df = find_shared_segments(docs, 50, tasks=4, blocks=8, lane_rows=50)
    rows = segments_df.collect()
    assert sum(len(row.text) - 49 for row in rows) < sum(map(len, texts)) / 20
    assert np.unique([row.bucket for row in rows], return_counts=True)[1].max() < 100
    assert "ReusedExchange" in get_executed_plan(segments_df)


def test_query_matches_reference(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_passage_dedup(texts)
    ]
    assert (
        collect_sorted_rows(queries.deduplicated_passages(spark, sample_dir))
        == expected
    )
