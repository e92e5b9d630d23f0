"""Test periodic run detection against a brute-force search over all periods and positions."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents
from tests.support import get_executed_plan, collect_sorted_rows
from wattsettle.llm.batches import TokenizedBatch
from wattsettle.llm.maximal_pairs import find_periodic_runs
from wattsettle.llm.periodic_runs import collapse_periodic_runs


def reference_runs(
    words: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return (start, length, period) for each run, sorted by start and period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                min_period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def assert_matches_reference(
    texts: list[list[str]], min_words: int = 6, min_repeats: int = 4
) -> None:
    actual = find_periodic_runs(
        TokenizedBatch.between_blanks(pa.array([" ".join(words) for words in texts])),
        min_words,
        min_repeats,
    )
    expected = [
        (row_index, *run)
        for row_index, words in enumerate(texts)
        for run in reference_runs(words, min_words, min_repeats)
    ]
    assert list(map(tuple, actual.T.tolist())) == expected


REPEATS_STRATEGY = st.lists(
    st.tuples(st.text("abc", max_size=5), st.integers(1, 7)), max_size=8
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(REPEATS_STRATEGY, st.integers(1, 5)), min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(2, 5),
)
def test_nested_and_overlapping_runs(text_specs, min_words, min_repeats):
    texts = [
        list("".join(unit * count for unit, count in parts) * n_repeats)
        for parts, n_repeats in text_specs
    ]
    assert_matches_reference(texts, min_words, min_repeats)


def test_finds_multiple_long_runs_of_same_word():
    text = " ".join("a " * 20_000 + f"b{i}" for i in range(5))
    actual = find_periodic_runs(TokenizedBatch.between_blanks(pa.array([text])), 6, 4)
    assert actual.T.tolist() == [[0, 20_001 * i, 20_000, 1] for i in range(5)]


@pytest.mark.parametrize("block_places", [1, 512])
def test_texts_with_many_runs_or_left_contexts_match_reference(
    block_places, monkeypatch
):
    monkeypatch.setattr("wattsettle.llm.maximal_pairs._BLOCK_PLACES", block_places)
    rng = random.Random(2)
    prev_fibonacci = "a"
    fibonacci = "ab"
    while len(fibonacci) < 2000:
        prev_fibonacci, fibonacci = fibonacci, fibonacci + prev_fibonacci
    table = [
        cell
        for row in range(300)
        for cell in [f"row{row % 120}", *"0" * rng.randrange(12)]
    ]
    assert_matches_reference([list(fibonacci), table, rng.choices("ab", k=3000)], 2, 2)
    assert_matches_reference([table, table * 4])


def test_collapses_runs_and_preserves_whitespace(spark):
    texts = [
        " x\ta b a b\na b a b a\n\nend\n",
        "no no no no no",
        "a a a a a a b " * 4,
        "é\xa0è " * 6,
    ]
    collapsed_df = collapse_periodic_runs(documents(spark, texts))
    assert collect_sorted_rows(collapsed_df) == [
        (0, 11, ((1, 9, 2),), 7, " x\ta b\n\nend\n"),
        (1, 5, (), 0, "no no no no no"),
        (2, 28, ((0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)), 26, "a b "),
        (3, 6, ((0, 6, 1),), 5, "é\xa0è "),
    ]
    assert "Exchange" not in get_executed_plan(collapsed_df)


def test_handles_edge_case_rows(spark):
    texts = [None, "", " \n", "a a a", "a a a", "a a a", "go " * 200_000 + "stop"]
    assert collect_sorted_rows(
        collapse_periodic_runs(documents(spark, texts, [0, 1, 2, 3, 3, None, 4]))
    ) == [
        (None, 3, (), 0, "a a a"),
        (0, 0, (), 0, ""),
        (1, 0, (), 0, ""),
        (2, 0, (), 0, " \n"),
        (3, 3, (), 0, "a a a"),
        (3, 3, (), 0, "a a a"),
        (4, 200_001, ((0, 200_000, 1),), 199_999, "go stop"),
    ]
    assert collapse_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        collapse_periodic_runs(documents(spark, []), min_repeats=1)
