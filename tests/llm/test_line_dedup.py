"""Test line deduplication against a single-pass reference implementation that tracks every window seen."""

import random

from tests.llm.support import documents
from tests.support import collect_sorted_rows
from wattsettle.llm.corpus import read_corpus_table
from wattsettle.llm.line_dedup import remove_repeated_lines
from wattsettle.llm.queries import deduplicated_lines


def reference_line_dedup(texts: list[str]) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\x0b\x0c\r")
        ]
        for window_indices in zip(
            non_blank_indices,
            non_blank_indices[1:],
            non_blank_indices[2:],
            strict=False,
        ):
            window = tuple(lines[i].strip(" \t\x0b\x0c\r") for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[2] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_random_and_very_long_texts_match_reference(spark):
    rng = random.Random(3)
    lines = ["a", "b", " b\r", "c", "ab", "d", "é", "f", "g", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)]
    texts.append("\n".join(str(rng.randrange(45)) for _ in range(60_000)))
    result_df = remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(reference_line_dedup(texts))
    )


def test_merges_overlapping_windows_and_handles_edge_case_rows(spark):
    base_text = "a\nb\nc\nd"
    texts = [
        base_text,
        base_text,
        "x\na\nb\n\nc\nd\ny\nb\nc\nd",
        base_text,
        "a\nb",
        None,
        "",
        base_text,
    ]
    result_df = remove_repeated_lines(
        documents(spark, texts, [1, 1, 2, 3, 4, 5, 6, None])
    )
    assert collect_sorted_rows(result_df) == [
        (1, base_text, 4, 0, ()),
        (2, "x\ny", 10, 8, ((1, 6), (7, 10))),
        (3, "", 4, 4, ((0, 4),)),
        (4, "a\nb", 2, 0, ()),
        (5, None, 0, 0, ()),
        (6, "", 1, 0, ()),
    ]


def test_handles_high_frequency_window_without_broadcast(spark, no_small_lookups):
    texts = [f"{i}\nhome\nabout\ncontact\n{i % 7}" for i in range(200)]
    result_df = remove_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate(reference_line_dedup(texts))
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, sample_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        ),
        strict=True,
    )
    expected = list(zip(doc_ids, reference_line_dedup(texts), strict=True))
    assert (
        collect_sorted_rows(deduplicated_lines(spark, sample_dir), "doc_id", "text")
        == expected
    )
