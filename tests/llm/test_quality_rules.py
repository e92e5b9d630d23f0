"""Tests for text statistics against a pure Python reference, and robust covariance estimates against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    generate_random_words,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_results_equal, create_df, collect_sorted_rows
from wattsettle.llm.covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from wattsettle.llm.quality_rules import evaluate_quality
from wattsettle.llm.queries import quality_outliers
from wattsettle.llm.text_statistics import text_statistics
from wattsettle.storage.scratch import Scratch


def counted(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "😀#\t",
        " \n",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(60)]
    texts += [
        None,
        "",
        " \n \n",
        "x " * 8,
        "x " * 9,
        "y" * 300_000,
        " ".join(generate_random_words(1, 40_000) * 2),
    ]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = collect_sorted_rows(
        text_statistics(documents(spark, texts), "doc_id"), "doc_id", *columns
    )
    assert actual == [
        (doc_id, *counted(text or "")) for doc_id, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_published_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 7))]
    assert actual == pytest.approx([3.841, 1.386, 24.322], abs=1e-3)


def test_robust_covariance_ignores_20_percent_outliers_and_matches_exact_c_step(
    spark, caplog
):
    rng = np.random.default_rng(2)
    true_covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], true_covariance, 1600),
            rng.normal([5, -3, 3], 0.2, (400, 3)),
        ]
    )
    rows = (
        [("a", point) for point in points.tolist()]
        + [("flat", [1.0, 1.0, 1.0])] * 9
        + [("few", [0.0] * 3)]
    )
    with Scratch(spark) as scratch:
        vectors_df = create_df(spark, "group string, vector array<double>", rows)
        vectors_df = vectors_df.selectExpr(
            "*", "string(NULL) AS parent", "1D AS weight"
        )
        estimates = {
            row.group: row
            for row in fit_robust_covariance(vectors_df, scratch, [0.01] * 3).collect()
        }
        assert "still moving" not in caplog.text
        fit_robust_covariance(vectors_df, scratch, [0.01] * 3, max_steps=1)
        assert "still moving after 1 steps" in caplog.text
    assert (
        estimates["few"].precision[0] == pytest.approx(2e4)
        and 1e4 < estimates["flat"].precision[0] < 2e4
    )
    center = np.array(estimates["a"].center)
    precision = np.reshape(estimates["a"].precision, (3, 3))
    inlier_indices = np.argsort(
        ((points - center) @ precision * (points - center)).sum(axis=1)
    )[:1500]
    assert inlier_indices.max() < 1600 and center == pytest.approx(
        points[inlier_indices].mean(axis=0), abs=0.02
    )
    covariance = np.linalg.inv(precision)
    expected = np.cov(points[inlier_indices].T)
    assert covariance / np.trace(covariance) == pytest.approx(
        expected / np.trace(expected), abs=0.01
    )
    assert estimates["a"].log_det == pytest.approx(np.linalg.slogdet(covariance)[1])


def test_detects_outliers_per_language_and_source(spark, either_join):
    def make_text(seed: int, separator: str = " ") -> str:
        return separator.join(generate_random_words(seed, 60 + seed % 40))

    rows = [(0, make_text(seed), "en", None, None) for seed in range(150)]
    rows += [(0, make_text(seed, " | "), "en", "tables", None) for seed in range(40)]
    table_text = make_text(7, " | ")
    cases = [
        (table_text, "en", None),
        (table_text, "en", "tables"),
        (table_text, "en", "rare"),
        (make_text(8), None, "rare"),
    ]
    cases += [(None, "en", None), ("", "en", None), ("spam " * 50, "en", None)]
    rows += [(doc_id, *case, None) for doc_id, case in enumerate(cases, 1)] + [
        (None, make_text(9), "en", None, None)
    ] * 2
    actual = collect_sorted_rows(
        evaluate_quality(
            with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
        ),
        "doc_id",
        "kept",
    )
    assert actual == [(None, True)] * 2 + [(0, True)] * 190 + [
        (doc_id, doc_id in (2, 4)) for doc_id in range(1, 8)
    ]


def test_outlier_rejection_is_stable_across_similar_corpus_sizes(spark):
    texts = [
        " # ".join(generate_random_words(0, 60)).upper(),
        *(" ".join(generate_random_words(seed, 60 + seed)) for seed in range(34)),
    ]
    smaller_result, larger_result = (
        collect_sorted_rows(
            evaluate_quality(documents(spark, texts[:n])), "doc_id", "kept", "distance"
        )
        for n in (34, 35)
    )
    assert [row[1] for row in smaller_result + larger_result] == [
        False,
        *[True] * 33,
        False,
        *[True] * 34,
    ]
    assert smaller_result[0][2] == pytest.approx(larger_result[0][2], rel=0.05)


def test_rejects_document_that_only_violates_feature_correlation(spark):
    def make_text(seed: int, length_level: float, capitals_level: float) -> str:
        """Generate text whose transformed statistics are linear in the two levels, each from 0 to 1."""
        words = [
            word + "xxxx" * (i < 400 * (2**length_level - 1))
            for i, word in enumerate(generate_random_words(seed, 400))
        ]
        n_capitalized = len("".join(words)) * np.sin(0.1 + 0.2 * capitals_level) ** 2
        return " ".join(
            word.title() if i < n_capitalized else word for i, word in enumerate(words)
        )

    rng = random.Random(2)
    levels = np.linspace(0.2, 0.8, 200).tolist()
    inlier_texts = [
        make_text(seed, level, level + rng.uniform(-0.03, 0.03))
        for seed, level in enumerate(levels)
    ]
    result_df = evaluate_quality(
        documents(spark, [make_text(0, 0.35, 0.65), *inlier_texts])
    )
    assert collect_sorted_rows(result_df.where("NOT kept"), "doc_id") == [(0,)]


def reference_distances(counts, groups: list[tuple]) -> np.ndarray:
    """Compute robust Mahalanobis distances using in-memory concentration steps per (language, source), language and corpus."""
    ratio_columns = [
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_dup_lines", "n_lines"),
    ]
    arcsine_ratios = [
        np.arcsin(np.sqrt(counts[a] / counts[b]))
        for a, b in [*ratio_columns, ("n_repeat_words", "n_words")]
    ]
    n_words = counts.n_words.to_numpy()
    noise_std = np.array([0.08, 0.5, 0.02, 0.03, 0.05, 0.2, 0.2])
    log_lengths = np.log(counts.word_chars / n_words), np.log(n_words / counts.n_lines)
    points = np.column_stack(
        [
            *log_lengths,
            np.log1p(counts.n_distinct_words) / np.log1p(n_words),
            *arcsine_ratios,
        ]
    )
    group_keys = {group[:depth] for group in groups for depth in range(3)}
    rows_by_group = {
        key: np.flatnonzero([group[: len(key)] == key for group in groups])
        for key in group_keys
    }
    weights = n_words / (n_words + 100)
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 7), 9)

    def compute_squared_distances(rows, center, covariance):
        return weights[rows] * (
            (points[rows] - center)
            @ np.linalg.inv(covariance)
            * (points[rows] - center)
        ).sum(axis=-1)

    def run_concentration_step(key: tuple, rows: np.ndarray) -> tuple:
        bins = np.floor(
            32 * np.log1p(compute_squared_distances(rows, *estimates[key]))
        )[:, None]
        support_weights = (
            (0.75 * len(rows) - (bins.T < bins).sum(axis=1))
            / (bins.T == bins).sum(axis=1)
        ).clip(0, 1)
        center = np.average(points[rows], 0, support_weights * weights[rows])
        scatter = (
            consistency_factor
            * (points[rows] - center).T
            * (support_weights * weights[rows])
            @ (points[rows] - center)
        )
        group_weight = 1 / (1 + ((50 / len(rows)) ** 2 if key else 1 / len(rows)))
        prior_center, prior_covariance = (
            estimates[key[:-1]] if key else (center, np.diag(noise_std**2))
        )
        group_covariance = (
            scatter / support_weights.sum()
            + np.diag(variance_floors[key])
            + (1 - group_weight)
            * np.outer(prior_center - center, prior_center - center)
        )
        return (
            group_weight * center + (1 - group_weight) * prior_center,
            group_weight * group_covariance + (1 - group_weight) * prior_covariance,
        )

    estimates, variance_floors = {}, {}
    for key, rows in rows_by_group.items():
        quantized = np.rint(points[rows] / (noise_std / 16)) * noise_std / 16
        q1, median, q3 = np.quantile(
            quantized, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
        )
        tie_fractions = np.array(
            [max(Counter(column).values()) - 1 for column in quantized.T]
        ) / len(rows)
        estimates[key], variance_floors[key] = (
            median,
            np.diag(((q3 - q1) / 1.349) ** 2 + noise_std**2),
        ), noise_std**2 * tie_fractions**4
    for _ in range(20):
        previous, estimates = estimates, {
            key: run_concentration_step(key, rows)
            for key, rows in rows_by_group.items()
        }
        if all(
            abs(
                np.log(
                    np.linalg.det(estimates[key][1]) / np.linalg.det(previous[key][1])
                )
            )
            <= 0.02
            for key in group_keys
        ):
            break
    return np.sqrt(
        [
            compute_squared_distances(row, *estimates[group])
            for row, group in enumerate(groups)
        ]
    )


def test_distances_and_kept_flags_match_numpy_reference(spark, sample_dir):
    result_pdf = (
        evaluate_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        .where("NOT base_failed")
        .toPandas()
    )
    expected = reference_distances(
        result_pdf, list(zip(result_pdf.lang, result_pdf.source, strict=True))
    )
    assert (
        result_pdf.distance.to_numpy() == pytest.approx(expected, rel=1e-6)
        and (result_pdf.own_share > 0).all()
    )
    assert (result_pdf.kept == (expected**2 <= chi_square_quantile(0.9999, 7))).all()


def test_applies_base_rules_to_tiny_or_empty_corpus(spark):
    repeated_words = generate_random_words(1, 9)
    at_threshold = [*repeated_words, *generate_random_words(2, 42), *repeated_words]
    above_threshold = [*repeated_words, *generate_random_words(2, 41), *repeated_words]
    texts = [
        " ".join(words)
        for words in (
            generate_random_words(3, 19),
            generate_random_words(3, 20),
            at_threshold,
            above_threshold,
        )
    ]
    actual = collect_sorted_rows(
        evaluate_quality(documents(spark, texts)).selectExpr(
            "doc_id", "distance >= 0", "kept"
        )
    )
    assert actual == [
        (0, None, False),
        (1, True, True),
        (2, True, True),
        (3, None, False),
    ]
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_counts_and_labels(spark, sample_dir):
    result_df = quality_outliers(spark, sample_dir)
    expected = run_reference_sql(sample_dir, "document_counts")
    assert_results_equal(result_df.select(*expected.column_names), expected)
    base_passed_df = result_df.where("NOT base_failed")
    labelled_rows = collect_sorted_rows(
        base_passed_df.join(
            spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
        ),
        "kept",
        "quality",
    )
    assert np.mean([kept == quality for kept, quality in labelled_rows]) > 0.99
