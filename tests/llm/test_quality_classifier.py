"""Tests for the rule ensemble quality classifier, including evaluation on held-out documents."""

import re

import numpy as np
import pytest

from tests.llm.support import documents, create_labels_df, generate_random_words
from tests.llm.test_quality_rules import counted
from tests.support import get_executed_plan, collect_sorted_rows
from wattsettle.llm.logistic import fit_logistic, sigmoid
from wattsettle.llm.quality_classifier import fit_rule_ensemble
from wattsettle.llm.queries import quality_scores


def test_lasso_fit_satisfies_optimality_conditions():
    rng = np.random.default_rng(10)
    features = rng.random((3000, 12)) < 0.5
    targets = rng.random(3000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    intercept, weights = fit_logistic(features, targets, lasso=0.02)
    gradient = features.T @ (targets - sigmoid(intercept + features @ weights)) / 3000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-3)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_learns_conjunction_and_compiles_to_native_expressions(spark):
    def make_text(seed: int, is_uppercase: bool, has_symbols: bool) -> str:
        text = ("# " if has_symbols else ". ").join(
            generate_random_words(seed, 30 + seed % 50)
        )
        return text.upper() if is_uppercase else text

    variants = [(False, False), (False, True), (True, False), (True, True)]
    train_df = documents(
        spark, [make_text(seed, *variants[seed % 4]) for seed in range(200)] + [None]
    )
    labels = [(seed, int(seed % 4 != 3)) for seed in range(200)] + [
        (0, 1),
        (None, 0),
        (200, None),
    ]
    model = fit_rule_ensemble(train_df, create_labels_df(spark, labels))
    assert len(model.rules) <= 6
    assert {"capitals", "symbols"} in [
        {condition.feature for condition in rule} for rule in model.rules
    ]

    held_out_texts = [
        make_text(500 + i, *variant) for i, variant in enumerate(variants)
    ] + [" ".join(generate_random_words(1, 60_000))]
    scored_df = model.score(
        documents(spark, [*held_out_texts, None, ""], [*range(5), None, None])
    )
    null_row, empty_row, *other_rows = collect_sorted_rows(scored_df)
    assert null_row == empty_row and 0 < empty_row[1] < 1
    assert [score > 0.5 for _, score, _ in other_rows] == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert not re.search("Python|Arrow|Exchange|Join", get_executed_plan(scored_df))
    assert model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("known", "low", "high"), [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.99, 1)]
)
def test_handles_empty_or_single_class_labels(spark, known, low, high):
    docs_df = documents(spark, ["a", "b c"])
    scored_df = fit_rule_ensemble(docs_df, create_labels_df(spark, known)).score(
        docs_df
    )
    assert all(low <= score <= high for _, score, _ in collect_sorted_rows(scored_df))


def reference_features(text: str) -> dict[str, float]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = counted(text)
    word_denom = max(n_words, 1)
    char_denom = max(word_chars, 1)
    line_denom = max(sum(map(bool, map(str.split, text.split("\n")))), 1)
    return {
        "words": n_words,
        "word_length": word_chars / word_denom,
        "line_length": n_words / line_denom,
        "distinct_words": len(set(text.split())) / word_denom,
        "symbols": n_symbols / char_denom,
        "capitals": sum(map(str.isupper, text)) / char_denom,
        "digits": len(re.findall("[0-9]", text)) / char_denom,
        "repeated_lines": n_dup_lines / line_denom,
        "repeated_words": n_repeat_words / word_denom,
    }


def test_compiled_expression_matches_python_rule_evaluation(spark, sample_dir):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_rule_ensemble(
        docs_df, labels_df.selectExpr("doc_id", "quality AS label")
    )
    assert len(model.rules) > 1
    for (_, text), (_, score, reported_rules) in zip(
        collect_sorted_rows(docs_df, "doc_id", "text"),
        collect_sorted_rows(model.score(docs_df)),
        strict=True,
    ):
        features = reference_features(text)
        matched_rules = [
            rule
            for rule in model.rules
            if all(
                (features[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        ]
        assert score == pytest.approx(
            sigmoid(model.intercept + sum(map(model.rules.get, matched_rules)))
        )
        assert len(reported_rules) == len(matched_rules)


def test_tied_splits_select_first_feature_regardless_of_example_order(spark):
    texts = ["a b", "a b c d"] * 4
    labels = [(doc_id, doc_id % 2) for doc_id in range(8)]
    model = fit_rule_ensemble(documents(spark, texts), create_labels_df(spark, labels))
    assert {condition.feature for rule in model.rules for condition in rule} == {
        "words"
    }
    assert (
        fit_rule_ensemble(
            documents(spark, texts[::-1]),
            create_labels_df(spark, [(doc_id, 1 - label) for doc_id, label in labels]),
        )
        == model
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    scored_df = quality_scores(spark, large_dir).where("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    predicted, quality = np.array(
        collect_sorted_rows(labelled_df, "predicted", "quality")
    ).T
    assert (
        predicted[quality == 1].mean() > 0.98 and predicted[quality == 0].mean() < 0.05
    )
