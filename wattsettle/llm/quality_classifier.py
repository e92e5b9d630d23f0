"""A sparse rule ensemble for quality classification, based on Friedman and Popescu's RuleFit (2008).

Shallow boosted trees over text statistics generate one candidate rule per root-to-node path. Lasso logistic
regression selects a small subset. The model compiles to a column expression, so scoring needs neither Python on
the executors nor a shuffle, and each score is returned with its matching rules.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, lit, when

from wattsettle.llm.corpus import sample_labelled_documents
from wattsettle.llm.logistic import fit_logistic, sigmoid
from wattsettle.llm.text_statistics import safe_ratio, text_statistics

# Each feature is either a ratio of two text statistics or a single raw statistic.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_LEARNING_RATE = 0.3
_MIN_LEAF = 2


class Condition(NamedTuple):
    """A threshold predicate on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate on a DataFrame or a mapping of feature names to arrays."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _add_condition(rule: Rule, condition: Condition) -> Rule:
    """Return the rule with ``condition`` added, replacing any looser bound with the same feature and direction."""
    return tuple(
        sorted(
            [
                condition,
                *[existing for existing in rule if existing[:2] != condition[:2]],
            ]
        )
    )


def quality_features(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the ``FEATURES`` of each text."""
    ratios = [
        (safe_ratio(a, b) if b else col(a).cast("double")).alias(name)
        for name, (a, b) in FEATURES.items()
    ]
    return text_statistics(docs, *passthrough_cols).select(*passthrough_cols, *ratios)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the ``intercept`` plus the weights of the matching ``rules``."""

    intercept: float
    rules: dict[Rule, float]

    def _log_odds(self, features: DataFrame) -> Column:
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        )
        return sum(terms, lit(self.intercept))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the probability of good quality (``score``) and the matching ``rules`` for each row.

        The score depends only on the text, which is not truncated; null text is treated as empty. Ids are passed
        through, so null ids and duplicate rows are preserved. Extra columns are ignored regardless of name. Empty input
        produces empty output.
        """
        features = quality_features(docs, "doc_id")
        matched_rules = [
            when(_evaluate_rule(rule, features), " and ".join(map(str, rule)))
            for rule in self.rules
        ]
        return features.select(
            "doc_id",
            (1 / (1 + exp(-self._log_odds(features)))).alias("score"),
            array_compact(array(*matched_rules).cast("array<string>")).alias("rules"),
        )


def _find_best_split(
    features: dict[str, np.ndarray], residuals: np.ndarray, rows: np.ndarray
) -> tuple[str, float] | None:
    """Return the feature and threshold that most reduce the residuals' squared error, or None if no split does."""
    best_split, best_gain = None, 1e-9
    left_sizes = np.arange(_MIN_LEAF, len(rows) - _MIN_LEAF + 1)
    if not len(left_sizes):
        return None
    centered = residuals[rows] - residuals[rows].mean()
    for feature, column in features.items():
        order = np.argsort(column[rows], kind="stable")
        sorted_values = column[rows][order]
        gains = (
            np.cumsum(centered[order])[left_sizes - 1] ** 2
            * len(rows)
            / (left_sizes * (len(rows) - left_sizes))
        )
        gains[sorted_values[left_sizes - 1] == sorted_values[left_sizes]] = 0
        if gains.max() > best_gain:
            left_size = left_sizes[gains.argmax()]
            best_split = (
                feature,
                float(sorted_values[left_size - 1 : left_size + 1].mean()),
            )
            best_gain = gains.max()
    return best_split


def _grow_tree_paths(
    features: dict[str, np.ndarray],
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    path: Rule = (),
) -> list[tuple[Rule, bool]]:
    """Grow a regression tree and return ``(path, is_leaf)`` for each non-root node."""
    split = _find_best_split(features, residuals, rows) if depth else None
    paths = [(path, split is None)] if path else []
    for above in (False, True) if split else ():
        condition = Condition(split[0], above, split[1])
        child_rows = rows[condition.holds(features)[rows]]
        paths += _grow_tree_paths(
            features, residuals, child_rows, depth - 1, _add_condition(path, condition)
        )
    return paths


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Extract rules from gradient-boosted trees, keeping the shortest rule for each distinct split of the examples."""
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    rules = []
    for tree_index in range(num_trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        subsample = np.flatnonzero(rng.random(len(labels)) < 0.5)
        for rule, is_leaf in _grow_tree_paths(
            features, residuals, subsample, 1 + tree_index % max_depth
        ):
            rules.append(rule)
            if is_leaf:
                mask = _evaluate_rule(rule, features)
                margins[mask] += (
                    _LEARNING_RATE * residuals[mask].sum() / (hessians[mask].sum() + 1)
                )
    unique_rules = {}
    for rule in sorted(rules, key=len):
        mask = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    return list(unique_rules.values())


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_trees: int = 32,
    max_depth: int = 4,
    lasso: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_examples`` documents using ``labels`` (doc_id, label; 1 means good).

    Only the statistics of the sample from ``sample_labelled_documents`` are collected to the driver. A larger ``lasso``
    penalty selects fewer rules. With no examples every score is 0.5; with a single class, scores are close to that
    class. Splits never separate equal feature values, and ties are broken by feature order and then lowest threshold,
    so the fit is independent of example order and ids.
    """
    sample = quality_features(
        sample_labelled_documents(docs, labels, max_examples), "label"
    )
    examples = sample.toArrow().sort_by(
        [(name, "ascending") for name in sample.columns]
    )
    features = {name: examples[name].to_numpy() for name in FEATURES}
    targets = examples["label"].to_numpy()
    rules = _generate_candidate_rules(features, targets, num_trees, max_depth)
    rule_matrix = (
        np.array([_evaluate_rule(rule, features) for rule in rules])
        .reshape(len(rules), len(targets))
        .T
    )
    intercept, weights = fit_logistic(rule_matrix, targets, lasso=lasso)
    return RuleEnsemble(
        intercept,
        {
            rule: float(weight)
            for rule, weight in zip(rules, weights, strict=True)
            if weight
        },
    )
