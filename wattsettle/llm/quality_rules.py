"""Quality rules that reject texts whose statistics are outliers for their language and source."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    col,
    inline,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    to_json,
    when,
)

from wattsettle.llm.covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from wattsettle.llm.text_statistics import safe_ratio, text_statistics
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

# Grouping columns for each level of the peer group hierarchy, from finest to coarsest.
_PEER_GROUPS = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}
# Word count at which the sampling variance of the statistics equals their variance between long texts.
CHANCE_WORDS = 100


def _build_features() -> list[tuple[Column, float]]:
    """Return statistics transformed to be approximately normal, each with a fallback scale for tied values."""

    def arcsine_sqrt(numerator: str, denominator: str) -> Column:
        return asin(sqrt(safe_ratio(numerator, denominator)))

    return [
        (log(safe_ratio("word_chars", "n_words")), 0.08),
        (log(safe_ratio("n_words", "n_lines")), 0.5),
        (log1p("n_distinct_words") / log1p("n_words"), 0.02),
        (arcsine_sqrt("n_symbols", "word_chars"), 0.03),
        (arcsine_sqrt("n_capitals", "word_chars"), 0.05),
        (arcsine_sqrt("n_dup_lines", "n_lines"), 0.2),
        (arcsine_sqrt("n_repeat_words", "n_words"), 0.2),
    ]


def _peer_group_key(peers: str) -> Column:
    return to_json(struct(lit(peers).alias("peers"), *_PEER_GROUPS[peers]))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support_fraction: float = 0.75,
    confidence: float = 0.9999,
    shrinkage_rows: float = 50,
) -> DataFrame:
    """Return ``text_statistics`` and a ``kept`` flag for each row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with over ``max_repeat_percent`` of their words
    in repeated n-grams. The remaining texts are used to fit a robust estimate per language and source, and are kept
    unless their Mahalanobis ``distance`` exceeds the ``confidence`` quantile for a normal population. The distance
    accounts for sampling noise in short texts. Each estimate is shrunk towards the language estimate, and that towards
    the corpus estimate; ``own_share`` is the weight of the group's own data, which is 0.5 at ``shrinkage_rows`` texts.

    Null or empty text has no words and fails the base checks; only such failures have a null distance. A null language
    or source is a regular group value. Ids are passed through, so null ids and duplicate rows are preserved, and
    identical texts in a group get the same result. Texts are never truncated. Extra columns are ignored regardless of
    name. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("A text needs at least one word to have statistics.")
    features, noise = zip(*_build_features(), strict=True)
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    statistics = materialize(
        text_statistics(docs, "doc_id", "lang", "source").withColumn(
            "base_failed", failed
        )
    )
    weight = col("n_words") / (col("n_words") + CHANCE_WORDS)
    vectors = statistics.withColumns(
        {"vector": when(~col("base_failed"), array(*features)), "weight": weight}
    )
    group_keys = [*map(_peer_group_key, _PEER_GROUPS), lit(None).cast("string")]
    hierarchy = array(
        *[
            struct(key.alias("group"), parent.alias("parent"))
            for key, parent in pairwise(group_keys)
        ]
    )
    members = vectors.where("NOT base_failed").select(
        "doc_id", "vector", "weight", inline(hierarchy)
    )
    with Scratch(docs.sparkSession) as scratch:
        estimates = fit_robust_covariance(
            members, scratch, noise, support_fraction, shrinkage_rows
        )
        estimates = materialize(
            estimates.select("group", "own_share", "center", "precision")
        )
    scored = join_salted(
        vectors.withColumn("group", group_keys[0]),
        estimates,
        ["group"],
        statistics.columns,
        "left",
    )
    scored = scored.select(
        *statistics.columns,
        "own_share",
        sqrt(squared_distance(len(noise))).alias("distance")
    )
    is_inlier = col("distance") <= chi_square_quantile(confidence, len(noise)) ** 0.5
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)
