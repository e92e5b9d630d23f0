"""Bayesian language identification that combines text content with source metadata.

    P(language | text, tag, host)  is proportional to  P(text | language) * P(tag | language) * P(language | host)

The first factor is a naive Bayes model of character trigrams. The other two are estimated from the input corpus by
summing the text-only language probabilities (soft votes) per declared tag and per host. Host priors are smoothed
hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards the whole corpus.
"""

import html
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from wattsettle.llm.batches import (
    TokenizedBatch,
    to_list_array,
    limit_batch_bytes,
    map_texts,
    splitmix64_mix,
    lengths_to_offsets,
    sanitize_texts_for_python,
)
from wattsettle.llm.expressions import bind, url_host
from wattsettle.operators.skew import join_salted
from wattsettle.storage.scratch import Scratch, materialize

UNDETERMINED = "und"

# Country-specific TLDs, grouped by the dominant language of their pages.
DOMAIN_SUFFIXES_BY_LANGUAGE = {
    "de": ("at", "de", "li"),
    "en": ("au", "edu", "gov", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 16
# Smoothing: the fraction of a language's probability mass spread uniformly over all trigrams, seen or unseen.
_UNSEEN_SHARE = 0.01
# Prior probability that a declared tag or a country TLD indicates the correct language.
_TRUST = 0.9
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};")


def _hash_trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter of the space-padded words, and the word lengths."""
    padded_text = f" {' '.join(vocabulary.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    packed = (
        code_points[:-2] << np.uint64(42)
        | code_points[1:-1] << np.uint64(21)
        | code_points[2:]
    )
    buckets = splitmix64_mix(packed[code_points[1:-1] != ord(" ")]) >> np.uint64(
        64 - _BUCKET_BITS
    )
    return buckets.view(np.int64), pc.utf8_length(vocabulary).to_numpy()


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    sums = np.add.reduceat(np.append(values, 0), offsets)[:-1]
    return np.where(np.diff(offsets) > 0, sums, 0)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams. The first language is ``UNDETERMINED``, with a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def read(self, texts: pa.Array) -> list:
        """Return each text's letter count and per-language log-likelihoods, shifted so that the maximum is 0."""
        tokens = TokenizedBatch.of_letters(texts)
        buckets, lengths = _hash_trigrams(tokens.vocabulary)
        word_scores = (
            _sum_segments(log_probs[buckets], lengths_to_offsets(lengths))
            for log_probs in self.log_probabilities
        )
        # Each letter appears in three trigrams, so divide by 3 to count it once.
        log_likelihoods = np.column_stack(
            [
                _sum_segments(scores[tokens.codes], tokens.offsets) / 3
                for scores in word_scores
            ]
        )
        log_likelihoods -= log_likelihoods.max(axis=1, keepdims=True)
        offsets = np.arange(len(texts) + 1) * len(self.languages)
        return [
            _sum_segments(lengths[tokens.codes], tokens.offsets),
            to_list_array(offsets, log_likelihoods.reshape(-1)),
        ]


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in limit_batch_bytes(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            tokens = TokenizedBatch.of_letters(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            buckets, lengths = _hash_trigrams(tokens.vocabulary)
            frequencies = np.repeat(
                np.bincount(tokens.codes, minlength=len(lengths)), lengths
            )
            totals[language] = totals.get(language, 0.0) + np.bincount(
                buckets, frequencies, 1 << _BUCKET_BITS
            )
    for language, counts in totals.items():
        seen_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(seen_buckets)),
                "bucket": seen_buckets,
                "uses": counts[seen_buckets],
            }
        )


def primary_tag(tag: Column) -> Column:
    """Extract the two- or three-letter primary subtag of a language tag such as ``en-GB``, or null if it has none."""
    return nullif(
        lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), lit("")
    )


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the trigram counts of ``text`` per ``lang``. Rows without a language tag are ignored.

    The model takes a fixed half megabyte per language, regardless of the amount of training data.
    """
    tagged_df = labelled_df.select(primary_tag(col("lang")).alias("language"), "text")
    tagged_df = sanitize_texts_for_python(
        tagged_df.where(col("language") != UNDETERMINED), "language"
    )
    partial_counts_df = tagged_df.mapInArrow(
        _count_trigrams, "language string, bucket long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("language", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = [UNDETERMINED, *sorted(pc.unique(totals["language"]).to_pylist())]
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts[0] = 1
    language_indices = pc.index_in(totals["language"], pa.array(languages)).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    probabilities = (1 - _UNSEEN_SHARE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SHARE / counts.shape[1]
    return LanguageModel(tuple(languages), np.log(probabilities))


def _decode_html_entities(texts: pa.Array) -> pa.Array:
    has_entities = pc.match_substring(texts, "&").fill_null(False)
    escaped = texts.filter(has_entities).to_pylist()
    decoded = [
        _HTML_ENTITY_PATTERN.sub(lambda entity: html.unescape(entity[0]), text)
        for text in escaped
    ]
    return pc.replace_with_mask(texts, has_entities, pa.array(decoded, texts.type))


def extract_language_signals(pages_df: DataFrame) -> DataFrame:
    """Extract the visible ``text``, ``declared`` language tag and ``host`` from web pages (page_id, url, html)."""
    # Unclosed comments, scripts and tags match to the end of the page, which avoids regex backtracking.
    markup_pattern = (
        r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^>]*>?"
    )
    visible_text = make_valid_utf8(regexp_replace("html", markup_pattern, " "))
    root_tag = regexp_extract("html", r"(?i)<html\b[^>]*", 0)
    return pages_df.select(
        "page_id",
        arrow_udf(_decode_html_entities, "string")(visible_text).alias("text"),
        regexp_extract(root_tag, r"""(?i)[\s:]lang\s*=\s*["']?([\w-]+)""", 1).alias(
            "declared"
        ),
        regexp_replace(url_host(col("url")), r"^.*@|\.?(:[0-9]*)?$", "").alias("host"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_probabilities(weights: Column) -> Column:
    return bind(
        weights,
        lambda values: bind(
            _array_sum(values), lambda total: transform(values, lambda x: x / total)
        ),
    )


def _apply_dirichlet_smoothing(
    counts: Column, prior: Column, prior_strength: float
) -> Column:
    """Return the Dirichlet posterior mean, weighting the prior as ``prior_strength`` pseudo-counts."""
    return _normalize_probabilities(
        zip_with(counts, prior, lambda count, prob: count + prior_strength * prob)
    )


def _sum_votes(rows: DataFrame, num_languages: int, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(
        array(*[F.sum(col("votes")[i]) for i in range(num_languages)]).alias("votes")
    )


def _compute_host_priors(
    votes_df: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    scratch: Scratch,
) -> DataFrame:
    """Return each host's vote totals at host, domain and TLD level, along with the TLD's prior."""
    # A second-level country suffix such as co.uk is not a registrable domain, so keep one more label.
    has_second_level_suffix = col("host").rlike(
        r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
    )
    hosts_df = _sum_votes(votes_df, len(languages), "host").withColumns(
        {
            "domain": when(
                has_second_level_suffix, substring_index("host", ".", -3)
            ).otherwise(substring_index("host", ".", -2)),
            "suffix": when(
                col("host").contains("."), substring_index("host", ".", -1)
            ).otherwise(""),
        }
    )
    hosts_df = scratch.keep(hosts_df)
    domains_df, suffixes_df = (
        scratch.keep(
            _sum_votes(hosts_df, len(languages), level).withColumnRenamed(
                "votes", f"{level}_votes"
            )
        )
        for level in ("domain", "suffix")
    )
    suffix_matches = [
        col("suffix")
        .isin(*DOMAIN_SUFFIXES_BY_LANGUAGE.get(language, ()))
        .cast("double")
        for language in languages
    ]
    prior_weights = array(
        *[
            (1 - _TRUST) * float(corpus_prior[i]) + _TRUST * is_match
            for i, is_match in enumerate(suffix_matches)
        ]
    )
    joined_df = join_salted(
        join_salted(hosts_df, domains_df, ["domain"], ["host"]),
        suffixes_df,
        ["suffix"],
        ["host"],
    )
    columns = [
        col("votes").alias("host_votes"),
        "domain_votes",
        "suffix_votes",
        _normalize_probabilities(prior_weights).alias("prior"),
    ]
    return scratch.keep(joined_df.select("host", *columns))


def _compute_tag_likelihoods(
    confusion_matrix: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Estimate P(tag | language), one row per tag, from per-tag vote totals. A missing tag is uninformative."""
    num_languages = len(confusion_matrix)
    prior = _TRUST * np.eye(num_languages)[1:] + (1 - _TRUST) / num_languages
    counts = confusion_matrix[1:] + prior_strength * prior
    return np.vstack((np.ones(num_languages), counts / counts.sum(axis=0)))


def _with_posteriors(
    scored_df: DataFrame, languages: list[str], prior_strength: float
) -> DataFrame:
    """Add the ``posterior`` of each language to rows with ``text_fit``, ``n_letters``, ``declared`` and ``host``."""
    num_languages = len(languages)
    votes = when(
        col("n_letters") > 0, _normalize_probabilities(transform("text_fit", exp))
    ).otherwise(lit([0.0] * num_languages))
    with Scratch(scored_df.sparkSession) as scratch:
        votes_df = scratch.keep(scored_df.withColumn("votes", votes))
        votes_by_tag = dict(_sum_votes(votes_df, num_languages, "declared").collect())
        confusion_matrix = np.array(
            [
                votes_by_tag.get(language, [0.0] * num_languages)
                for language in languages
            ]
        )
        tag_index = array_position(lit(languages), col("declared")).cast("int")
        tag_likelihoods = element_at(
            lit(_compute_tag_likelihoods(confusion_matrix, prior_strength).tolist()),
            tag_index,
        )

        corpus_prior = (confusion_matrix.sum(axis=0) + 1) / (
            confusion_matrix.sum() + num_languages
        )
        joined_df = join_salted(
            votes_df,
            _compute_host_priors(votes_df, languages, corpus_prior, scratch),
            ["host"],
            scored_df.columns,
        )
        prior = col("prior")
        for level in ("suffix", "domain", "host"):
            leave_one_out_votes = zip_with(
                f"{level}_votes",
                "votes",
                lambda total, row_vote: greatest(total - row_vote, lit(0.0)),
            )
            prior = _apply_dirichlet_smoothing(
                leave_one_out_votes, prior, prior_strength
            )

        metadata_weights = zip_with(
            prior, tag_likelihoods, lambda prob, likelihood: prob * likelihood
        )
        posterior = _normalize_probabilities(
            zip_with(
                "text_fit",
                metadata_weights,
                lambda log_likelihood, weight: exp(log_likelihood) * weight,
            )
        )
        return materialize(
            joined_df.select(*scored_df.columns, posterior.alias("posterior"))
        )


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    key: str = "doc_id",
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Predict the most probable ``language`` of each row (``key``, text, declared, host) and set its ``kept`` flag.

    ``kept`` is true if the language is in ``accepted`` (by default, any language the model was trained on) and the
    posterior ``confidence`` is at least ``min_confidence``. ``probabilities`` holds all posteriors, and
    ``text_language`` is the text-only prediction. Each level of the host prior weights its parent as
    ``prior_strength`` pseudo-counts and excludes the row being scored (leave-one-out).

    Texts that are null, have no letters or match no known language are ``UNDETERMINED`` and not kept. Null or
    unknown tags are uninformative, and rows without a host are grouped under the empty host. Ties go to the first
    language in the model. Keys are passed through, so null keys and duplicate rows each produce an output row.
    Texts are never truncated. Extra columns are ignored regardless of name. Empty input returns an empty result.
    """
    languages = list(model.languages)
    tag = primary_tag(col("declared"))
    signals_df = rows.select(
        key,
        "text",
        when(tag.isin(languages[1:]), tag).otherwise(UNDETERMINED).alias("declared"),
        coalesce("host", lit("")).alias("host"),
    )
    scored_df = map_texts(
        signals_df,
        model.read,
        "n_letters long, text_fit array<double>",
        (key, "declared", "host"),
    )
    has_letters = col("n_letters") > 0

    def get_top_language(scores_col: str) -> Column:
        best_index = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(has_letters, element_at(lit(languages), best_index)).otherwise(
            UNDETERMINED
        )

    predictions_df = _with_posteriors(scored_df, languages, prior_strength).select(
        key,
        get_top_language("posterior").alias("language"),
        when(has_letters, array_max("posterior")).otherwise(0.0).alias("confidence"),
        get_top_language("text_fit").alias("text_language"),
        "declared",
        map_from_arrays(lit(languages), "posterior").alias("probabilities"),
    )
    is_accepted = col("language").isin(
        languages[1:] if accepted is None else list(accepted)
    )
    return predictions_df.withColumn(
        "kept", is_accepted & (col("confidence") >= min_confidence)
    )
