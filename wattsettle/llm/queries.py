"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

Unlike the operators, these also set the session's Arrow batch size if unset (``session.set_default_arrow_batch_size``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from wattsettle.llm.corpus import is_held_out, read_corpus_table
from wattsettle.llm.decontamination import find_contamination
from wattsettle.llm.language_id import (
    identify_languages,
    extract_language_signals,
    train_language_model,
)
from wattsettle.llm.lexical_search import rank_documents
from wattsettle.llm.line_dedup import remove_repeated_lines
from wattsettle.llm.near_duplicates import find_near_duplicates
from wattsettle.llm.passage_dedup import remove_repeated_passages
from wattsettle.llm.piece_model import load_default_tokenizer
from wattsettle.llm.pii import find_personal_data, train_span_classifier
from wattsettle.llm.quality_classifier import fit_rule_ensemble
from wattsettle.llm.quality_rules import evaluate_quality
from wattsettle.llm.tokenization import encode_texts
from wattsettle.llm.toxicity import score_toxicity
from wattsettle.llm.url_filter import (
    filter_urls,
    find_hosts_with_words,
    build_rule_table,
)
from wattsettle.session import set_default_arrow_batch_size

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
TOXIC_FROM, GOOD_FROM = 0.5, 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~is_held_out()).select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, explanation: Column
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, explanation
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL, using a text model trained on the documents."""
    model = train_language_model(_read_documents(spark, data_dir))
    predictions = identify_languages(
        extract_language_signals(read_corpus_table(spark, data_dir, "pages")),
        model,
        key="page_id",
    )
    return predictions.drop("probabilities")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and flag outliers by language and source."""
    evaluated = evaluate_quality(_read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "own_share", "distance"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier in the corpus from each document."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the ids of its nearest labelled neighbours."""
    scored = score_toxicity(
        _read_documents(spark, data_dir),
        _read_training_labels(spark, data_dir, "toxic"),
    )
    return _select_predictions(
        scored, TOXIC_FROM, col("evidence.doc_id").alias("neighbour_ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark, with a digest of the matching item ids."""
    docs = _read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    serialized_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(serialized_ids, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, plus counts and a digest of those marked ``certain``."""
    docs = _read_documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(docs, train_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules; unmatched pages are allowed unless the host has a blocked word."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(
        pages, build_rule_table(spark, URL_RULES), find_hosts_with_words(pages)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and the number of learned rules it matches."""
    docs = _read_documents(spark, data_dir)
    scored = fit_rule_ensemble(
        docs, _read_training_labels(spark, data_dir, "quality")
    ).score(docs)
    return _select_predictions(scored, GOOD_FROM, size("rules").alias("n_rules"))


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return encode_texts(
        _read_documents(spark, data_dir), load_default_tokenizer(), verify=True
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return rank_documents(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents; return removal counts and a digest of the kept bytes."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
