"""From raw documents to training tokens: identify languages, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the corpus table directory. All stages except
the last return only ``COLUMNS``, with one row per ``doc_id``: rows with a null id are dropped and duplicate ids
are deduplicated. Every stage processes texts of any length without truncation and ignores extra columns, regardless
of their names. Empty input produces empty output. If the session has no Arrow batch size configured, a default is
applied (``session.set_default_arrow_batch_size``).

Run it with ``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wattsettle.llm.batches import BATCH_BYTES
from wattsettle.llm.corpus import (
    read_corpus_table,
    deduplicate_by_doc_id,
    exclude_documents,
)
from wattsettle.llm.decontamination import find_contamination
from wattsettle.llm.expressions import NON_BLANK_PATTERN
from wattsettle.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from wattsettle.llm.line_dedup import get_original_texts, remove_repeated_lines
from wattsettle.llm.near_duplicates import find_duplicate_ids
from wattsettle.llm.piece_model import load_default_tokenizer
from wattsettle.llm.tokenization import encode_texts
from wattsettle.session import build_session, set_default_arrow_batch_size
from wattsettle.storage.scratch import Scratch, materialize

log = logging.getLogger(__name__)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null texts and texts without letters.

    The text model is trained on the documents in ``sf_dir``. ``lang`` is used as the declared language and ``source``
    as the host; either may be null. If no training document has a language tag, the stage logs a warning and
    skips language filtering.
    """
    set_default_arrow_batch_size(spark)
    docs = deduplicate_by_doc_id(docs.select(*COLUMNS))
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    if model.languages == (UNDETERMINED,):
        log.warning(
            "No document in %s has a language tag to learn from, so none is dropped for its language.",
            sf_dir,
        )
        return docs
    predictions_df = identify_languages(
        docs.selectExpr("doc_id", "text", "lang AS declared", "source AS host"), model
    )
    return exclude_documents(docs, predictions_df.where("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    cleaned_df = remove_repeated_lines(docs, carried=("lang", "source", "n_chars"))
    is_unchanged = col("n_removed_lines") == 0
    cleaned_df = cleaned_df.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return cleaned_df.where(is_unchanged | col("text").rlike(NON_BLANK_PATTERN)).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept.

    After line deduplication, a near duplicate consists mostly of the lines that differ. Documents that had lines
    removed are therefore compared using both their current text and their original text from ``sf_dir``.
    """
    set_default_arrow_batch_size(spark)
    docs = deduplicate_by_doc_id(docs.select(*COLUMNS))
    original_texts_df = get_original_texts(
        docs, read_corpus_table(spark, sf_dir, "documents")
    )
    return exclude_documents(docs, find_duplicate_ids(docs, original_texts_df))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text. Texts without words are always kept."""
    docs = deduplicate_by_doc_id(docs.select(*COLUMNS))
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.where("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and a decode round-trip flag for each row. Null texts yield no tokens."""
    set_default_arrow_batch_size(spark)
    # By this stage the executor heaps have grown to their limit, leaving less memory for Python workers.
    return encode_texts(
        docs, load_default_tokenizer(), verify=True, max_bytes=BATCH_BYTES
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new location for the tokens")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.input).write.parquet(options.output)
