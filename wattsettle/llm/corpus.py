"""Helpers for reading corpus tables, deduplicating documents and selecting labelled training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, struct, xxhash64

from wattsettle.operators.joins import join_lookup
from wattsettle.storage.scratch import materialize

TABLES = ("documents", "labels", "benchmark", "pages")

_NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from ``<data_dir>/<name>.parquet``."""
    if name not in TABLES:
        raise ValueError(f"{name!r} is not a corpus table.")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept. Only the id column
    is scanned to find duplicates, and only the duplicate rows are shuffled.
    """
    valid_docs = docs.where("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    sort_key = struct("text", struct("*").alias("row"))
    deduped = (
        join_lookup(valid_docs, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(sort_key).alias("best"))
    )
    unique_docs = join_lookup(valid_docs, duplicate_ids, "doc_id", "left_anti")
    return unique_docs.unionByName(deduped.select("best.row.*"))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose id is in ``rejected``. No text is shuffled as long as ``rejected`` is small."""
    return join_lookup(
        docs, materialize(rejected.select("doc_id")), "doc_id", "left_anti"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % _NUM_FOLDS == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, returning ``doc_id``, ``text`` and a 0/1 ``label``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, and duplicate ids take the
    maximum label. The sample takes the ids with the smallest hashes, so it does not depend on partitioning.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int") > 0).cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return deduplicate_by_doc_id(
        docs.select("doc_id", "text").join(
            broadcast(materialize(sampled_labels)), "doc_id"
        )
    )
