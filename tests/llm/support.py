"""Helpers for building small test corpora. All texts, addresses, numbers and keys in these tests are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from wattsettle.llm.corpus import TABLES
from wattsettle.specs import load_specification

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "label",
    "words",
    "lines",
    "count",
    "group",
    "vector",
    "term",
    "position",
    "spans",
    "component",
    "shingles",
    "removed_spans",
    "n_words",
    "language",
    "votes",
    "path",
    "rule",
    "key",
    "token_ids",
    "a.b",
)


def documents(
    spark: SparkSession, texts: list, doc_ids: list | None = None
) -> DataFrame:
    """Create a DataFrame of English documents from one source, plus conflicting columns. Ids default to 0..n-1."""
    id_text_pairs = zip(
        range(len(texts)) if doc_ids is None else doc_ids, texts, strict=True
    )
    rows = [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to expose name collisions in operators, and coalesce to two partitions."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))).coalesce(2)


def create_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, label) tuples."""
    return create_df(spark, "doc_id long, label int", rows)


def generate_random_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioukmnst")
    return [
        f"{rng.randrange(vocab_size):04d}".translate(digits_to_letters)
        for _ in range(count)
    ]


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run a corpus query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return conn.sql(load_specification(query_name)).to_arrow_table()
