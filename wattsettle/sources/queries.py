"""Ad hoc reads exposed as queries over a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattsettle.codes import DEFINITIVE_VERSION
from wattsettle.operators.relational import union_by_name
from wattsettle.sources.adhoc import BILLING_BY_GENERATOR, run_sql
from wattsettle.sources.tables import read_sources, read_table

# Search strings that would break a query or match extra rows if they were interpolated into the SQL.
EDGE_CASE_SEARCHES = ("D'Orvane", "(100%)", "Z_T", "' OR '1'='1")


def scan_table(
    spark: SparkSession, data_dir: str, table: str = "billing_headers"
) -> DataFrame:
    """Validate the table name and read the full source table with its declared schema."""
    return read_table(spark, data_dir, table)


def sql_parameterized(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = EDGE_CASE_SEARCHES,
    version: str = DEFINITIVE_VERSION,
) -> DataFrame:
    """Aggregate layout 2 billing by month for generators whose name contains each literal search string."""
    src = read_sources(spark, data_dir)
    return union_by_name(
        run_sql(
            src, BILLING_BY_GENERATOR, {"search_text": search_text, "version": version}
        )
        for search_text in searches
    )
