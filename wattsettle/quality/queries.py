"""Data quality checks exposed as queries over a directory of source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattsettle.plans.settlement import contract_statement, compute_monthly_differences
from wattsettle.quality import statements
from wattsettle.schemas import TABLES
from wattsettle.sources.tables import read_sources, read_table
from wattsettle.storage.scratch import new_scratch_location

# An example of a recipient's required columns. Two tables fail this check: names are case-sensitive, so FX does not
# match fx, and invoices has no currency column. The ``check`` command validates the declared columns instead.
EXAMPLE_CHECKLIST = {
    "billing_headers": ("header_id", "month", "generator_text"),
    "billing_nodes": ("header_id", "energy_total"),
    "billing_v2": ("month", "price_version", "fx"),
    "billing_v3": ("month", "group_id", "FX"),
    "billing_v3_dictionary": ("point_id", "contract_code"),
    "invoices": ("folio", "amount", "currency"),
    "metered": ("month", "allocated"),
    "prices": ("month", "energy_price"),
}


def check_zero_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slices whose definitive amount is zero in any month of their settlement window."""
    return statements.find_zero_months(
        compute_monthly_differences(read_sources(spark, data_dir))
    )


def check_interest_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlement window months with missing dates or rates, and the amounts that therefore accrue no interest."""
    return statements.find_months_missing_interest_terms(
        contract_statement(read_sources(spark, data_dir))
    )
