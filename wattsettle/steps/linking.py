"""Join steps that enrich source rows and assign them to slices."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.functions.text import composite_tag
from wattsettle.operators.assignment import with_mapped_group
from wattsettle.operators.joins import join_lookup, replace_by_key
from wattsettle.operators.lookups import get_distributor_groups, node_names
from wattsettle.operators.relational import project
from wattsettle.plans import billing, invoices, metering, prices
from wattsettle.plans.invoices import CURRENT, DOCUMENT, INVOICE_LINE, LEGACY
from wattsettle.schemas import SLICE_MONTH_KEY
from wattsettle.sources.tables import read_sources, read_table


def lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join layout 1 node lines to their headers. The header's withdrawal is repeated on each line."""
    lines_df = billing.assigned_v1(read_sources(spark, data_dir))
    return project(
        lines_df,
        *SLICE_MONTH_KEY,
        "header_id",
        "point",
        "withdrawn_kwh",
        "node_id",
        "node",
        "energy"
    )


def coded_billing_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add group and node names to layout 3 rows. Names are null where the lookup has no match."""
    src = read_sources(spark, data_dir)
    joined_df = join_lookup(
        src.billing_v3, get_distributor_groups(src.lookups), "group_id", "left"
    )
    joined_df = join_lookup(joined_df, node_names(src.lookups), "node_id", "left")
    return project(
        joined_df,
        "month",
        "point_id",
        "group_id",
        "group_name",
        "node_id",
        "node",
        "energy",
    )


def headers_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join layout 1 headers to every client and group their tag maps to, before contract matching."""
    src = read_sources(spark, data_dir)
    mapped_df = with_mapped_group(
        src.billing_headers, src.lookups, "tag_v1", composite_tag(*billing.TAG_PARTS[1])
    )
    return project(mapped_df, "header_id", "client_code", "group_id", "group_name")


def headers_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join layout 1 headers to the monthly adjustment factors."""
    src = read_sources(spark, data_dir)
    headers_df = billing.with_factors(src.billing_headers, src.month_terms)
    return project(headers_df, "header_id", "month", "energy_factor", "power_factor")


def decoded_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's layout 3 rows joined to their dictionary entries, before deduplication."""
    decoded_df = billing.assigned_v3(read_sources(spark, data_dir))
    return project(
        decoded_df,
        *SLICE_MONTH_KEY,
        "billing_id",
        "point_id",
        "point",
        "withdrawn_kwh",
        "node_id",
        "energy"
    )


def metering_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the energy prices of both price sets to every metered row, including rows not assigned to a slice."""
    src = read_sources(spark, data_dir)
    priced_df = metering.with_prices(
        src.metered, prices.price_combinations(src, ["energy_price"])
    )
    return project(
        priced_df,
        "line_no",
        "month",
        "node_hv",
        "allocated",
        "v_energy_price",
        "r_energy_price",
    )


def lines_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each slice's layout 1 lines to the prices in force for their contract and node."""
    lines_df = billing.quoted_lines(read_sources(spark, data_dir))
    return project(
        lines_df, *SLICE_MONTH_KEY, "node_id", "node", "energy_price", "power_price"
    )


def mapped_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy invoice rows to a group and accrual month based on their text fields."""
    lines_df = invoices.mapped_legacy_rows(read_sources(spark, data_dir))
    return project(
        lines_df, *INVOICE_LINE, "contract_name", "group_id", "memo", "month"
    )


def metering_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join metered rows to every slice they belong to."""
    assigned_df = metering.assigned_metering(
        read_sources(spark, data_dir), metering.ENERGY, metering.POWER
    )
    return project(assigned_df, *SLICE_MONTH_KEY, "line_no", "measure", "allocated")


def older_layouts_united(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union layouts 1 and 2 across all months, as read by the full-history job."""
    return billing.billing_lines(read_sources(spark, data_dir), billing.OLDER_LAYOUTS)


def documents_of_both_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the numbered lines of both invoicing systems by document, preferring current over legacy."""
    invoices_df = project(
        read_table(spark, data_dir, "invoices"), *INVOICE_LINE, "feed", "amount"
    )
    return replace_by_key(
        invoices.filter_numbered_invoices(invoices_df, LEGACY),
        invoices.filter_numbered_invoices(invoices_df, CURRENT),
        DOCUMENT,
    )
