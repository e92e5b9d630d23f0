"""Filter and projection steps that select the source rows and columns used in the resettlement."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.operators.assignment import with_contract
from wattsettle.operators.lookups import drop_excluded_groups
from wattsettle.operators.relational import project
from wattsettle.plans import billing, invoices, prices
from wattsettle.plans.invoices import CURRENT, INVOICE_LINE, LEDGER, filter_by_feed
from wattsettle.sources.tables import read_sources, read_table

_INVOICE_COLUMNS = (*INVOICE_LINE, "month", "group_id", "article", "amount")


def definitive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter layout 2 rows to the definitive price version."""
    return billing.filter_definitive_version(read_table(spark, data_dir, "billing_v2"))


def distinct_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout 3 dictionary with exact duplicates removed."""
    return read_table(spark, data_dir, "billing_v3_dictionary").distinct()


def padded_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the header columns that align layout 2 rows with the layout 1 schema."""
    aligned_df = billing.with_flat_header(read_table(spark, data_dir, "billing_v2"))
    return project(
        aligned_df,
        "header_id",
        "month",
        "code",
        "supplier_name",
        "contract_text",
        "withdrawn_kwh",
    )


def invoices_outside_excluded_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invoice rows whose group is excluded from resettlement."""
    return project(
        drop_excluded_groups(read_table(spark, data_dir, "invoices")), *_INVOICE_COLUMNS
    )


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-feed invoice rows booked to the energy or power sales article."""
    return project(
        invoices.filter_sales(read_table(spark, data_dir, "invoices")),
        *_INVOICE_COLUMNS
    )


def grouped_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries that are assigned to a group."""
    return project(
        invoices.drop_unassigned(
            filter_by_feed(read_table(spark, data_dir, "invoices"), LEDGER)
        ),
        *_INVOICE_COLUMNS
    )


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-feed invoice rows that have a folio."""
    return project(
        invoices.filter_numbered_invoices(
            read_table(spark, data_dir, "invoices"), CURRENT
        ),
        *_INVOICE_COLUMNS
    )


def lines_naming_a_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current-feed invoice rows to every contract that matches on generator name or alias."""
    src = read_sources(spark, data_dir)
    lines_df = with_contract(
        filter_by_feed(src.invoices, CURRENT), src.contracts, "alias_invoice"
    )
    return project(
        lines_df, "contract_no", *INVOICE_LINE, "generator_text", "source_block"
    )


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoice rows with a known concept, splitting quantity and amount into energy and power columns."""
    src = read_sources(spark, data_dir)
    lines_df = invoices.with_concept_class(src.invoices, src.lookups)
    return project(
        lines_df, *INVOICE_LINE, "concept_class", **invoices.split_measures()
    )


def metering_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter metered rows to the date range spanned by all settlement windows."""
    src = read_sources(spark, data_dir).in_windows
    return project(
        src.in_period(src.metered),
        "line_no",
        "client_code",
        "measure",
        "month",
        "allocated",
    )


def billing_in_client_window(
    spark: SparkSession, data_dir: str, client_code: str | None = None
) -> DataFrame:
    """Filter layout 3 rows to one client's settlement period. Defaults to the first client."""
    src = read_sources(spark, data_dir)
    return src.for_clients([client_code or src.client_codes[0]]).in_windows.in_period(
        src.billing_v3
    )


def pricing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rows used to value metering: those whose node name includes the pricing voltage."""
    prices_df = prices.substation_prices(read_sources(spark, data_dir))
    return project(
        prices_df,
        "client_code",
        "price_set",
        "month",
        "node_hv",
        "node",
        "energy_price",
        "power_price",
    )


def prefixed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices in force with the normalized join key and prefixed column names used in valuation."""
    prices_df = prices.substation_prices(read_sources(spark, data_dir))
    return prices.select_prefixed_prices(
        prices_df, prices.IN_FORCE, ["decree", "energy_price", "power_price"]
    ).drop("key_hash")


def distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes used for estimates. Quotes that differ only in their node factors appear as duplicates."""
    return prices.node_quotes(read_sources(spark, data_dir)).drop(
        "energy_node_factor", "power_node_factor"
    )
