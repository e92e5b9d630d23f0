"""Steps that compute row-level derived columns and return them alongside their inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattsettle.functions.dates import (
    format_compact_date,
    format_display_date,
    truncate_to_date,
    month_parts,
    parse_compact_date,
    timestamp_ntz_literal,
)
from wattsettle.functions.decimals import zero_if_null
from wattsettle.functions.pricing import (
    convert_price,
    implied_price,
    line_amount,
    prorated_withdrawal,
)
from wattsettle.functions.text import composite_tag, id_as_text
from wattsettle.operators.relational import project
from wattsettle.plans import billing
from wattsettle.plans.invoices import DOCUMENT, INVOICE_LINE
from wattsettle.plans.slices import with_slice_attributes, report_name_columns
from wattsettle.quality.uploads import UPLOAD_ROW
from wattsettle.schemas import SLICE_KEY
from wattsettle.sources.tables import read_sources, read_table


def header_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each layout 1 header's composite tag in the format required by the tag mapping."""
    headers_df = read_table(spark, data_dir, "billing_headers")
    return project(headers_df, "header_id", tag=composite_tag(*billing.TAG_PARTS[1]))


def header_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of the workbooks in which each layout 1 header is reported."""
    src = read_sources(spark, data_dir)
    headers_df = project(billing.assigned_headers(src), "header_id", *SLICE_KEY)
    return project(
        with_slice_attributes(src, headers_df),
        "header_id",
        "client_code",
        **report_name_columns(),
    )


def header_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header's month in the report display format and the compact upload format."""
    headers_df = read_table(spark, data_dir, "billing_headers")
    return project(
        headers_df,
        "header_id",
        "month",
        shown=format_display_date("month"),
        typed=format_compact_date("month"),
    )


def header_month_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each header's year and month number."""
    return project(
        read_table(spark, data_dir, "billing_headers"), "header_id", **month_parts()
    )


def upload_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed month of each uploaded row."""
    uploads_df = read_table(spark, data_dir, "billing_uploads")
    return project(
        uploads_df, *UPLOAD_ROW, "month_text", month=parse_compact_date("month_text")
    )


def posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the load timestamp of each invoice or ledger row to a date."""
    return project(
        read_table(spark, data_dir, "invoices"),
        *DOCUMENT,
        "loaded_at",
        posted_on=truncate_to_date("loaded_at"),
    )


def coded_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each layout 3 zone ID to the string format used by the other layouts."""
    billing_df = read_table(spark, data_dir, "billing_v3")
    return project(
        billing_df, "month", "point_id", "zone_id", zone=id_as_text("zone_id")
    )


def stamped_billing(
    spark: SparkSession, data_dir: str, run_time: datetime = billing.DEFAULT_RUN_TIME
) -> DataFrame:
    """Add ``run_time`` to layout 2 rows as their creation timestamp."""
    billing_df = read_table(spark, data_dir, "billing_v2")
    return project(
        billing_df,
        "month",
        "contract_code",
        "point",
        "node",
        created_at=timestamp_ntz_literal(run_time),
    )


def recomputed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node line's stored totals alongside amounts recomputed as quantity times price."""
    amount_exprs = {
        f"{measure}_amount": line_amount(measure, f"{measure}_price")
        for measure in ("energy", "power")
    }
    return project(
        read_table(spark, data_dir, "billing_nodes"),
        "node_id",
        "energy_total",
        "power_total",
        **amount_exprs,
    )


def adjusted_flat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of each layout 2 row before and after the monthly adjustment."""
    src = read_sources(spark, data_dir)
    billing_df = billing.with_factors(src.billing_v2, src.month_terms)
    return project(
        billing_df,
        "month",
        "point",
        "energy_total",
        "power_total",
        **billing.adjusted_totals(),
    )


def peso_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert layout 2 USD prices to pesos per kWh and per kW."""
    return project(
        read_table(spark, data_dir, "billing_v2"),
        "month",
        "node",
        "fx",
        energy_price=convert_price("energy_usd_mwh", "fx", per_mwh=True),
        power_price=convert_price("power_usd_kw", "fx"),
    )


def implied_energy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the implied price per kWh from each layout 3 row's USD amount."""
    input_columns = ("energy_usd", "fx", "energy")
    return project(
        read_table(spark, data_dir, "billing_v3"),
        "month",
        *input_columns,
        energy_price=implied_price(*input_columns),
    )


def prorated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metered row's withdrawal by prorating its reading by its share."""
    input_columns = ("reading", "share")
    return project(
        read_table(spark, data_dir, "metered"),
        "line_no",
        *input_columns,
        withdrawn=prorated_withdrawal(*input_columns),
    )


def counted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice row's amount as used in sums, with nulls replaced by 0."""
    return project(
        read_table(spark, data_dir, "invoices"),
        *INVOICE_LINE,
        "amount",
        counted=zero_if_null("amount"),
    )
