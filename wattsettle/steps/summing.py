"""Steps that aggregate assigned rows into monthly figures and totals, and sort them for reports."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.functions.decimals import total
from wattsettle.operators.alignment import sum_onto_spine, with_total_rows
from wattsettle.operators.ordered import sort_for_report
from wattsettle.operators.relational import project, summarize
from wattsettle.plans import billing, invoices, metering, settlement
from wattsettle.plans.interest import with_interest
from wattsettle.plans.settlement import invoiced_amount, select_measures
from wattsettle.plans.slices import calendar_months, build_slices, window_months
from wattsettle.plans.summary import pivot_contracts
from wattsettle.schemas import SLICE_KEY, SLICE_MONTH_KEY
from wattsettle.sources.tables import Sources, read_sources


def _billed_by_month(src: Sources) -> DataFrame:
    return sum_onto_spine(
        window_months(src),
        select_measures(invoices.issued_invoices(src), total=invoiced_amount()),
    )


def headers_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count layout 1 headers per slice, including slices with no data."""
    src = read_sources(spark, data_dir)
    return sum_onto_spine(
        build_slices(src).select(*SLICE_KEY),
        project(billing.assigned_headers(src), *SLICE_KEY, headers="1"),
    )


def ledger_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ledger amounts by document and account, before slice assignment."""
    ledger_df = invoices.filter_by_feed(
        read_sources(spark, data_dir).invoices, invoices.LEDGER
    )
    return summarize(ledger_df, *invoices.DOCUMENT, "account", amount=total("amount"))


def months_with_flat_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count layout 2 rows per slice and month, omitting months with no rows."""
    return summarize(
        billing.assigned_v2(read_sources(spark, data_dir)),
        *SLICE_MONTH_KEY,
        row_count="count(*)"
    )


def metering_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each slice and calendar month with 1 if it has metered energy, otherwise 0."""
    src = read_sources(spark, data_dir)
    counts_df = sum_onto_spine(
        calendar_months(src),
        select_measures(metering.assigned_metering(src, metering.ENERGY), readings="1"),
    )
    return select_measures(counts_df, has_metering="int(readings > 0)")


def chosen_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calendar months by slice, billed source and definitive source."""
    availability_df = settlement.data_availability(read_sources(spark, data_dir))
    return summarize(
        availability_df,
        *SLICE_KEY,
        "billed_source",
        "definitive_source",
        months="count(*)"
    )


def billed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoiced amounts by slice and settlement window month, filling missing months with 0."""
    return _billed_by_month(read_sources(spark, data_dir))


def billed_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoiced amounts by slice and settlement window month, and add a total row per slice."""
    src = read_sources(spark, data_dir)
    return with_total_rows(
        _billed_by_month(src), build_slices(src).select(*SLICE_KEY), ["total"]
    )


def billed_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot invoiced amounts by contract for each client, group and month."""
    src = read_sources(spark, data_dir)
    return project(
        pivot_contracts(src, _billed_by_month(src)),
        "client_code",
        "group_id",
        "month",
        "totals",
    )


def billed_beside_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoiced and ledger amounts for each slice and settlement window month."""
    src = read_sources(spark, data_dir).in_windows
    billed_df = select_measures(invoices.issued_invoices(src), billed=invoiced_amount())
    return sum_onto_spine(
        window_months(src),
        billed_df,
        select_measures(invoices.booked_ledger(src), booked="amount"),
    )


def interest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly interest with its inputs: the difference, daily rate and day count."""
    src = read_sources(spark, data_dir)
    monthly_df = with_interest(
        settlement.compute_monthly_differences(src), src.month_terms
    )
    input_columns = ("difference", "daily_rate", "interest_days")
    return project(
        monthly_df,
        *SLICE_MONTH_KEY,
        *input_columns,
        "interest_factor",
        "interest",
        "total"
    )


def slice_statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row of each slice's statement, summed over the settlement window."""
    src = read_sources(spark, data_dir)
    return settlement.aggregate_by_slice(
        src,
        settlement.contract_statement(src),
        "billed",
        "definitive",
        "interest",
        "total",
    )


def invoices_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort issued invoice lines in the order used by each slice's workbook."""
    return sort_for_report(
        invoices.issued_invoices(read_sources(spark, data_dir)),
        SLICE_KEY,
        invoices.REPORT_ORDER,
    )


def ledger_in_column_order(
    spark: SparkSession, data_dir: str, places: tuple[int, ...] = (4, 5)
) -> DataFrame:
    """Sort each slice's booked ledger by the column positions in ``places`` (generator and month by default)."""
    return sort_for_report(
        invoices.booked_ledger(read_sources(spark, data_dir)), SLICE_KEY, places
    )
