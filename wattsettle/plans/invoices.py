"""Build actual billing: invoice lines from the current and legacy systems, and their booked documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wattsettle.codes import (
    ENERGY_ARTICLE,
    ENERGY_CLASS,
    POWER_ARTICLE,
    POWER_CLASS,
    UNASSIGNED_GROUP,
)
from wattsettle.functions.dates import truncate_to_date
from wattsettle.functions.text import lookup_key, matches_any
from wattsettle.operators.assignment import with_contract, with_group, with_mapped_group
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.lookups import get_client_map, concept_classes
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.schemas import ID, SLICE_KEY, TOTAL
from wattsettle.sources.tables import Sources

CURRENT = "current"
LEGACY = "legacy"
LEDGER = "ledger"
BOTH_CLASSES = (ENERGY_CLASS, POWER_CLASS)
SALES_ARTICLES = (ENERGY_ARTICLE, POWER_ARTICLE)

DOCUMENT = ("client_code", "folio")
INVOICE_LINE = (*DOCUMENT, "line_no")

# Sort order for a slice's issued invoice lines in reports.
REPORT_ORDER = ("period", "contract_name", "node")

# Sentinel account ID for invoices, which have no ledger account of their own.
NO_ACCOUNT = -1


def filter_by_feed(invoices_df: DataFrame, *feeds: str) -> DataFrame:
    """Filter to rows from the given invoicing feeds."""
    return invoices_df.where(col("feed").isin(*feeds))


def filter_numbered_invoices(invoices_df: DataFrame, *feeds: str) -> DataFrame:
    """Filter to rows from the given feeds with a non-null client code and folio."""
    return where_not_null(filter_by_feed(invoices_df, *feeds), *DOCUMENT)


def filter_sales(
    invoices_df: DataFrame, articles: Sequence[str] = SALES_ARTICLES
) -> DataFrame:
    """Filter the current feed to rows booked against one of ``articles``."""
    return filter_by_feed(invoices_df, CURRENT).where(matches_any("article", *articles))


def drop_unassigned(df: DataFrame) -> DataFrame:
    """Drop rows that are not assigned to a group."""
    return df.where(col("group_id") != UNASSIGNED_GROUP)


def assign_by_group_id(
    src: Sources, df: DataFrame, alias_column: str = "alias_invoice"
) -> DataFrame:
    """Assign invoice or ledger rows to slices by ``group_id`` and contract, with one row per matching slice."""
    return src.in_scope(
        with_contract(with_group(df, src.lookups), src.contracts, alias_column)
    )


def with_concept_class(
    df: DataFrame, lookups_df: DataFrame, classes: Sequence[str] = BOTH_CLASSES
) -> DataFrame:
    """Add ``concept_class`` by concept lookup, with one row per matching class in ``classes``."""
    classes_df = concept_classes(lookups_df).where(col("concept_class").isin(*classes))
    return join_lookup(
        extend(df, label=lookup_key("concept")), classes_df, "label"
    ).drop("label")


def mapped_legacy_rows(src: Sources) -> DataFrame:
    """Map legacy rows to groups by contract name and to months by memo, with one row per combination.

    The legacy system stored neither groups nor accrual months. Rows with an unmapped memo are kept with a null month.
    """
    legacy_df = filter_by_feed(src.invoices, LEGACY).drop("group_id", "month")
    with_group_df = extend(
        with_mapped_group(legacy_df, src.lookups, "contract_name", "contract_name"),
        label=lookup_key("memo"),
    )
    memo_months_df = get_client_map(src.lookups, "memo", "month")
    return join_lookup(
        with_group_df, memo_months_df, ["client_code", "label"], "left"
    ).drop("label")


def split_measures() -> dict[str, Column]:
    """Split quantity and amount into energy or power columns by ``concept_class``, leaving the other pair null."""
    concept_class, quantity, amount = map(col, ("concept_class", "quantity", "amount"))
    is_energy = concept_class == ENERGY_CLASS
    is_power = concept_class == POWER_CLASS
    return {
        "energy": when(is_energy, quantity),
        "energy_amount": when(is_energy, amount),
        "power": when(is_power, quantity),
        "power_amount": when(is_power, amount),
    }


def _deduplicate_lines(df: DataFrame, buyer_detail_column: str) -> DataFrame:
    dimension_columns = (
        *SLICE_KEY,
        "group_name",
        "period",
        "month",
        "contract_name",
        "concept",
        "concept_class",
        "memo",
        "loaded_at",
        "document_type",
        "folio",
        "line_no",
        "seller",
        "buyer",
        buyer_detail_column,
        "source_block",
        "generator_text",
        "source_tender",
        "node",
    )
    measure_exprs = split_measures()
    deduplicated_df = project(
        df, *dimension_columns, "quantity", "amount", "unit_price"
    ).distinct()
    return project(
        deduplicated_df,
        *dimension_columns,
        *measure_exprs,
        "unit_price",
        **measure_exprs
    )


def issued_invoices(src: Sources, classes: Sequence[str] = BOTH_CLASSES) -> DataFrame:
    """Return the energy and power lines of numbered invoices within each slice's window.

    Exact duplicates are removed, but a line reloaded with a different ``loaded_at`` is kept as a separate row.
    Pass a single class to get only energy or only power lines.
    """
    assigned_df = assign_by_group_id(
        src.in_windows, filter_numbered_invoices(src.invoices, CURRENT)
    )
    return _deduplicate_lines(
        with_concept_class(assigned_df, src.lookups, classes), "buyer_name"
    )


def issued_invoices_legacy(
    src: Sources, classes: Sequence[str] = BOTH_CLASSES
) -> DataFrame:
    """Return legacy energy and power lines for all months, including lines without a folio."""
    legacy_df = with_concept_class(mapped_legacy_rows(src), src.lookups, classes)
    return _deduplicate_lines(
        src.in_scope(with_contract(legacy_df, src.contracts, "alias_invoice")),
        "distributor_key",
    )


def _aggregate_by_document(
    src: Sources, df: DataFrame, alias_column: str, posted_column: str
) -> DataFrame:
    assigned_df = assign_by_group_id(src, drop_unassigned(df), alias_column)
    document_key = (
        *SLICE_KEY,
        "group_name",
        "generator_text",
        "month",
        "source_block",
        "customer_name",
        posted_column,
        "folio_prefix",
        "account",
        "article",
        "folio",
    )
    booked_df = extend(
        assigned_df, customer_name="contract_name", folio_prefix="document_type"
    )
    return summarize(booked_df, *document_key, amount=F.sum("amount").cast(TOTAL))


def booked_invoices(
    src: Sources, articles: Sequence[str] = SALES_ARTICLES
) -> DataFrame:
    """Sum current-feed invoice lines for the sales ``articles`` by document, within each slice's window."""
    sales_df = extend(
        filter_sales(src.invoices, articles),
        posted_at="loaded_at",
        account=lit(NO_ACCOUNT).cast(ID),
    )
    return _aggregate_by_document(
        src.in_windows, sales_df, "alias_metered", "posted_at"
    )


def booked_ledger(src: Sources) -> DataFrame:
    """Sum each slice's ledger entries by document and account."""
    ledger_df = extend(
        filter_by_feed(src.invoices, LEDGER), posted_on=truncate_to_date("loaded_at")
    )
    return _aggregate_by_document(src, ledger_df, "alias_definitive", "posted_on")
