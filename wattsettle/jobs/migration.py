"""Backfill the current invoicing system with the lines that exist only in the legacy system."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattsettle.concurrency import run_concurrently
from wattsettle.functions.text import fold
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.lookups import get_client_map
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.invoices import CURRENT, INVOICE_LINE, LEGACY, filter_by_feed
from wattsettle.schemas import TABLES, TEXT
from wattsettle.sources.tables import Sources
from wattsettle.storage.tables import StoredTable

# When a feed has several rows for one invoice line, keep the one that sorts highest by these columns.
_PRECEDENCE_COLUMNS = ("loaded_at", "amount", "month", "group_id")


def _with_lookup_value(
    df: DataFrame, lookups: DataFrame, label_column: str, value_column: str
) -> DataFrame:
    min_per_label = summarize(
        get_client_map(lookups, label_column, value_column),
        "client_code",
        "label",
        **{value_column: F.min(value_column)},
    )
    labelled = extend(df.drop(value_column), label=fold(label_column))
    return join_lookup(labelled, min_per_label, ["client_code", "label"], "left").drop(
        "label"
    )


def merge_invoices(src: Sources) -> DataFrame:
    """Merge both feeds into one current-feed row per numbered line, with its ``origin`` and an ``in_both`` flag.

    Rows from the current system take precedence. Legacy rows lack a group and accrual month, so these are looked up
    first.
    """
    numbered = where_not_null(src.invoices, *INVOICE_LINE)
    legacy = _with_lookup_value(
        filter_by_feed(numbered, LEGACY), src.lookups, "contract_name", "group_id"
    )
    combined = union_by_name(
        [
            filter_by_feed(numbered, CURRENT),
            _with_lookup_value(legacy, src.lookups, "memo", "month"),
        ]
    )
    value_columns = [
        name
        for name in dict.fromkeys([*_PRECEDENCE_COLUMNS, *TABLES["invoices"]])
        if name not in INVOICE_LINE
    ]
    best_row_expr = f"max(struct(feed = '{CURRENT}', {', '.join(value_columns)}))"
    deduplicated = summarize(
        combined,
        *INVOICE_LINE,
        best=best_row_expr,
        in_both="count_if(feed = 'legacy') BETWEEN 1 AND count(*) - 1",
    )
    flattened = deduplicated.selectExpr(*INVOICE_LINE, "best.*", "in_both")
    return project(
        flattened,
        *TABLES["invoices"],
        "origin",
        "in_both",
        origin="feed",
        feed=lit(CURRENT),
    )


def migrate_legacy_invoices(src: Sources, location: str) -> DataFrame:
    """Store the result of ``merge_invoices`` at ``location`` and return it.

    Rows without a folio or line number are quarantined. Both tables are fully overwritten, so the migration is
    idempotent.
    """
    columns = TABLES["invoices"]
    merged_table = StoredTable(
        src.spark,
        f"{location}/merged_invoices",
        {**columns, "origin": TEXT, "in_both": "boolean"},
    )
    quarantine = StoredTable(src.spark, f"{location}/unnumbered_invoices", columns)
    unnumbered = filter_by_feed(src.invoices, CURRENT, LEGACY).where(
        "folio IS NULL OR line_no IS NULL"
    )
    writes = partial(merged_table.replace, merge_invoices(src)), partial(
        quarantine.replace, unnumbered
    )
    merged, _ = run_concurrently(src.spark, *writes)
    return merged
