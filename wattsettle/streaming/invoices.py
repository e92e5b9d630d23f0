"""Streaming jobs that update billed totals and resettlement results from invoices and definitive billing.

Both jobs run the batch plans on streams. The ``distinct`` in those plans becomes stateful deduplication, so a
duplicate line counts once even if it arrives in a much later batch.
"""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattsettle.functions.decimals import total, sum_aggregates
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.relational import union_by_name, summarize
from wattsettle.plans import rules, settlement
from wattsettle.plans.billing import OLDER_LAYOUTS, billing_lines, matched_entries
from wattsettle.plans.invoices import issued_invoices
from wattsettle.plans.rules import Templates
from wattsettle.plans.settlement import (
    adjusted_amount,
    invoiced_amount,
    select_measures,
)
from wattsettle.plans.slices import window_months
from wattsettle.schemas import (
    DATE,
    ID,
    SLICE_KEY,
    SLICE_MONTH_KEY,
    TEXT,
    TIME,
    TOTAL,
    columns_of_type,
)
from wattsettle.sources.tables import Sources
from wattsettle.storage.folders import Folder
from wattsettle.storage.scratch import materialize
from wattsettle.storage.tables import KeyedTable, StoredTable
from wattsettle.streaming.runner import batch_write_id, start

_MONTH_KEY = {**columns_of_type(ID, *SLICE_KEY), "month": DATE}
_RESULT_AMOUNTS = ("billed", "definitive", "interest", "total")
_INITIAL_WRITE_ID = "opening"


def billed_totals_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``start_billed_totals``."""
    metrics = {
        "line_count": ID,
        **columns_of_type(TOTAL, "billed_kwh", "billed_kw", "billed"),
        "last_loaded_at": TIME,
    }
    return KeyedTable(
        spark, f"{location}/totals", _MONTH_KEY | metrics, SLICE_MONTH_KEY
    )


def start_billed_totals(
    src: Sources,
    location: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates the line count, quantities and amount of issued invoices per slice and month."""
    running_totals = summarize(
        issued_invoices(src),
        *SLICE_MONTH_KEY,
        line_count="count(*)",
        billed_kwh=total("energy"),
        billed_kw=total("power"),
        billed=total(invoiced_amount()),
        last_loaded_at="max(loaded_at)",
    )
    table = billed_totals_table(src.spark, location)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    writer = running_totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(src.spark, writer, location, interval, state_partitions)


def resettlement_results_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the output table of ``start_resettlement``."""
    return KeyedTable(
        spark,
        f"{location}/results",
        columns_of_type(ID, *SLICE_KEY) | columns_of_type(TOTAL, *_RESULT_AMOUNTS),
        SLICE_KEY,
    )


def _load_or_init_templates(
    spark: SparkSession, location: str, requested: Templates | None
) -> Templates:
    """Load the templates at ``location``, saving ``requested`` on the first start. Raise if they later differ."""
    table = StoredTable(
        spark, f"{location}/templates", {"client_code": TEXT, **rules.TEMPLATE_COLUMNS}
    )
    if requested and not Folder(spark, f"{location}/older_layouts").exists():
        table.replace(rules.template_table(spark, requested))
    templates = rules.templates_of(table.read()) if table.log.folders() else {}
    if requested is not None and requested != templates:
        raise ValueError(f"The stream at {location} was started with other templates.")
    return templates


def start_resettlement(
    src: Sources,
    location: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    templates: Templates | None = None,
) -> StreamingQuery:
    """Start a stream that updates each slice's resettlement from invoices and layout 3 billing.

    The older layouts are static and are aggregated once, which also gives every slice its initial row.
    The layout 3 dictionary is matched to the contracts once per start, not once per batch.
    The stream maintains running monthly totals. After each batch, the affected slices are recomputed
    from those totals, so interest is always rounded on a month's full difference.

    ``templates`` are saved on the first start and reused on restart. Passing different ones raises ``ValueError``.
    """
    spark, src = src.spark, src.in_windows
    templates = _load_or_init_templates(spark, location, templates)
    # Formulas can reference each side's quantities and amounts, whereas the standard rule needs only two sums.
    measure_columns = (
        settlement.SIDE_MEASURE_COLUMNS if templates else ("billed", "definitive")
    )

    def get_published_measures(scope: Sources, layouts: Sequence[int]) -> DataFrame:
        lines = billing_lines(scope, layouts)
        return (
            settlement.select_published_measures(lines)
            if templates
            else select_measures(lines, definitive=adjusted_amount())
        )

    legacy_df = get_published_measures(src, OLDER_LAYOUTS)
    legacy_df = summarize(
        legacy_df,
        *SLICE_MONTH_KEY,
        **sum_aggregates(*legacy_df.drop(*SLICE_MONTH_KEY).columns),
    )
    legacy_df = StoredTable(
        spark, f"{location}/older_layouts", dict(legacy_df.dtypes)
    ).replace(legacy_df, _INITIAL_WRITE_ID)
    monthly_table = KeyedTable(
        spark,
        f"{location}/months",
        _MONTH_KEY | columns_of_type(TOTAL, *measure_columns),
        SLICE_MONTH_KEY,
    )
    results_table = resettlement_results_table(spark, location)

    def compute_resettlement(scope: Sources) -> DataFrame:
        sums = sum_onto_spine(
            window_months(scope),
            scope.in_chosen_slices(union_by_name([monthly_table.read(), legacy_df])),
        )
        if templates:
            statement = rules.as_statement(
                rules.with_client_rules(
                    scope, settlement.with_side_totals(sums), templates
                )
            )
        else:
            statement = settlement.build_statement(
                scope, settlement.with_difference(sums)
            )
        return settlement.aggregate_by_slice(scope, statement, *_RESULT_AMOUNTS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = monthly_table.upsert(batch_df)
        results_table.upsert(
            compute_resettlement(src.for_slices(updated_df)), batch_write_id(batch_id)
        )

    results_table.replace(compute_resettlement(src), _INITIAL_WRITE_ID)
    prepared_src = dataclasses.replace(
        src, stored_entries=materialize(matched_entries(src))
    )
    invoices_df = issued_invoices(src)
    billed_df = (
        settlement.select_invoiced_measures(invoices_df)
        if templates
        else select_measures(invoices_df, billed=invoiced_amount())
    )
    running_totals = summarize(
        union_by_name([billed_df, get_published_measures(prepared_src, [3])]),
        *SLICE_MONTH_KEY,
        **sum_aggregates(*measure_columns),
    )
    writer = running_totals.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(spark, writer, location, interval, state_partitions)
