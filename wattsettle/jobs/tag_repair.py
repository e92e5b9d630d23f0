"""Add suggested billing tags to the clients' group mappings, and measure the resettlement amount recovered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattsettle.audits.tags import tag_suggestions
from wattsettle.concurrency import run_concurrently
from wattsettle.functions.decimals import subtract_amounts, total
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans import settlement
from wattsettle.plans.billing import definitive_billing
from wattsettle.plans.invoices import issued_invoices
from wattsettle.plans.slices import build_slices, window_months
from wattsettle.schemas import SLICE_KEY, SLICE_MONTH_KEY, TABLES, TEXT
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import materialize
from wattsettle.storage.tables import StoredTable

_LOOKUP_ENTRY_COLUMNS = ["kind", "client_code", "label", "group_id"]


def get_added_tags_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the audit table of entries added by repairs, each with its matched ``known_tag`` and ``distance``."""
    entry_schema = {name: TABLES["lookups"][name] for name in _LOOKUP_ENTRY_COLUMNS}
    return StoredTable(
        spark,
        f"{location}/added_tags",
        {**entry_schema, "known_tag": TEXT, "distance": "int"},
    )


def repair_tag_maps(src: Sources, location: str) -> tuple[DataFrame, DataFrame]:
    """Add a lookup entry for every tag with a suggested group; return the stored lookups and the added entries.

    Writes ``lookups`` and the ``added_tags`` audit table to ``location``. A run can read ``lookups`` directly, so
    ``location`` may be the input directory. Entries from earlier repairs stay in the audit table while they remain in
    the lookups. Because they are inferred, they are not used to suggest further tags, and the repair is idempotent.
    """
    audit_table = get_added_tags_table(src.spark, location)
    original_src = _exclude_added_tags(src, location)
    previously_added = audit_table.read().join(
        src.lookups, _LOOKUP_ENTRY_COLUMNS, "left_semi"
    )
    suggestions = where_not_null(tag_suggestions(original_src), "group_id")
    entries = project(
        suggestions,
        *audit_table.columns,
        kind="concat('tag_v', layout)",
        label="tag",
        distance="int(distance)",
    )
    added = audit_table.replace(
        union_by_name(
            [
                previously_added,
                entries.join(
                    previously_added, ["kind", "client_code", "label"], "left_anti"
                ),
            ]
        )
    )
    repaired = project(
        union_by_name(
            [src.lookups, added.join(src.lookups, _LOOKUP_ENTRY_COLUMNS, "left_anti")]
        ),
        *TABLES["lookups"],
    )
    return (
        StoredTable(src.spark, f"{location}/lookups", TABLES["lookups"]).replace(
            repaired
        ),
        added,
    )


def _exclude_added_tags(src: Sources, location: str) -> Sources:
    manual_entries = join_lookup(
        src.lookups,
        get_added_tags_table(src.spark, location).read(),
        _LOOKUP_ENTRY_COLUMNS,
        "left_anti",
    )
    return src.replace(lookups=project(manual_entries, *TABLES["lookups"]))


def _aggregate_definitive_by_month(src: Sources) -> DataFrame:
    amount = total(settlement.adjusted_amount())
    return materialize(
        summarize(
            definitive_billing(src),
            *SLICE_MONTH_KEY,
            lines="count(*)",
            definitive=amount,
        )
    )


def repair_tag_maps_and_compare(src: Sources, location: str) -> DataFrame:
    """Run ``repair_tag_maps`` and return each slice's line count and statement total with and without added tags."""
    invoiced = summarize(
        issued_invoices(src),
        *SLICE_MONTH_KEY,
        billed=total(settlement.invoiced_amount()),
    )
    (repaired, added), billed, definitive_before = run_concurrently(
        src.spark,
        partial(repair_tag_maps, src, location),
        partial(materialize, invoiced),
        partial(_aggregate_definitive_by_month, _exclude_added_tags(src, location)),
    )
    definitive_by_phase = {
        "before": definitive_before,
        "after": _aggregate_definitive_by_month(src.replace(lookups=repaired)),
    }

    def build_billing_statement(definitive: DataFrame) -> DataFrame:
        monthly = sum_onto_spine(window_months(src), billed, definitive.drop("lines"))
        return settlement.build_statement(src, settlement.with_difference(monthly))

    tag_counts = summarize(added, "client_code", "group_id", added_tags="count(*)")
    comparison = sum_onto_spine(
        build_slices(src).select(*SLICE_KEY),
        project(
            build_slices(src).join(tag_counts, ["client_code", "group_id"]),
            *SLICE_KEY,
            "added_tags",
        ),
        *(
            project(df, *SLICE_KEY, **{f"lines_{phase}": "lines"})
            for phase, df in definitive_by_phase.items()
        ),
        *(
            project(
                build_billing_statement(df), *SLICE_KEY, **{f"total_{phase}": "total"}
            )
            for phase, df in definitive_by_phase.items()
        ),
    )
    return extend(comparison, recovered=subtract_amounts("total_after", "total_before"))
