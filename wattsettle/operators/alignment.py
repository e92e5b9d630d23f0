"""Aggregate multiple sources onto a shared key spine and append total rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField

from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.schemas import TOTAL


def _sum(field: StructField) -> str:
    # Most values are null padding from the union; the filter skips the arithmetic for those rows.
    sum_expr = f"coalesce(sum({field.name}) FILTER (WHERE {field.name} IS NOT NULL), 0)"
    return (
        f"CAST({sum_expr} AS {TOTAL})"
        if isinstance(field.dataType, DecimalType)
        else sum_expr
    )


def sum_onto_spine(spine: DataFrame, *sources: DataFrame) -> DataFrame:
    """Return one row per ``spine`` row with the sum of each non-key source column, or 0 if there is no data.

    Each source is keyed by the spine's columns. Sources are unioned rather than joined, so they share one
    pre-aggregated shuffle and join fan-out cannot inflate the sums.
    Source rows whose key is not in the spine are dropped.
    """
    key = spine.columns
    facts = union_by_name(sources)
    sum_exprs = {
        field.name: _sum(field) for field in facts.schema if field.name not in key
    }
    combined = union_by_name([facts, extend(spine, _on_spine="true")])
    return (
        summarize(combined, *key, **sum_exprs, _on_spine="max(_on_spine)")
        .where("_on_spine")
        .drop("_on_spine")
    )


def with_total_rows(
    rows: DataFrame, keys: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Append a row of summed ``measures`` per row of ``keys``, flagged by ``is_total``; its other columns are null."""
    totals = sum_onto_spine(keys, project(rows, *keys.columns, *measures))
    return union_by_name(
        [extend(rows, is_total="false"), extend(totals, is_total="true")]
    )
