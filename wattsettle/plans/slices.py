"""Build the slices that a run processes, along with their month spines and report names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, explode, format_string, size

from wattsettle.functions.dates import format_compact_date, months_within
from wattsettle.functions.text import sanitize_file_name
from wattsettle.operators.assignment import with_group
from wattsettle.operators.joins import cross_join_catalog, join_lookup
from wattsettle.operators.lookups import settled_groups
from wattsettle.operators.relational import project
from wattsettle.schemas import SLICE_KEY
from wattsettle.sources.tables import Sources

CONTRACT_NAME_COLUMNS = ("client_code", "tender", "generator", "block")
SLICE_NAME_COLUMNS = (*CONTRACT_NAME_COLUMNS, "group_name")
WINDOW_COLUMNS = ("period_start", "period_end")


def build_slices(src: Sources) -> DataFrame:
    """Cross join contracts with settled groups, including combinations that have no data."""
    return src.in_chosen_slices(
        cross_join_catalog(settled_groups(src.lookups), src.contracts, ["group_id"])
    )


def with_slice_attributes(src: Sources, df: DataFrame) -> DataFrame:
    """Add ``group_name`` and the contract columns to rows that have a slice key."""
    return join_lookup(with_group(df, src.lookups), src.contracts, "contract_no")


def window_months(src: Sources) -> DataFrame:
    """Return one row per slice and month start date within its settlement window."""
    return project(
        build_slices(src), *SLICE_KEY, month=explode(months_within(*WINDOW_COLUMNS))
    )


def calendar_months(src: Sources) -> DataFrame:
    """Return one row per slice and calendar month, regardless of settlement windows."""
    return cross_join_catalog(
        build_slices(src).select(*SLICE_KEY), src.month_terms.select("month"), SLICE_KEY
    )


def contract_label() -> Column:
    """Return the label that identifies a contract in group reports."""
    return concat_ws("_", "alias_metered", "block")


def report_name_columns() -> dict[str, Column]:
    """Return the slice workbook's ``file_name``, the group's ``group_file_name`` and the contract's ``label``."""
    group_file_name = format_string("%s-%s.xlsx", "group_id", "group_name")
    return {
        "file_name": sanitize_file_name(
            concat_ws(" ", "tender", "generator", "block", group_file_name)
        ),
        "group_file_name": sanitize_file_name(group_file_name),
        "label": contract_label(),
    }


def build_slice_catalog(src: Sources) -> DataFrame:
    """List every slice with its settlement window and report names."""
    return project(
        build_slices(src),
        *SLICE_KEY,
        *SLICE_NAME_COLUMNS,
        window_from=format_compact_date("period_start"),
        window_to=format_compact_date("period_end"),
        months=size(months_within(*WINDOW_COLUMNS)),
        **report_name_columns(),
    )
