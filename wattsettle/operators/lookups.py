"""Deduplicated, join-ready mappings extracted from the combined ``lookups`` table.

Labels are normalized with ``fold``. Every result is a subset of ``lookups``, so it is no larger than that table.
"""

from pyspark.sql import DataFrame

from wattsettle.codes import ENERGY_CLASS, EXCLUDED_GROUPS, POWER_CLASS
from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.text import fold, matches_any
from wattsettle.operators.joins import is_broadcastable
from wattsettle.operators.relational import project, summarize


def _get_lookup_entries(
    lookups: DataFrame, kind: str, required_col: str = "label"
) -> DataFrame:
    """Return the entries of one ``kind``. A broadcastable table is coalesced so that grouping needs no shuffle."""
    entries = lookups.where(
        f"kind = '{kind}' AND label IS NOT NULL AND {required_col} IS NOT NULL"
    )
    return entries.coalesce(1) if is_broadcastable(lookups) else entries


def get_distributor_groups(lookups: DataFrame) -> DataFrame:
    """Return ``group_id`` and ``group_name`` per distributor group, using the minimum name if there are several."""
    return summarize(
        _get_lookup_entries(lookups, "group", "group_id"),
        "group_id",
        group_name="min(label)",
    )


def drop_excluded_groups(rows: DataFrame) -> DataFrame:
    """Keep the rows whose ``group_id`` is non-null and not excluded from resettlement."""
    return rows.where(f"group_id NOT IN {EXCLUDED_GROUPS}")


def settled_groups(lookups: DataFrame) -> DataFrame:
    """Return the groups included in the resettlement."""
    return drop_excluded_groups(get_distributor_groups(lookups))


def node_names(lookups: DataFrame) -> DataFrame:
    """Return ``node_id`` and ``node`` per national grid node, using the minimum name if there are several."""
    return summarize(
        _get_lookup_entries(lookups, "node", "node_id"), "node_id", node="min(label)"
    )


def concept_classes(lookups: DataFrame) -> DataFrame:
    """Return ``label`` and ``concept_class`` of the invoice concepts; the class is null unless energy or power."""
    canonical_class = first_matching_case(
        {
            name: matches_any("concept_class", name)
            for name in (ENERGY_CLASS, POWER_CLASS)
        }
    )
    return project(
        _get_lookup_entries(lookups, "concept"),
        label=fold("label"),
        concept_class=canonical_class,
    ).distinct()


def get_client_map(lookups: DataFrame, kind: str, value_col: str) -> DataFrame:
    """Return ``client_code``, ``value_col`` and ``label`` of a per-client mapping. A label may have several values."""
    return project(
        _get_lookup_entries(lookups, kind),
        "client_code",
        value_col,
        label=fold("label"),
    ).distinct()
