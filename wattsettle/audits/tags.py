"""Audits for missing and ambiguous mappings from the regulator's billing tags to distributor groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattsettle.functions.decimals import total
from wattsettle.functions.text import composite_tag, fold
from wattsettle.operators.assignment import with_group, with_mentioned_contract
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.lookups import get_client_map, get_distributor_groups
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.operators.similarity import find_nearest_texts
from wattsettle.plans import billing
from wattsettle.plans.billing import BLOCK_TEXT, OLDER_LAYOUTS, TAG_PARTS
from wattsettle.schemas import LINK_KEY
from wattsettle.sources.tables import Sources

# A tag within this edit distance of a known tag is treated as a typo.
MAX_EDIT_DISTANCE = 2


def _aggregate_usage_by_tag(df: DataFrame, layout: int) -> DataFrame:
    """Aggregate row counts and energy per raw tag. The tag columns alone determine a row's assignment."""
    kwh = F.sum("withdrawn_kwh" if layout == 1 else "energy")
    month_aggs = {"first_month": "min(month)", "last_month": "max(month)"}
    return extend(
        summarize(df, *TAG_PARTS[layout], row_count="count(*)", kwh=kwh, **month_aggs),
        layout=lit(layout),
    )


def _get_known_tags(src: Sources, layout: int) -> DataFrame:
    tag_map = get_client_map(src.lookups, f"tag_v{layout}", "group_id")
    valid_mappings = join_lookup(
        tag_map, get_distributor_groups(src.lookups), "group_id", "left_semi"
    )
    return project(
        valid_mappings, "client_code", "group_id", layout=lit(layout), tag="label"
    )


def _get_unmapped_usage(src: Sources, layout: int) -> DataFrame:
    df = (
        src.billing_headers
        if layout == 1
        else billing.filter_definitive_version(src.billing_v2)
    )
    usage = extend(
        _aggregate_usage_by_tag(df, layout), tag=fold(composite_tag(*TAG_PARTS[layout]))
    )
    contract_usage = with_mentioned_contract(
        usage, src.contracts, BLOCK_TEXT[layout], src.blocks
    )
    unmapped = join_lookup(
        contract_usage,
        _get_known_tags(src, layout),
        ["client_code", "tag"],
        "left_anti",
    )
    return project(unmapped, "client_code", *usage.columns).distinct()


def unmapped_tags(src: Sources) -> DataFrame:
    """Find unmapped tags on billing rows that reference a client's contract, with the energy dropped as a result."""
    return summarize(
        union_by_name(_get_unmapped_usage(src, layout) for layout in OLDER_LAYOUTS),
        "client_code",
        "layout",
        "tag",
        row_count="sum(row_count)",
        kwh=total("kwh"),
        first_month="min(first_month)",
        last_month="max(last_month)",
    )


def tag_suggestions(src: Sources) -> DataFrame:
    """For each unmapped tag, suggest the group of the client's closest mapped tag within ``MAX_EDIT_DISTANCE``."""
    keys = ("client_code", "layout")
    unmapped = project(where_not_null(unmapped_tags(src), "tag"), *keys, text="tag")
    known = union_by_name(_get_known_tags(src, layout) for layout in OLDER_LAYOUTS)
    matches = find_nearest_texts(
        unmapped,
        project(known, *keys, known_text="tag", value="group_id"),
        keys,
        MAX_EDIT_DISTANCE,
    )
    return project(
        matches,
        *keys,
        tag="text",
        known_tag="known_text",
        group_id="value",
        distance="distance",
    )


def _get_claims_by_tag(src: Sources, df: DataFrame, layout: int) -> DataFrame:
    assigned = billing.assign_by_tag(src, _aggregate_usage_by_tag(df, layout), layout)
    claims_expr = "collect_set(struct(contract_no, group_id))"
    return summarize(
        assigned, "layout", *TAG_PARTS[layout], "row_count", "kwh", claims=claims_expr
    )


def _get_claims_by_dictionary(src: Sources) -> DataFrame:
    contract_sets = summarize(
        billing.contract_entries(src),
        *LINK_KEY,
        contracts="sort_array(collect_set(contract_no))",
    )
    facts = with_group(billing.filter_definitive_version(src.billing_v3), src.lookups)
    overlapping = facts.join(
        contract_sets.where("size(contracts) > 1"), list(LINK_KEY)
    ).distinct()
    usage = summarize(
        overlapping, "group_id", "contracts", row_count="count(*)", kwh="sum(energy)"
    )
    return extend(
        usage,
        layout="3",
        claims="transform(contracts, number -> struct(number AS contract_no, group_id))",
    )


def slice_overlaps(src: Sources) -> DataFrame:
    """Find pairs of slices that match the same definitive billing rows, by layout.

    Rows are pre-aggregated by their set of matching slices. Pairs are generated within those few sets,
    whose size is bounded by the number of slices, which avoids a row-level self-join.
    """
    usage = union_by_name(
        [
            _get_claims_by_tag(src, src.billing_headers, 1),
            _get_claims_by_tag(
                src, billing.filter_definitive_version(src.billing_v2).distinct(), 2
            ),
            _get_claims_by_dictionary(src),
        ]
    )
    exploded = project(
        usage.where("size(claims) > 1"),
        "layout",
        "row_count",
        "kwh",
        "claims",
        a="explode(claims)",
    )
    pairs = extend(exploded, b="explode(filter(claims, other -> other > a))")
    pair_cols = {
        f"{column}_{side}": f"{side}.{column}"
        for side in "ab"
        for column in ("contract_no", "group_id")
    }
    return summarize(
        extend(pairs, **pair_cols),
        "layout",
        *pair_cols,
        shared_rows="sum(row_count)",
        kwh=total("kwh"),
    )
