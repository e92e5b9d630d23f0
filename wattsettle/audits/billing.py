"""Market-wide consistency checks on the regulator's billing data."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit

from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.decimals import add_known, total
from wattsettle.functions.text import fold_columns
from wattsettle.operators.joins import join_summary
from wattsettle.operators.relational import (
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.billing import ALL_LAYOUTS, filter_definitive_version
from wattsettle.schemas import LINK_KEY, TOTAL
from wattsettle.sources.tables import Sources

# Maximum relative difference between low-voltage and node energy attributable to grid losses.
BALANCE_TOLERANCE = Decimal("0.1")


def find_layout_overlaps(src: Sources) -> DataFrame:
    """Find withdrawals published in multiple layouts, which the unified billing counts once per layout."""
    key_cols = ("month", "contract_code", "point")
    billed_keys_df = (
        filter_definitive_version(src.billing_v3).select(*LINK_KEY).distinct()
    )
    billing_by_layout = {
        1: src.billing_headers,
        2: filter_definitive_version(src.billing_v2),
        3: join_summary(
            src.billing_v3_dictionary, billed_keys_df, LINK_KEY, "left_semi"
        ),
    }
    withdrawals_df = union_by_name(
        project(
            where_not_null(df, *key_cols),
            "month",
            "withdrawn_kwh",
            **fold_columns(*key_cols[1:]),
            layout=lit(layout),
        )
        for layout, df in billing_by_layout.items()
    )
    layouts_present = concat_ws(
        ",",
        *[expr(f"max(if(layout = {layout}, layout, NULL))") for layout in ALL_LAYOUTS],
    )
    max_kwh_aggs = {
        f"kwh_v{layout}": f"max(if(layout = {layout}, withdrawn_kwh, NULL))"
        for layout in ALL_LAYOUTS
    }
    return summarize(
        withdrawals_df, *key_cols, layouts=layouts_present, **max_kwh_aggs
    ).where("contains(layouts, ',')")


def check_header_node_balance(src: Sources) -> DataFrame:
    """Find layout 1 headers whose node lines are missing or do not reconcile, and lines without a header."""
    headers_df = project(
        src.billing_headers, "header_id", "month", "withdrawn_kwh", is_line="false"
    )
    lines_df = project(src.billing_nodes, "header_id", "energy", is_line="true")
    header_totals_df = summarize(
        union_by_name([headers_df, lines_df]),
        "header_id",
        month="max(month)",
        only_lines="min(is_line)",
        node_lines="count_if(is_line)",
        withdrawn_kwh="max(withdrawn_kwh)",
        node_kwh=F.sum("energy").cast(TOTAL),
    )
    finding_conditions = {
        "no_header": "only_lines",
        "no_lines": "node_lines = 0",
        "no_quantity": "withdrawn_kwh IS NULL OR node_kwh IS NULL",
        "unbalanced": f"abs(node_kwh - withdrawn_kwh) > {BALANCE_TOLERANCE} * abs(withdrawn_kwh)",
    }
    output_cols = (
        "header_id",
        "month",
        "finding",
        "node_lines",
        "withdrawn_kwh",
        "node_kwh",
    )
    return where_not_null(
        project(
            header_totals_df,
            *output_cols,
            finding=first_matching_case(finding_conditions),
        ),
        "finding",
    )


def check_dictionary_coverage(src: Sources) -> DataFrame:
    """Find layout 3 keys whose billing rows the dictionary join would drop (no entry) or duplicate (multiple entries)."""
    amount = add_known("energy_total", "power_total")
    facts_df = project(
        src.billing_v3.distinct(), *LINK_KEY, is_fact="true", amount=amount
    )
    entries_df = project(
        where_not_null(src.billing_v3_dictionary, *LINK_KEY).distinct(),
        *LINK_KEY,
        is_fact="false",
    )
    aggs = {
        "entries": "count_if(NOT is_fact)",
        "fact_rows": "count_if(is_fact)",
        "amount": total("amount"),
    }
    invalid_keys_df = summarize(
        union_by_name([facts_df, entries_df]), *LINK_KEY, **aggs
    ).where("fact_rows > 0 AND entries != 1")
    return project(
        invalid_keys_df,
        *LINK_KEY,
        "finding",
        *aggs,
        finding="if(entries = 0, 'missing', 'ambiguous')",
    )
