"""Build the regulator's definitive billing (what should have been billed) from its three source layouts.

Layout 1 has headers with node lines, layout 2 is flat with USD prices, and layout 3 uses IDs resolved
through a dictionary table. Each is assigned to slices and normalized to a common node-level schema.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame

from wattsettle.codes import DEFINITIVE_VERSION
from wattsettle.functions.columns import Expr, null
from wattsettle.functions.dates import month_parts, timestamp_ntz_literal
from wattsettle.functions.decimals import product, total
from wattsettle.functions.pricing import convert_price, implied_price, line_amount
from wattsettle.functions.text import composite_tag, fold, id_as_text, matches_any
from wattsettle.operators.assignment import (
    with_group,
    with_mapped_group,
    with_mentioned_contract,
)
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.lookups import node_names
from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.plans.prices import NODE_PRICE_KEY, node_quotes
from wattsettle.schemas import (
    HEADER_TEXT_COLUMNS,
    ID,
    LINK_KEY,
    MONEY,
    PRICE,
    SLICE_KEY,
    SLICE_MONTH_KEY,
    TEXT,
)
from wattsettle.sources.tables import Sources

ALL_LAYOUTS = (1, 2, 3)
OLDER_LAYOUTS = (1, 2)

# Per layout: the columns concatenated into the tag that a client maps to a group, and the column containing the block name.
TAG_PARTS = {
    1: (
        "distributor_code",
        "distributor_name",
        "generator_text",
        "supplier_name",
        "contract_code",
        "contract_text",
    ),
    2: ("distributor_code", "distributor_name", "generator_text", "contract_code"),
}
BLOCK_TEXT = {1: "contract_text", 2: "contract_code", 3: "contract_code"}

# Layouts 2 and 3 have no creation timestamp. A fixed default keeps results deterministic.
DEFAULT_RUN_TIME = datetime(2026, 1, 1)

HEADER_COLUMNS = (
    "header_id",
    "month",
    "month_text",
    "year",
    "month_no",
    *HEADER_TEXT_COLUMNS,
    "withdrawn_kwh",
    "withdrawn_kw",
    "zone",
)
LINE_COLUMNS = (
    "node_id",
    "node",
    "energy",
    "power",
    "energy_price",
    "energy_price_adj",
    "energy_total",
    "energy_total_adj",
    "power_price",
    "power_price_adj",
    "power_total",
    "power_total_adj",
)
_WITHDRAWAL = (
    "distributor_name",
    "generator_text",
    "contract_code",
    "point",
    "withdrawn_kwh",
    "withdrawn_kw",
)
_FLAT_WITHDRAWAL = (*SLICE_MONTH_KEY, "distributor_code", "zone", *_WITHDRAWAL)


def filter_definitive_version(df: DataFrame) -> DataFrame:
    """Filter layout 2 or 3 rows to the definitive price version."""
    return df.where(matches_any("price_version", DEFINITIVE_VERSION))


def assign_by_tag(src: Sources, df: DataFrame, layout: int) -> DataFrame:
    """Assign layout 1 or 2 rows to slices by composite tag, with one row per matching slice."""
    with_group_df = with_mapped_group(
        df, src.lookups, f"tag_v{layout}", composite_tag(*TAG_PARTS[layout])
    )
    return src.in_scope(
        with_mentioned_contract(
            with_group_df, src.contracts, BLOCK_TEXT[layout], src.blocks
        )
    )


def assigned_headers(src: Sources) -> DataFrame:
    """Return layout 1 headers, with one row per matching slice."""
    return assign_by_tag(src, src.billing_headers, 1)


def assigned_v1(src: Sources) -> DataFrame:
    """Join layout 1 node lines to their headers, with one row per line and matching slice."""
    return assigned_headers(src).join(src.billing_nodes, "header_id")


def assigned_v2(src: Sources) -> DataFrame:
    """Assign definitive layout 2 rows to every matching slice, preserving duplicates."""
    return assign_by_tag(src, filter_definitive_version(src.billing_v2), 2)


def contract_entries(src: Sources) -> DataFrame:
    """Return layout 3 dictionary entries, with one row per referenced contract."""
    return src.in_scope(
        with_mentioned_contract(
            src.billing_v3_dictionary, src.contracts, BLOCK_TEXT[3], src.blocks
        )
    )


def matched_entries(src: Sources) -> DataFrame:
    """Select the ``contract_entries`` columns that layout 3 needs, deduplicated to avoid join fan-out."""
    return project(
        contract_entries(src), *LINK_KEY, "contract_no", *_WITHDRAWAL
    ).distinct()


def assigned_v3(src: Sources) -> DataFrame:
    """Join definitive layout 3 rows to their dictionary entries, with one row per match and slice.

    Both sides scale with the market, so each is filtered to the relevant slices before the join.
    """
    entries_df = (
        matched_entries(src) if src.stored_entries is None else src.stored_entries
    )
    facts_df = with_group(
        filter_definitive_version(src.in_period(src.billing_v3)), src.lookups
    )
    # Leading with the point, the highest-cardinality join key column, makes the sort much cheaper.
    return src.in_chosen_slices(facts_df.join(entries_df, list(reversed(LINK_KEY))))


def with_factors(df: DataFrame, month_terms_df: DataFrame) -> DataFrame:
    """Add ``energy_factor`` and ``power_factor`` by exact month match; unmatched rows get nulls."""
    return join_lookup(
        df,
        project(month_terms_df, "month", "energy_factor", "power_factor"),
        "month",
        "left",
    )


def adjusted_totals() -> dict[str, Column]:
    """Return expressions that multiply a line's energy and power totals by the monthly factors."""
    return {
        "energy_total_adj": product("energy_total", "energy_factor", MONEY),
        "power_total_adj": product("power_total", "power_factor", MONEY),
    }


def with_flat_header(df: DataFrame) -> DataFrame:
    """Add the layout 1 header columns that are missing from layout 2 rows."""
    return extend(
        df,
        header_id=null(ID),
        contract_text=null(TEXT),
        code="point",
        supplier_name="generator_text",
    )


def _deduplicate_lines(
    src: Sources, df: DataFrame, layout_columns: Sequence[str], **price_exprs: Column
) -> DataFrame:
    """Deduplicate lines that have no ID by comparing their values. Redundant derived columns are added later."""
    measure_columns = (
        "energy",
        "power",
        "energy_total",
        "power_total",
        "energy_factor",
        "power_factor",
    )
    with_factors_df = with_factors(df, src.month_terms)
    return project(
        with_factors_df,
        *SLICE_MONTH_KEY,
        "group_name",
        *_WITHDRAWAL,
        *layout_columns,
        *measure_columns,
        **price_exprs,
    ).distinct()


def _lines_v1(src: Sources) -> DataFrame:
    return extend(
        with_factors(assigned_v1(src), src.month_terms),
        energy_price_adj=product("energy_price", "energy_factor", PRICE),
        power_price_adj=product("power_price", "power_factor", PRICE),
    )


def _lines_v2(src: Sources) -> DataFrame:
    lines = _deduplicate_lines(
        src,
        assigned_v2(src),
        ("distributor_code", "zone", "node"),
        energy_price=convert_price("energy_usd_mwh", "fx", per_mwh=True),
        energy_price_adj=convert_price(
            "energy_usd_mwh", "fx", per_mwh=True, factor="energy_factor"
        ),
        power_price=convert_price("power_usd_kw", "fx"),
        power_price_adj=convert_price("power_usd_kw", "fx", factor="power_factor"),
    )
    return extend(with_flat_header(lines), node_id=null(ID))


def _lines_v3(src: Sources) -> DataFrame:
    # By convention, only the unadjusted energy price is a unit price in this layout. The other
    # three are currency-converted amounts that appear in reports but are not used in any total.
    lines = _deduplicate_lines(
        src,
        assigned_v3(src),
        ("zone_id", "node_id"),
        energy_price=implied_price("energy_usd", "fx", "energy"),
        energy_price_adj=convert_price(
            "energy_usd", "fx", per_mwh=True, factor="energy_factor"
        ),
        power_price=convert_price("power_usd", "fx"),
        power_price_adj=convert_price("power_usd", "fx", factor="power_factor"),
    )
    return extend(
        join_lookup(lines, node_names(src.lookups), "node_id", "left"),
        header_id="-1L",
        contract_text="'-1'",
        code="point",
        distributor_code="distributor_name",
        supplier_name="generator_text",
        zone=id_as_text("zone_id"),
    )


def _select_billing_columns(lines: DataFrame, **derived_exprs: Expr) -> DataFrame:
    columns = (*SLICE_KEY, "group_name", *HEADER_COLUMNS, "created_at", *LINE_COLUMNS)
    return project(lines, *columns, **derived_exprs, **month_parts())


def billing_lines(
    src: Sources, layouts: Sequence[int], run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each slice's node lines for the given layouts, with prices and totals adjusted by the monthly factors.

    ``header_id`` differs by layout (stored ID, null, -1), so the union has no duplicates across
    layouts. A month published in two layouts keeps the lines from both.
    """

    def build_layout_lines(layout: int) -> DataFrame:
        lines = {1: _lines_v1, 2: _lines_v2, 3: _lines_v3}[layout](src)
        return (
            lines
            if layout == 1
            else extend(lines, created_at=timestamp_ntz_literal(run_time))
        )

    return _select_billing_columns(
        union_by_name(map(build_layout_lines, layouts)), **adjusted_totals()
    )


def definitive_billing(
    src: Sources, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return node lines from all layouts within each slice's window."""
    return billing_lines(src.in_windows, ALL_LAYOUTS, run_time)


def definitive_withdrawals_lv(src: Sources) -> DataFrame:
    """Return low-voltage withdrawals per slice and point from layouts 1 and 2.

    Withdrawals repeat on every node line, so they are read at header level to avoid double counting.
    """
    v2_withdrawals_df = project(assigned_v2(src), *_FLAT_WITHDRAWAL).distinct()
    return project(
        union_by_name([assigned_headers(src), with_flat_header(v2_withdrawals_df)]),
        *SLICE_KEY,
        *HEADER_COLUMNS,
        **month_parts(),
    )


def energy_at_both_voltages(src: Sources) -> DataFrame:
    """Compute partial sums of ``definitive_hv_kwh`` and ``definitive_lv_kwh`` by slice and month, in one scan per table.

    Node lines are aggregated per withdrawal so its low-voltage energy is counted once. Layout 3 contributes no low-voltage energy.
    """
    header_energy_df = summarize(src.billing_nodes, "header_id", energy=total("energy"))
    layout_dfs = [
        assigned_headers(src).join(header_energy_df, "header_id", "left"),
        summarize(_lines_v2(src), *_FLAT_WITHDRAWAL, energy=total("energy")),
        project(_lines_v3(src), *SLICE_MONTH_KEY, "energy"),
    ]
    return project(
        union_by_name(layout_dfs),
        *SLICE_MONTH_KEY,
        definitive_hv_kwh="energy",
        definitive_lv_kwh="withdrawn_kwh",
    )


def quoted_lines(src: Sources) -> DataFrame:
    """Left join each slice's layout 1 lines to every distinct quote for their node; unmatched lines get null prices."""
    lines = extend(
        assigned_v1(src).drop("energy_price", "power_price"), node_key=fold("node")
    )
    return lines.join(node_quotes(src), NODE_PRICE_KEY, "left")


def estimated_billing(src: Sources) -> DataFrame:
    """Estimate missing invoices by valuing layout 1 quantities at in-force prices.

    In-force prices are already adjusted, so each ``_adj`` column equals its base column.
    """
    valued_df = extend(
        quoted_lines(src),
        energy_total=line_amount("energy", "energy_price"),
        power_total=line_amount("power", "power_price"),
    )
    base_columns = ("energy_price", "energy_total", "power_price", "power_total")
    return _select_billing_columns(
        valued_df, **{f"{name}_adj": name for name in base_columns}
    )
