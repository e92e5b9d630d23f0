"""Assign the grid operator's metering data to slices and value it at both price sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wattsettle.functions.decimals import product
from wattsettle.functions.pricing import line_amount, prorated_withdrawal
from wattsettle.operators.assignment import with_contract, with_named_group
from wattsettle.operators.bundles import bundle
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans.prices import (
    PREFIXES,
    SUBSTATION_JOIN_KEY,
    counted_price_combinations,
    price_combinations,
    with_substation_keys,
)
from wattsettle.schemas import PRICE, SLICE_KEY, SLICE_MONTH_KEY
from wattsettle.sources.tables import Sources

ENERGY = "energy"
POWER = "power"

# Natural key of an energy reading, which is repeated for every contract that shares it.
READING = ("meter_key", "month", "shift")

# Sort order for a slice's valued energy in reports.
REPORT_ORDER = ("month", "generator_text", "owner", "point", "node_hv", "source_block")

# The grid operator's record type for low-voltage consumption.
LOW_VOLTAGE_RECORD = "R_G"

_READING_COLUMNS = (
    "line_no",
    "month",
    "generator_text",
    "owner",
    "shift",
    "distributor_name",
    "meter_key",
    "point",
    "point_lv",
    "node_hv",
    "source_block",
    "reading",
    "lv_hv_factor",
    "reading_hv",
    "increment",
    "block_quantity",
    "day_scaling",
    "denominator",
    "share",
    "allocated",
)
_ENERGY_ONLY = ("meter_key", "point", "increment", "day_scaling")
_PRICE_COLUMNS = (
    "decree",
    "linked_decree",
    "tender_decree",
    "node",
    "offer_usd_mwh",
    "indexation",
    "energy_usd_mwh",
    "fx",
    "energy_factor",
    "ref_energy_price",
    "energy_node_factor",
    "energy_price",
    "power_usd_kw",
    "power_factor",
    "ref_power_price",
    "power_node_factor",
    "power_price",
)
_PRICE_BUNDLE = "price_row"
_LOW_VOLTAGE_COLUMNS = (
    "month",
    "generator_text",
    "owner",
    "shift",
    "distributor_name",
    "meter_key",
    "point",
    "point_lv",
    "source_block",
    "increment",
)


def filter_by_measure(metered_df: DataFrame, *measures: str) -> DataFrame:
    """Filter metered rows to the given measures."""
    return metered_df.where(col("measure").isin(*measures))


def withdrawn_per_reading(metered_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the ``kwh`` withdrawn per energy reading, deduplicated across contracts by keeping the largest withdrawal."""
    grouping_keys = (*extra_keys, *READING)
    return summarize(
        where_not_null(
            filter_by_measure(metered_df, ENERGY), *grouping_keys, "reading"
        ),
        *grouping_keys,
        kwh="-min(reading)",
    )


def assigned_metering(src: Sources, *measures: str) -> DataFrame:
    """Assign metered rows to every matching slice, preserving duplicates."""
    with_group_df = with_named_group(
        filter_by_measure(src.metered, *measures), src.lookups, "distributor_name"
    )
    return src.in_scope(with_contract(with_group_df, src.contracts, "alias_metered"))


def with_prices(readings_df: DataFrame, combinations_df: DataFrame) -> DataFrame:
    """Left join metered rows to every price combination for their substation; unmatched rows get null prices."""
    return with_substation_keys(readings_df).join(
        combinations_df, SUBSTATION_JOIN_KEY, "left"
    )


def _full_prices(src: Sources) -> DataFrame:
    indexed_power_price = product("v_power_usd_kw", "v_indexation", PRICE)
    return extend(
        price_combinations(src, _PRICE_COLUMNS), v_power_usd_indexed=indexed_power_price
    )


def bundled_prices(src: Sources) -> DataFrame:
    """Return the price combinations ``metered_valued`` needs for either measure, with each price row bundled into one column."""
    prices_df = _full_prices(src)
    prefixes = PREFIXES.values()
    unit_price_columns = [
        f"{prefix}{measure}_price" for prefix in prefixes for measure in (ENERGY, POWER)
    ]
    bundle_columns = [
        bundle(
            prices_df,
            [prefix + name for name in _PRICE_COLUMNS],
            prefix + _PRICE_BUNDLE,
        )
        for prefix in prefixes
    ]
    return prices_df.select(
        *SUBSTATION_JOIN_KEY,
        *unit_price_columns,
        "v_power_usd_indexed",
        *bundle_columns,
    )


def metered_valued(
    src: Sources, measure: str, bundled_df: DataFrame | None = None
) -> DataFrame:
    """Value the metered rows of one measure at both price sets, including the full price details.

    This is the audit detail, so it is not aggregated: each row appears once per matching price combination.
    If ``bundled_df`` (from ``bundled_prices``) is given, each price set's bundle replaces its individual columns.
    """
    prices_df, price_columns = (
        (_full_prices(src), _PRICE_COLUMNS)
        if bundled_df is None
        else (bundled_df, [_PRICE_BUNDLE])
    )
    reading_columns = [
        name
        for name in _READING_COLUMNS
        if measure == ENERGY or name not in _ENERGY_ONLY
    ]
    in_force_columns = [
        f"v_{name}" for name in (*price_columns, "total", "power_usd_indexed")
    ]
    resettled_columns = [f"r_{name}" for name in (*price_columns, "total")]
    return project(
        with_prices(assigned_metering(src, measure), prices_df),
        *SLICE_KEY,
        *reading_columns,
        *in_force_columns,
        *resettled_columns,
        v_total=line_amount("allocated", f"v_{measure}_price"),
        r_total=line_amount("allocated", f"r_{measure}_price"),
    )


def _metered_amount(prefix: str, measures: Sequence[str]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{measure}' THEN {prefix}{measure}_price" for measure in measures
    )
    return line_amount("allocated", f"CASE measure {when_clauses} END")


def metered_values(src: Sources, *measures: str) -> DataFrame:
    """Return a narrow DataFrame with the same totals as ``metered_valued``, for multiple measures in one scan.

    Duplicate price rows are pre-aggregated into counts before the join. Each output row represents ``valued_rows``
    detail rows, and its ``allocated``, ``v_total`` and ``r_total`` are already multiplied by that count.
    """
    prices_df = counted_price_combinations(
        src, [f"{measure}_price" for measure in measures]
    )
    row_count = expr("coalesce(copies, 1)")
    return project(
        with_prices(assigned_metering(src, *measures), prices_df),
        *SLICE_MONTH_KEY,
        "measure",
        "point_lv",
        valued_rows=row_count,
        allocated=col("allocated") * row_count,
        v_total=_metered_amount("v_", measures) * row_count,
        r_total=_metered_amount("r_", measures) * row_count,
    )


def metered_energy_lv(src: Sources, prorate: bool = True) -> DataFrame:
    """Return each slice's distinct low-voltage readings, with withdrawals as positive values.

    If ``prorate`` is false, the contract's ``share`` and ``consumption_kwh`` are omitted, and readings
    that differ only in those columns are deduplicated.
    """
    columns = (*_LOW_VOLTAGE_COLUMNS, "share") if prorate else _LOW_VOLTAGE_COLUMNS
    quantity_exprs = {"reading_kwh": -col("reading")}
    if prorate:
        quantity_exprs["consumption_kwh"] = prorated_withdrawal("reading", "share")
    readings_df = project(
        assigned_metering(src, ENERGY), *SLICE_KEY, *columns, "reading"
    ).distinct()
    readings_df = extend(readings_df, record_type=lit(LOW_VOLTAGE_RECORD))
    return project(readings_df, *SLICE_KEY, "record_type", *columns, **quantity_exprs)


def energy_at_both_voltages(src: Sources) -> DataFrame:
    """Compute the ``allocated`` energy of ``metered_values`` and the consumption of ``metered_energy_lv`` in one scan."""
    priced_df = with_prices(
        assigned_metering(src, ENERGY), counted_price_combinations(src, [])
    )
    reading_key = (*SLICE_KEY, *_LOW_VOLTAGE_COLUMNS, "share", "reading")
    readings_df = summarize(
        priced_df, *reading_key, metered_hv_kwh="sum(allocated * coalesce(copies, 1))"
    )
    return project(
        readings_df,
        *SLICE_MONTH_KEY,
        "metered_hv_kwh",
        metered_lv_kwh=prorated_withdrawal("reading", "share"),
    )
