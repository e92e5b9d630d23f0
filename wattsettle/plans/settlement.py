"""Core resettlement plans: compare billed and definitive amounts per slice and month, and apply interest.

``difference`` is definitive minus billed, so a positive value is owed by the distributor to the generator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from wattsettle.codes import Sheets
from wattsettle.functions.columns import Expr, first_matching_case
from wattsettle.functions.decimals import (
    add_known,
    subtract_amounts,
    sum_aggregates,
    zero_if_null,
)
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.plans import billing, invoices, metering
from wattsettle.plans.interest import InterestRule, simple_interest, with_interest
from wattsettle.plans.slices import calendar_months, build_slices, window_months
from wattsettle.schemas import SLICE_KEY, SLICE_MONTH_KEY, TOTAL
from wattsettle.sources.tables import Sources

STATEMENT_AMOUNTS = ("billed", "definitive", "difference", "interest", "total")
STATEMENT_COLUMNS = (
    "month",
    "billed",
    "definitive",
    "difference",
    "decree",
    "due_date",
    "payment_date",
    "interest_days",
    "interest_factor",
    "interest",
    "total",
)
MONTHLY_COLUMNS = (
    "billed_kwh",
    "billed_kw",
    "billed_energy",
    "billed_power",
    "billed",
    "definitive_kwh",
    "definitive_kw",
    "definitive_energy",
    "definitive_power",
    "definitive",
)
_MEASURES = ("kwh", "kw", "energy", "power")
SIDE_MEASURE_COLUMNS = tuple(
    f"{side}_{measure}" for side in ("billed", "definitive") for measure in _MEASURES
)


def select_measures(rows: DataFrame, **columns: Expr) -> DataFrame:
    """Select the slice key, month and given measures from detail rows, as input for ``sum_onto_spine``."""
    return project(rows, *SLICE_MONTH_KEY, **columns)


def aggregate_by_slice(
    src: Sources, monthly_df: DataFrame, *columns: str, **derived_columns: Expr
) -> DataFrame:
    """Sum the given columns across months, returning one row per slice, including slices with no months."""
    return sum_onto_spine(
        build_slices(src).select(*SLICE_KEY),
        project(monthly_df, *SLICE_KEY, *columns, **derived_columns),
    )


def invoiced_amount() -> Column:
    """Return the amount of an issued invoice line. Each line is for either energy or power."""
    return coalesce("energy_amount", "power_amount")


def adjusted_amount() -> Column:
    """Return the combined energy and power amount of a definitive or estimated billing line."""
    return add_known("energy_total_adj", "power_total_adj")


def with_difference(monthly_df: DataFrame) -> DataFrame:
    """Add ``difference``, computed as ``definitive`` minus ``billed``."""
    return extend(monthly_df, difference=subtract_amounts("definitive", "billed"))


def _select_side_measures(rows: DataFrame, side: str, *exprs: Expr) -> DataFrame:
    return select_measures(
        rows,
        **{
            f"{side}_{measure}": expr
            for measure, expr in zip(_MEASURES, exprs, strict=True)
        },
    )


def select_invoiced_measures(issued_df: DataFrame, side: str = "billed") -> DataFrame:
    """Select the quantities and amounts of issued invoice lines, prefixed with ``side``."""
    return _select_side_measures(
        issued_df, side, "energy", "power", "energy_amount", "power_amount"
    )


def select_published_measures(
    lines_df: DataFrame, side: str = "definitive"
) -> DataFrame:
    """Select the quantities and amounts of definitive or estimated billing lines, prefixed with ``side``."""
    return _select_side_measures(
        lines_df, side, "energy", "power", "energy_total_adj", "power_total_adj"
    )


def with_side_totals(sums_df: DataFrame) -> DataFrame:
    """Derive ``MONTHLY_COLUMNS`` and ``difference`` from monthly sums of ``SIDE_MEASURE_COLUMNS``."""
    side_totals = {
        side: f"CAST({side}_energy + {side}_power AS {TOTAL})"
        for side in ("billed", "definitive")
    }
    return with_difference(
        project(
            sums_df, *SLICE_MONTH_KEY, *MONTHLY_COLUMNS, *sums_df.columns, **side_totals
        )
    )


def compare_billing_lines(
    months_df: DataFrame,
    issued_df: DataFrame,
    published_df: DataFrame,
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Compute ``MONTHLY_COLUMNS``, ``difference`` and the sums of any ``extra_dfs`` for each row of ``months_df``."""
    return with_side_totals(
        sum_onto_spine(
            months_df,
            select_invoiced_measures(issued_df),
            select_published_measures(published_df),
            *extra_dfs,
        )
    )


def monthly_resettlement(src: Sources) -> DataFrame:
    """Compute how much each slice was over- or under-billed in each month of its settlement window."""
    return compare_billing_lines(
        window_months(src),
        invoices.issued_invoices(src),
        billing.definitive_billing(src),
    )


def compute_monthly_differences(src: Sources) -> DataFrame:
    """Compute only ``billed``, ``definitive`` and ``difference``, with fewer sums than ``monthly_resettlement``."""
    billed_df = select_measures(invoices.issued_invoices(src), billed=invoiced_amount())
    definitive_df = select_measures(
        billing.definitive_billing(src), definitive=adjusted_amount()
    )
    return with_difference(sum_onto_spine(window_months(src), billed_df, definitive_df))


def build_statement(
    src: Sources, monthly_df: DataFrame, rule: InterestRule = simple_interest
) -> DataFrame:
    """Build a statement from monthly differences, adding the price decree, interest and total due."""
    return project(
        with_interest(monthly_df, src.month_terms, rule), *SLICE_KEY, *STATEMENT_COLUMNS
    )


def contract_statement(src: Sources, rule: InterestRule = simple_interest) -> DataFrame:
    """Build the statement of each slice, with one row per month of its settlement window."""
    return build_statement(src, compute_monthly_differences(src), rule)


def _select_source_amounts(rows: DataFrame, amounts: dict[str, Expr]) -> DataFrame:
    """Select an amount column per source, plus a row count that shows whether the source has data for the month."""
    return select_measures(
        rows, **amounts, **{f"{source}_rows": "1" for source in amounts}
    )


def _first_available_source(side: str, sources: Sequence[str]) -> dict[str, Column]:
    """Return the name and amount of the first source that has rows, even if all its amounts are null."""
    has_rows = {source: F.expr(f"{source}_rows > 0") for source in sources}
    amount = coalesce(
        *[when(condition, col(source)) for source, condition in has_rows.items()]
    )
    return {
        f"{side}_source": first_matching_case(has_rows, Sheets.NO_DATA),
        side: zero_if_null(amount),
    }


def compare_history(
    months_df: DataFrame,
    issued_df: DataFrame,
    estimated_df: DataFrame,
    definitive_df: DataFrame,
) -> DataFrame:
    """Compare billed and definitive amounts over ``months_df``, falling back to estimates for uninvoiced months."""
    sums_df = sum_onto_spine(
        months_df,
        _select_source_amounts(issued_df, {Sheets.ISSUED: invoiced_amount()}),
        _select_source_amounts(estimated_df, {Sheets.ESTIMATED: adjusted_amount()}),
        select_measures(definitive_df, definitive=adjusted_amount()),
    )
    billed_columns = _first_available_source(
        "billed", [Sheets.ISSUED, Sheets.ESTIMATED]
    )
    return with_difference(
        project(sums_df, *SLICE_MONTH_KEY, "definitive", **billed_columns)
    )


def compare_history_detailed(
    months_df: DataFrame,
    issued_df: DataFrame,
    estimated_df: DataFrame,
    definitive_df: DataFrame,
) -> DataFrame:
    """Like ``compare_history``, with all ``MONTHLY_COLUMNS``. A side's quantities and amount use the same rows."""
    sums_df = sum_onto_spine(
        months_df,
        extend(select_invoiced_measures(issued_df, "issued"), issued_rows="1"),
        extend(
            select_published_measures(estimated_df, "estimated"), estimated_rows="1"
        ),
        select_published_measures(definitive_df),
    )
    billed_columns = {
        f"billed_{measure}": f"if(issued_rows > 0, issued_{measure}, estimated_{measure})"
        for measure in _MEASURES
    }
    has_rows = {
        Sheets.ISSUED: "issued_rows > 0",
        Sheets.ESTIMATED: "estimated_rows > 0",
    }
    source = first_matching_case(has_rows, Sheets.NO_DATA)
    return with_side_totals(
        project(
            sums_df,
            *SLICE_MONTH_KEY,
            *SIDE_MEASURE_COLUMNS,
            **billed_columns,
            billed_source=source,
        )
    )


def history_resettlement(src: Sources) -> DataFrame:
    """Compute the resettlement for every calendar month from legacy invoices and the two older billing layouts."""
    monthly_df = compare_history(
        calendar_months(src),
        invoices.issued_invoices_legacy(src),
        billing.estimated_billing(src),
        billing.billing_lines(src, billing.OLDER_LAYOUTS),
    )
    return project(
        with_interest(monthly_df, src.month_terms),
        *SLICE_MONTH_KEY,
        "billed_source",
        *STATEMENT_AMOUNTS,
    )


def compare_metering(
    months_df: DataFrame, priced_df: DataFrame, **counts: Expr
) -> DataFrame:
    """Compare metering at prices in force (billed) and at resettled prices (definitive) over ``months_df``."""
    return with_difference(
        sum_onto_spine(
            months_df,
            select_measures(
                priced_df, billed="v_total", definitive="r_total", **counts
            ),
        )
    )


def compare_metering_detailed(months_df: DataFrame, priced_df: DataFrame) -> DataFrame:
    """Like ``compare_metering``, pivoted on ``measure`` into ``MONTHLY_COLUMNS``. Both sides share the quantities."""
    measure_columns = {}
    for measure, unit in ((metering.ENERGY, "kwh"), (metering.POWER, "kw")):
        for side, amount_column in (("billed", "v_total"), ("definitive", "r_total")):
            measure_columns[f"{side}_{unit}"] = (
                f"if(measure = '{measure}', allocated, NULL)"
            )
            measure_columns[f"{side}_{measure}"] = (
                f"if(measure = '{measure}', {amount_column}, NULL)"
            )
    return with_side_totals(
        sum_onto_spine(months_df, select_measures(priced_df, **measure_columns))
    )


def metered_resettlement(src: Sources) -> DataFrame:
    """Compute an alternative resettlement for every calendar month, using only the grid operator's metering."""
    monthly_df = compare_metering(
        calendar_months(src),
        metering.metered_values(src, metering.ENERGY, metering.POWER),
        unpriced_rows="if(v_total IS NULL OR r_total IS NULL, valued_rows, 0)",
    )
    return project(
        with_interest(monthly_df, src.month_terms),
        *SLICE_MONTH_KEY,
        *STATEMENT_AMOUNTS,
        "unpriced_rows",
    )


def resettlement_gap(src: Sources) -> DataFrame:
    """Reconcile each slice's billing and metered resettlements over its window, and find the largest monthly gap."""
    billing_df = select_measures(contract_statement(src), definitive_total="total")
    metering_df = select_measures(
        metered_resettlement(src.in_windows), metered_total="total"
    )
    monthly_df = billing_df.join(metering_df, list(SLICE_MONTH_KEY), "left")
    monthly_df = extend(
        monthly_df,
        gap=subtract_amounts("definitive_total", zero_if_null("metered_total")),
    )
    sum_exprs = sum_aggregates("definitive_total", "metered_total", "gap")
    largest_gap_expr = "min(struct(-abs(gap), month, gap)) FILTER (WHERE gap != 0)"
    slice_totals_df = summarize(
        union_by_name([monthly_df, build_slices(src).select(*SLICE_KEY)]),
        *SLICE_KEY,
        **sum_exprs,
        worst=largest_gap_expr,
    )
    return project(
        slice_totals_df,
        *SLICE_KEY,
        *sum_exprs,
        worst_month="worst.month",
        worst_gap="worst.gap",
    )


def best_available_resettlement(src: Sources) -> DataFrame:
    """Compute a provisional resettlement, using the highest-priority source with rows for each side and month."""
    src = src.in_windows
    sums_df = sum_onto_spine(
        window_months(src),
        _select_source_amounts(
            invoices.issued_invoices(src), {Sheets.ISSUED: invoiced_amount()}
        ),
        _select_source_amounts(
            billing.estimated_billing(src), {Sheets.ESTIMATED: adjusted_amount()}
        ),
        _select_source_amounts(
            billing.definitive_billing(src), {Sheets.DEFINITIVE: adjusted_amount()}
        ),
        _select_source_amounts(
            metering.metered_values(src, metering.ENERGY, metering.POWER),
            {
                Sheets.METERED_AS_BILLED: "v_total",
                Sheets.METERED_AS_DEFINITIVE: "r_total",
            },
        ),
    )
    billed_columns = _first_available_source(
        "billed", [Sheets.ISSUED, Sheets.ESTIMATED, Sheets.METERED_AS_BILLED]
    )
    definitive_columns = _first_available_source(
        "definitive", [Sheets.DEFINITIVE, Sheets.METERED_AS_DEFINITIVE]
    )
    return with_difference(
        select_measures(sums_df, **billed_columns, **definitive_columns)
    )


def data_availability(src: Sources) -> DataFrame:
    """Report which sources have rows for each slice and calendar month, and which one is used for each side."""
    headers_with_lines_df = src.billing_nodes.select("header_id").distinct()
    counts_df = sum_onto_spine(
        calendar_months(src),
        select_measures(
            invoices.assign_by_group_id(
                src, invoices.filter_by_feed(src.invoices, invoices.CURRENT)
            ),
            invoices="1",
        ),
        select_measures(
            billing.assigned_headers(src).join(headers_with_lines_df, "header_id"),
            estimate="1",
            definitive="1",
        ),
        select_measures(billing.assigned_v2(src), definitive="1"),
        select_measures(billing.assigned_v3(src), definitive="1"),
    )
    billed_conditions = {
        Sheets.ISSUED: "invoices > 0",
        Sheets.ESTIMATED: "estimate > 0",
    }
    return select_measures(
        counts_df,
        has_invoices="int(invoices > 0)",
        has_estimate="int(estimate > 0)",
        has_definitive="int(definitive > 0)",
        billed_source=first_matching_case(billed_conditions, Sheets.NO_DATA),
        definitive_source=first_matching_case(
            {Sheets.DEFINITIVE: "definitive > 0"}, Sheets.NO_DATA
        ),
    )
