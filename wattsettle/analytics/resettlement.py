"""Resettlement rollups, variance analysis and changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_count,
    col,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    try_element_at,
    when,
)

from wattsettle.functions.decimals import (
    subtract_amounts,
    total,
    sum_aggregates,
    wide_share,
    wide_total,
    zero_if_null,
)
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans import billing, invoices, metering, settlement
from wattsettle.plans.interest import with_terms
from wattsettle.plans.slices import CONTRACT_NAME_COLUMNS, with_slice_attributes
from wattsettle.schemas import SLICE_KEY, SLICE_MONTH_KEY, TOTAL
from wattsettle.sources.tables import Sources

TOP_POINTS = 10


def build_resettlement_rollup(src: Sources) -> DataFrame:
    """Roll up totals by client, tender, generator and block, with a subtotal at each ``depth``.

    Receivable and payable slices are also summed separately because they are not netted in payment.
    """
    amount_cols = ("difference", "interest", "total")
    slice_totals_df = with_slice_attributes(
        src,
        settlement.aggregate_by_slice(
            src, settlement.contract_statement(src), *amount_cols
        ),
    )
    aggs = {
        "slices": F.count("*"),
        **sum_aggregates(*amount_cols),
        "receivable": total("greatest(total, 0)"),
        "payable": total("least(total, 0)"),
    }
    depth = len(CONTRACT_NAME_COLUMNS) - bit_count(grouping_id())
    rollup_df = (
        slice_totals_df.rollup(*CONTRACT_NAME_COLUMNS)
        .agg(depth, *aggs.values())
        .toDF(*CONTRACT_NAME_COLUMNS, "depth", *aggs)
    )
    return project(rollup_df, "depth", *CONTRACT_NAME_COLUMNS, *aggs)


def build_payment_schedule(src: Sources) -> DataFrame:
    """Compute each distributor group's net payment to or refund from each client, per payment date."""
    due_df = with_slice_attributes(
        src, settlement.contract_statement(src).where("total != 0")
    )
    return summarize(
        due_df,
        "client_code",
        "group_id",
        "group_name",
        "payment_date",
        first_month="min(month)",
        last_month="max(month)",
        **sum_aggregates("difference", "interest", "total"),
    )


def compute_price_volume_variance(monthly_df: DataFrame) -> DataFrame:
    """Decompose each monthly difference into volume and price effects for energy and power.

    The volume effect values the change in quantity at the average billed price, in whole pesos. The
    price effect is the residual, so the four effects sum exactly to the difference.
    """
    effects = {}
    for measure, unit in (("energy", "kwh"), ("power", "kw")):
        amount_delta = subtract_amounts(f"definitive_{measure}", f"billed_{measure}")
        billed_qty = col(f"billed_{unit}")
        delta_at_billed_price = wide_share(
            col(f"billed_{measure}"),
            subtract_amounts(f"definitive_{unit}", billed_qty),
            billed_qty,
        )
        volume_effect = when(billed_qty > 0, delta_at_billed_price).otherwise(
            amount_delta
        )
        effects |= {
            f"{measure}_volume_effect": volume_effect,
            f"{measure}_price_effect": subtract_amounts(amount_delta, volume_effect),
        }
    return project(monthly_df, *SLICE_MONTH_KEY, *effects, "difference", **effects)


def compute_carried_balance(
    monthly_df: DataFrame, month_terms_df: DataFrame
) -> DataFrame:
    """Compute each slice's running balance of monthly differences with compound interest.

    Interest is rounded before it is carried forward, so a cumulative product would give different results.
    Instead, each slice's months are collected into an array, bounded by its resettlement window, and reduced in order.
    """

    def append_balance(balances: Column, entry: Column) -> Column:
        opening = zero_if_null(try_element_at(balances, lit(-1))["closing"])
        interest = zero_if_null(wide_total(opening, entry["rate"]))
        closing = (opening + interest + entry["difference"]).cast(TOTAL)
        balance = struct(
            entry["month"], opening, interest, entry["difference"], closing
        ).cast(balance_schema)
        return array_append(balances, balance)

    balance_schema = f"struct<month: date, opening: {TOTAL}, interest: {TOTAL}, difference: {TOTAL}, closing: {TOTAL}>"
    with_rate_df = extend(
        with_terms(monthly_df, month_terms_df), rate="daily_rate * day(last_day(month))"
    )
    series_df = summarize(
        with_rate_df,
        *SLICE_KEY,
        months="sort_array(collect_list(struct(month, rate, difference)))",
    )
    return series_df.select(
        *SLICE_KEY,
        inline(
            aggregate(
                "months", array().cast(f"array<{balance_schema}>"), append_balance
            )
        ),
    )


def compute_late_invoice_restatement(src: Sources) -> DataFrame:
    """Restate the difference for each slice and month as of each month in which its invoices were loaded."""
    lines_df = extend(
        invoices.issued_invoices(src).where("day(month) = 1"),
        load_month="trunc(date(loaded_at), 'month')",
    )
    loads_df = summarize(
        lines_df,
        *SLICE_MONTH_KEY,
        "load_month",
        added=total(settlement.invoiced_amount()),
    )
    billing_df = billing.definitive_billing(src)
    definitive_df = summarize(
        billing_df, *SLICE_MONTH_KEY, definitive=total(settlement.adjusted_amount())
    )
    load_window = Window.partitionBy(*SLICE_MONTH_KEY).orderBy("load_month")
    cumulative_billed = F.sum("added").over(load_window).cast(TOTAL)
    return project(
        loads_df.join(definitive_df, list(SLICE_MONTH_KEY), "left"),
        *SLICE_MONTH_KEY,
        "load_month",
        revision=row_number().over(load_window),
        added="added",
        billed_so_far=cumulative_billed,
        difference_so_far=subtract_amounts(
            zero_if_null("definitive"), cumulative_billed
        ),
    )


def top_resettled_points(src: Sources, count: int = TOP_POINTS) -> DataFrame:
    """Return each slice's top points by absolute difference between the two price sets, with the slice's total difference.

    The slice total is joined rather than computed over a window, so each task can keep only its local top points.
    """
    values_df = metering.metered_values(src, metering.ENERGY, metering.POWER)
    priced_df = where_not_null(values_df, *SLICE_KEY, "point_lv", "v_total", "r_total")
    points_df = summarize(
        priced_df,
        *SLICE_KEY,
        "point_lv",
        billed=total("v_total"),
        definitive=total("r_total"),
    )
    points_df = settlement.with_difference(points_df)
    rank = row_number().over(
        Window.partitionBy(*SLICE_KEY).orderBy(F.abs("difference").desc(), "point_lv")
    )
    top_points_df = extend(points_df, place=rank).where(col("place") <= count)
    ranked_df = top_points_df.join(
        summarize(points_df, *SLICE_KEY, slice_difference=total("difference")),
        list(SLICE_KEY),
    )
    return project(
        ranked_df,
        *SLICE_KEY,
        "place",
        "point_lv",
        "billed",
        "definitive",
        "difference",
        "slice_difference",
    )
