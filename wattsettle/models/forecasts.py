"""Consumption and definitive billing forecasts. Both use medians for robustness to bad meter readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    least,
    lit,
    median,
    months_between,
    trunc,
    try_divide,
    when,
)

from wattsettle.functions.decimals import subtract_amounts, zero_if_null
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans import billing, invoices, metering
from wattsettle.plans.settlement import (
    adjusted_amount,
    invoiced_amount,
    select_measures,
)
from wattsettle.plans.slices import window_months
from wattsettle.schemas import SLICE_KEY, TOTAL
from wattsettle.sources.tables import Sources

# Default first month of the six-month forecast horizon.
FORECAST_FROM = date(2024, 7, 1)

# Typical year-over-year change in a point's consumption, on a log scale.
_GROWTH_PRIOR_SCALE = 0.25

# Assumed log error between a source and the definitive amount when the source has no history.
_PRIOR_ERROR = 0.02


def _build_monthly_series(metered: DataFrame, start: date) -> DataFrame:
    """Return each point's ``kwh`` per ``step`` (months since ``start``), with log ``level`` for past months.

    ``kwh`` covers only readings dated on the first of the month; ``level`` includes all readings in the month.
    """
    readings = metering.withdrawn_per_reading(metered, "point_lv")
    with_step = extend(
        readings, step=months_between(trunc("month", "month"), lit(start)).cast("int")
    )
    first_day_kwh = f"CAST(sum(kwh) FILTER (WHERE day(month) = 1) AS {TOTAL})"
    series = summarize(
        with_step, "point_lv", "step", kwh=first_day_kwh, whole="sum(kwh)"
    )
    return extend(
        series,
        season="pmod(step, 12)",
        level="if(step < 0 AND whole > 0, ln(whole), NULL)",
    )


def _with_growth(series: DataFrame) -> DataFrame:
    """Add each point's median year-over-year change in ``level``, or 0 if it has no months a year apart.

    The estimate is shrunk towards 0, so steep growth gets full weight only when many months support it.
    """
    point_window = Window.partitionBy("point_lv")
    prev_year_level = F.max("level").over(
        point_window.orderBy("step").rangeBetween(-12, -12)
    )
    changes = extend(series, change=col("level") - prev_year_level)
    signal = _GROWTH_PRIOR_SCALE**2 * count("change").over(point_window)
    noise = median(col("change") ** 2).over(point_window)
    return extend(
        changes,
        growth=zero_if_null(
            median("change").over(point_window) * signal / (signal + noise)
        ),
    )


def consumption_forecast(
    metered: DataFrame, start: date = FORECAST_FROM, months: int = 6
) -> DataFrame:
    """Forecast each point's energy for ``months`` months from ``start`` and return it alongside the actuals.

    Only data before ``start`` is used for training. Seasonality varies by point, so each is forecast from its own
    history: the same calendar month in earlier years, adjusted for the point's growth. A calendar month with no
    history falls back to the last observed value. Only points metered in the month before ``start`` are forecast.
    """
    seasonal_levels = summarize(
        _with_growth(_build_monthly_series(metered, start)),
        "point_lv",
        "growth",
        "season",
        level_at_start="median(level - growth * step / 12)",
        recent=f"collect_list(struct(step, kwh)) FILTER (WHERE step BETWEEN -1 AND {months - 1})",
    )
    points = summarize(
        seasonal_levels,
        "point_lv",
        "growth",
        levels="map_from_entries(collect_list(struct(season, level_at_start)))",
        recent="map_from_entries(flatten(collect_list(recent)))",
    )
    active_points = where_not_null(
        extend(points, last_kwh="try_element_at(recent, -1)"), "last_kwh"
    )
    return project(
        extend(active_points, step=f"explode(sequence(0, {months - 1}))"),
        "point_lv",
        month=add_months(lit(start), "step"),
        last_kwh="last_kwh",
        actual_kwh="try_element_at(recent, step)",
        forecast_kwh="coalesce(exp(try_element_at(levels, step % 12) + growth * step / 12), greatest(last_kwh, 0))",
    )


def _with_weighted_median(
    monthly: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add the ``recency``-weighted median of ``value`` over each slice's months, or 0 if all values are null."""
    slice_window = Window.partitionBy(*SLICE_KEY)
    weight = expr("if(_value IS NULL, NULL, recency)")
    is_upper_half = (
        F.sum(weight).over(slice_window.orderBy("_value"))
        >= F.sum(weight).over(slice_window) / 2
    )
    upper_half = extend(
        extend(monthly, _value=value), _value=when(is_upper_half, col("_value"))
    )
    return upper_half.withColumn(
        output_col, zero_if_null(F.min("_value").over(slice_window))
    ).drop("_value")


def _with_source_bias_and_weight(monthly: DataFrame, source: str) -> DataFrame:
    """Add a source's per-slice bias (median log ratio of definitive to source) and inverse-variance weight."""
    log_ratio = expr(
        f"if(age > 0 AND definitive > 0 AND {source} > 0, ln(definitive) - ln({source}), NULL)"
    )
    monthly = _with_weighted_median(monthly, f"{source}_gap", log_ratio)
    monthly = _with_weighted_median(
        monthly, "error", F.abs(log_ratio - col(f"{source}_gap"))
    )
    sample_size = zero_if_null(
        F.sum(when(log_ratio.isNotNull(), col("recency"))).over(
            Window.partitionBy(*SLICE_KEY)
        )
    )
    variance = col("error") ** 2 + _PRIOR_ERROR**2 / (1 + sample_size)
    return monthly.withColumn(
        f"{source}_weight", when(col(source) > 0, 1 / variance).otherwise(0.0)
    )


def definitive_billing_forecast(
    src: Sources, months: int = 6, half_life: float = 6.0
) -> DataFrame:
    """Forecast each slice's definitive amount for the last ``months`` of its window from invoices and metering.

    The forecast blends two estimates: the ``metered`` quantities at resettled prices, and the ``billed`` amount
    rescaled from the prices in force to the resettled prices. Each estimate's bias and weight are fitted
    per slice on all earlier months, including those outside the window. Points are added and removed over
    time, so a month's weight halves every ``half_life`` months.
    ``provision`` is the resettlement amount to accrue, and ``definitive`` is the amount the regulator has since
    published, or null if there is none.
    """
    forecast_start = f"greatest(add_months(trunc(period_end, 'month'), {1 - months:d}), period_start)"
    cutoffs = project(src.contracts, "contract_no", cut_off=forecast_start)
    (calendar_start,) = src.month_terms.select(F.min("month")).first()
    extended_contracts = extend(
        src.contracts, period_start=least("period_start", lit(calendar_start))
    )
    src = src.replace(contracts=extended_contracts).in_windows
    monthly = sum_onto_spine(
        window_months(src),
        select_measures(invoices.issued_invoices(src), billed=invoiced_amount()),
        select_measures(
            metering.metered_values(src, metering.ENERGY, metering.POWER),
            metered="r_total",
            in_force="v_total",
        ),
        select_measures(billing.definitive_billing(src), definitive=adjusted_amount()),
    )
    repriced = "double(billed) * if(metered > 0 AND in_force > 0, double(metered) / in_force, 1)"
    monthly = extend(
        join_lookup(monthly, cutoffs, "contract_no"),
        age="months_between(cut_off, month)",
    )
    monthly = extend(
        monthly, repriced=repriced, recency=F.pow(0.5, (col("age") - 1) / half_life)
    )
    horizon = _with_source_bias_and_weight(
        _with_source_bias_and_weight(monthly, "repriced"), "metered"
    ).where("month >= cut_off")
    blended = try_divide(
        expr(
            "repriced_weight * repriced * exp(repriced_gap) + metered_weight * metered * exp(metered_gap)"
        ),
        expr("repriced_weight + metered_weight"),
    )
    forecast = zero_if_null(F.round(blended)).cast(TOTAL)
    return select_measures(
        horizon,
        billed="billed",
        metered="metered",
        forecast=forecast,
        provision=subtract_amounts(forecast, "billed"),
        definitive="nullif(definitive, 0)",
    )
