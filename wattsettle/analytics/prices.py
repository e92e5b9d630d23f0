"""Price analytics over time and across versions.

Each window over a monthly series runs after the series is reduced to one row per month, so its
partition size is bounded by the number of months regardless of duplicates in the input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, last, row_number

from wattsettle.codes import DEFINITIVE_VERSION
from wattsettle.functions.dates import month_index
from wattsettle.functions.decimals import (
    add_known,
    subtract_amounts,
    total,
    sum_aggregates,
    wide_total,
)
from wattsettle.functions.text import fold_columns, matches_any
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.metering import ENERGY, filter_by_measure
from wattsettle.plans.prices import (
    RESETTLED,
    SUBSTATION_TEXTS,
    price_set,
    substation_prices,
    with_substation_keys,
)
from wattsettle.sources.tables import Sources


def compute_price_version_impact(billing_v2_df: DataFrame) -> DataFrame:
    """Compare each provisional price version's amounts with the definitive version, per month and contract."""
    point_key = ["month", "contract_code", "point"]
    text_cols = ("contract_code", "point", "price_version")
    normalized_df = extend(
        where_not_null(billing_v2_df, "month", *text_cols).distinct(),
        **fold_columns(*text_cols),
    )
    amounts_df = summarize(
        normalized_df,
        *point_key,
        "price_version",
        amount=total(add_known("energy_total", "power_total")),
    )
    is_definitive = matches_any("price_version", DEFINITIVE_VERSION)
    definitive_df = project(
        amounts_df.where(is_definitive), *point_key, definitive="amount"
    )
    provisional_df = amounts_df.where(~is_definitive).withColumnRenamed(
        "amount", "provisional"
    )
    return summarize(
        extend(
            provisional_df.join(definitive_df, point_key),
            change=subtract_amounts("definitive", "provisional"),
        ),
        "month",
        "contract_code",
        "price_version",
        points="count(*)",
        **sum_aggregates("provisional", "definitive", "change"),
        largest_change="max(abs(change))",
    )


def compute_price_periods(prices_df: DataFrame) -> DataFrame:
    """Collapse consecutive months with the same energy and power prices into validity periods."""
    text_cols = (*SUBSTATION_TEXTS, "node")
    series_key = ("client_code", "price_set", *text_cols)
    price_cols = ("energy_price", "power_price")
    normalized_df = extend(
        where_not_null(prices_df, *series_key).where("day(month) = 1"),
        **fold_columns(*text_cols),
    )
    dedup_window = Window.partitionBy(*series_key, "month").orderBy(
        *map(desc, price_cols)
    )
    monthly_df = extend(normalized_df, place=row_number().over(dedup_window)).where(
        "place = 1"
    )
    # Gaps and islands: month index minus row number is constant for consecutive months with equal prices.
    row_num = row_number().over(
        Window.partitionBy(*series_key, *price_cols).orderBy("month")
    )
    period_aggs = {
        "valid_from": "min(month)",
        "valid_to": "max(month)",
        "months": "int(count(*))",
    }
    periods_df = summarize(
        extend(monthly_df, run=month_index("month") - row_num),
        *series_key,
        *price_cols,
        "run",
        **period_aggs,
    )
    return project(periods_df, *series_key, *period_aggs, *price_cols)


def price_carry_forward(src: Sources) -> DataFrame:
    """Value metered energy per substation and month at the latest resettled price as of that month.

    The as-of join uses a union and a window to avoid joining each month to all earlier months.
    """
    series_key = ("client_code", *SUBSTATION_TEXTS)
    readings_df = with_substation_keys(
        where_not_null(filter_by_measure(src.metered, ENERGY), *series_key, "month")
    )
    prices_df = where_not_null(
        price_set(substation_prices(src), RESETTLED), "energy_price"
    )
    events_df = union_by_name(
        [
            project(
                readings_df,
                "client_code",
                "month",
                "allocated",
                **SUBSTATION_TEXTS,
                is_metered="true",
            ),
            project(
                prices_df, "client_code", "month", "energy_price", **SUBSTATION_TEXTS
            ),
        ]
    )
    monthly_aggs = {
        "kwh": total("allocated"),
        "energy_price": "min(energy_price)",
        "is_metered": "max(is_metered)",
    }
    fill_window = (
        Window.partitionBy(*series_key)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = extend(
        summarize(events_df, *series_key, "month", **monthly_aggs),
        price_month=expr("max(if(energy_price IS NULL, NULL, month))").over(
            fill_window
        ),
        energy_price=last("energy_price", ignorenulls=True).over(fill_window),
    )
    output_cols = (*series_key, "month", "kwh", "price_month", "energy_price")
    return project(
        filled_df.where("is_metered"),
        *output_cols,
        amount=wide_total("kwh", "energy_price"),
    )
