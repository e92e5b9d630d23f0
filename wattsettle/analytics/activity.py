"""Active meter counts and invoice load delays, computed from fixed-size sketches and histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg

from wattsettle.functions.text import fold
from wattsettle.operators.relational import (
    extend,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.invoices import CURRENT, LEDGER, filter_by_feed
from wattsettle.plans.metering import ENERGY, filter_by_measure

# Sketches of 2**14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)


def approx_active_meters(metered_df: DataFrame) -> DataFrame:
    """Estimate distinct meter and point counts per distributor and year, per distributor, and overall.

    The readings are scanned once to build HyperLogLog sketches, which are merged for the coarser levels.
    """
    readings_df = where_not_null(
        filter_by_measure(metered_df, ENERGY), "distributor_name", "month"
    )
    sketches_df = summarize(
        extend(
            readings_df, distributor_name=fold("distributor_name"), year="year(month)"
        ),
        "distributor_name",
        "year",
        row_count="count(*)",
        meters=hll_sketch_agg("meter_key", SKETCH_BITS),
        points=hll_sketch_agg("point_lv", SKETCH_BITS),
    )
    merge_aggs = {
        "row_count": "coalesce(sum(row_count), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in ("meters", "points")
        },
    }
    grouping_sets = (["distributor_name", "year"], ["distributor_name"], [])
    return union_by_name(
        summarize(sketches_df, *group_cols, **merge_aggs)
        for group_cols in grouping_sets
    )


def compute_load_delay_percentiles(invoices_df: DataFrame) -> DataFrame:
    """Compute percentiles of days from accrual month end to load date, per client, feed and document type.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact percentiles.
    """
    group_cols = ("client_code", "feed", "document_type")
    valid_df = where_not_null(
        filter_by_feed(invoices_df, CURRENT, LEDGER), "month", "loaded_at"
    )
    delays_df = extend(valid_df, days="datediff(date(loaded_at), last_day(month))")
    group_window = Window.partitionBy(*group_cols)
    histogram_df = extend(
        summarize(delays_df, *group_cols, "days", lines="count(*)"),
        so_far=F.sum("lines").over(group_window.orderBy("days")),
        in_all=F.sum("lines").over(group_window),
    )
    percentile_aggs = {
        f"p{pct}_days": f"min(days) FILTER (WHERE 100 * so_far >= {pct} * in_all)"
        for pct in PERCENTILES
    }
    return summarize(
        histogram_df,
        *group_cols,
        row_count="sum(lines)",
        **percentile_aggs,
        max_days="max(days)",
    )
