"""Metering audits for price coverage, overallocation, gaps, outliers and mismatches with the regulator's data."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, row_number

from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.dates import month_index
from wattsettle.functions.decimals import subtract_amounts, total, zero_if_null
from wattsettle.functions.text import fold
from wattsettle.operators.graphs import smallest_linked
from wattsettle.operators.joins import join_summary
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.billing import definitive_withdrawals_lv
from wattsettle.plans.metering import (
    ENERGY,
    POWER,
    READING,
    filter_by_measure,
    metered_energy_lv,
    withdrawn_per_reading,
)
from wattsettle.plans.prices import (
    IN_FORCE,
    RESETTLED,
    SUBSTATION_PRICE_KEY,
    SUBSTATION_TEXTS,
    substation_prices,
    with_substation_keys,
)
from wattsettle.schemas import SLICE_MONTH_KEY, TOTAL
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import materialize

# Upper bound on the sum of a reading's shares, allowing for rounding error.
MAX_TOTAL_SHARE = Decimal("1.000001")

# Maximum relative deviation of metered energy from the regulator's figure.
POINT_TOLERANCE = Decimal("0.01")

# A month is an outlier if it differs from the median by more than this factor, given at least MIN_MONTHS of data.
OUTLIER_RATIO = 3
MIN_MONTHS = 6


def check_price_coverage(src: Sources) -> DataFrame:
    """Find substations and months whose metering has no price, or more than one, in either price set."""
    readings = project(
        with_substation_keys(src.metered), *SUBSTATION_PRICE_KEY, "measure", "allocated"
    )
    prices = project(substation_prices(src), *SUBSTATION_PRICE_KEY, "price_set")
    coverage = summarize(
        union_by_name([readings, prices]),
        *SUBSTATION_PRICE_KEY,
        in_force_rows=f"count_if(price_set = '{IN_FORCE}')",
        resettled_rows=f"count_if(price_set = '{RESETTLED}')",
        metered_rows="count(measure)",
        kwh=total(f"if(measure = '{ENERGY}', allocated, NULL)"),
        kw=total(f"if(measure = '{POWER}', allocated, NULL)"),
    )
    violations = coverage.where(
        "metered_rows > 0 AND (in_force_rows != 1 OR resettled_rows != 1)"
    )
    return violations.withColumnsRenamed(
        {key_col: text_col for text_col, key_col in SUBSTATION_TEXTS.items()}
    )


def find_overallocated_shares(metered: DataFrame) -> DataFrame:
    """Find readings whose contract shares sum to more than 100%. Each contract is counted once."""
    energy_rows = where_not_null(
        filter_by_measure(metered, ENERGY),
        *READING,
        "generator_text",
        "source_block",
        "share",
    )
    contract_keys = ("client_code", "generator_key", "block_key")
    shares = summarize(
        with_substation_keys(energy_rows), *READING, *contract_keys, share="max(share)"
    )
    readings = summarize(shares, *READING, claims="count(*)", share_sum="sum(share)")
    return readings.where(col("share_sum") > MAX_TOTAL_SHARE)


def reconcile_points(src: Sources) -> DataFrame:
    """Find points and months where the regulator and the grid operator report different low-voltage energy.

    Only months in which the regulator has withdrawals for the slice are compared, since layout 3 publishes none.
    """
    definitive = definitive_withdrawals_lv(src)
    sources = {
        "definitive_kwh": (definitive, "withdrawn_kwh"),
        "metered_kwh": (metered_energy_lv(src), "consumption_kwh"),
    }
    energy = union_by_name(
        project(
            where_not_null(df, "month", "point"),
            *SLICE_MONTH_KEY,
            point=fold("point"),
            **{alias: kwh_col},
        )
        for alias, (df, kwh_col) in sources.items()
    )
    points = summarize(
        energy,
        *SLICE_MONTH_KEY,
        "point",
        **{alias: F.sum(alias).cast(TOTAL) for alias in sources},
    )
    mismatch_rules = {
        "only_definitive": "definitive_kwh IS NOT NULL AND metered_kwh IS NULL",
        "only_metered": "definitive_kwh IS NULL AND metered_kwh IS NOT NULL",
        "differs": f"abs(definitive_kwh - metered_kwh) > {POINT_TOLERANCE} * abs(definitive_kwh)",
    }
    mismatches = where_not_null(
        extend(points, finding=first_matching_case(mismatch_rules)), "finding"
    )
    mismatches = join_summary(
        mismatches,
        definitive.select(*SLICE_MONTH_KEY).distinct(),
        SLICE_MONTH_KEY,
        "left_semi",
    )
    return project(
        mismatches,
        *SLICE_MONTH_KEY,
        "point",
        "finding",
        *sources,
        gap_kwh=subtract_amounts(*map(zero_if_null, sources)),
    )


def find_meter_gaps(metered: DataFrame) -> DataFrame:
    """Find ranges of missing calendar months between consecutive readings of each meter."""
    readings = where_not_null(
        filter_by_measure(metered, ENERGY), "meter_key", "month", "reading"
    )
    meter_months = project(
        readings, "meter_key", month="trunc(month, 'month')"
    ).distinct()
    previous_month = lag("month").over(Window.partitionBy("meter_key").orderBy("month"))
    return project(
        extend(meter_months, previous=previous_month),
        "meter_key",
        gap_from="add_months(previous, 1)",
        gap_to="add_months(month, -1)",
        months=month_index("month") - month_index("previous") - 1,
    ).where("months > 0")


def find_meter_outliers(metered: DataFrame) -> DataFrame:
    """Find months in which a meter's energy is far above or below its exact monthly median."""
    monthly = summarize(
        withdrawn_per_reading(metered), "meter_key", "month", kwh=total("kwh")
    )
    window = Window.partitionBy("meter_key")
    ranked = extend(
        monthly,
        months=count("*").over(window),
        place=row_number().over(window.orderBy("kwh")),
    )
    middle_kwh = expr("if(abs(2 * place - months - 1) <= 1, kwh, NULL)")
    with_median = extend(
        ranked, median_kwh=avg(middle_kwh).over(window).cast("decimal(25,5)")
    )
    outlier_rules = {
        "high": f"kwh > {OUTLIER_RATIO} * median_kwh",
        "low": f"{OUTLIER_RATIO} * kwh < median_kwh",
    }
    eligible = with_median.where(f"months >= {MIN_MONTHS} AND median_kwh > 0")
    output_cols = ("meter_key", "month", "kwh", "median_kwh", "months")
    return where_not_null(
        project(eligible, *output_cols, finding=first_matching_case(outlier_rules)),
        "finding",
    )


def find_linked_points(metered: DataFrame) -> DataFrame:
    """Assign each withdrawal point to a site: the connected component of points linked by shared meters.

    Each of a meter's points is linked to its minimum point, which needs one edge per point instead of one per pair.
    """
    readings = where_not_null(filter_by_measure(metered, ENERGY), "point")
    meter_points = materialize(
        project(readings, "meter_key", point=fold("point")).distinct()
    )
    meters = summarize(
        where_not_null(meter_points, "meter_key"), "meter_key", first_point="min(point)"
    )
    components = smallest_linked(
        join_summary(meter_points, meters, ["meter_key"]).select("point", "first_point")
    )

    # A meter belongs to exactly one site, so count it only at its first point to avoid double counting.
    meter_counts = union_by_name(
        [
            project(meter_points, "point", meters="0"),
            project(meters, point="first_point", meters="1"),
        ]
    )
    points = summarize(meter_counts, "point", meters="sum(meters)").join(
        components.toDF("point", "site"), "point", "left"
    )
    points = extend(points, site="coalesce(site, point)")
    sites = summarize(points, "site", site_points="count(*)", site_meters="sum(meters)")
    return project(join_summary(points, sites, ["site"]), "point", *sites.columns)
