"""Query entry points that run the analytics reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.analytics import activity, prices, resettlement
from wattsettle.plans.settlement import (
    compute_monthly_differences,
    monthly_resettlement,
)
from wattsettle.sources.tables import read_sources, read_table


def resettlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the resettlement by client, tender, generator and block, with subtotals."""
    return resettlement.build_resettlement_rollup(read_sources(spark, data_dir))


def payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net payment per client, distributor group and payment date."""
    return resettlement.build_payment_schedule(read_sources(spark, data_dir))


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly difference into volume and price effects."""
    return resettlement.compute_price_volume_variance(
        monthly_resettlement(read_sources(spark, data_dir))
    )


def carried_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's running balance of unpaid differences with compound interest."""
    src = read_sources(spark, data_dir)
    return resettlement.compute_carried_balance(
        compute_monthly_differences(src), src.month_terms
    )


def late_invoice_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions of each monthly difference as invoices and credit or debit notes were loaded."""
    return resettlement.compute_late_invoice_restatement(read_sources(spark, data_dir))


def top_resettled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten withdrawal points that contribute most to each slice's metered resettlement."""
    return resettlement.top_resettled_points(read_sources(spark, data_dir))


def price_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regulator's provisional price versions with the definitive version."""
    return prices.compute_price_version_impact(
        read_table(spark, data_dir, "billing_v2")
    )


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant prices for each contract and substation."""
    return prices.compute_price_periods(read_table(spark, data_dir, "prices"))


def price_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value metered energy at forward-filled resettled prices so months without a price are not dropped."""
    return prices.price_carry_forward(read_sources(spark, data_dir))


def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meter and withdrawal point counts for each distributor, per year and overall."""
    return activity.approx_active_meters(read_table(spark, data_dir, "metered"))


def approx_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of the delay between the end of an invoice's accrual month and its load date."""
    return activity.compute_load_delay_percentiles(
        read_table(spark, data_dir, "invoices")
    )
