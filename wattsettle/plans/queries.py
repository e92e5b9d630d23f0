"""Query entry points that run the resettlement plans on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.codes import ENERGY_CLASS, POWER_CLASS
from wattsettle.plans import (
    billing,
    interest,
    invoices,
    metering,
    notes,
    settlement,
    slices,
)
from wattsettle.sources.tables import read_sources


def slice_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of contract and distributor group, with its window and report names."""
    return slices.build_slice_catalog(read_sources(spark, data_dir))


def definitive_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return definitive billing by grid node within each slice's window, from all three layouts."""
    return billing.definitive_billing(read_sources(spark, data_dir))


def definitive_billing_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layout 1 definitive billing for all months, with headers joined to their node lines."""
    return billing.billing_lines(read_sources(spark, data_dir), [1])


def definitive_billing_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layout 2 definitive billing for all months, with USD prices converted to pesos."""
    return billing.billing_lines(read_sources(spark, data_dir), [2])


def definitive_billing_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layout 3 definitive billing for all months, with IDs resolved through its dictionary table."""
    return billing.billing_lines(read_sources(spark, data_dir), [3])


def definitive_withdrawals_lv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regulator's low-voltage withdrawals per slice and point for all months."""
    return billing.definitive_withdrawals_lv(read_sources(spark, data_dir))


def estimated_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing invoices by valuing layout 1 quantities at in-force prices."""
    return billing.estimated_billing(read_sources(spark, data_dir))


def issued_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the energy and power lines of numbered invoices within each slice's window."""
    return invoices.issued_invoices(read_sources(spark, data_dir))


def issued_energy_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the energy lines of ``issued_invoices``."""
    return invoices.issued_invoices(read_sources(spark, data_dir), [ENERGY_CLASS])


def issued_power_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the power lines of ``issued_invoices``."""
    return invoices.issued_invoices(read_sources(spark, data_dir), [POWER_CLASS])


def issued_invoices_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's energy and power invoice lines from the legacy system."""
    return invoices.issued_invoices_legacy(read_sources(spark, data_dir))


def booked_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum energy and power sales by accounting document within each slice's window."""
    return invoices.booked_invoices(read_sources(spark, data_dir))


def booked_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each slice's ledger entries by accounting document and account."""
    return invoices.booked_ledger(read_sources(spark, data_dir))


def metered_energy_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each slice's metered energy at in-force and resettled prices."""
    return metering.metered_valued(read_sources(spark, data_dir), metering.ENERGY)


def metered_power_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each slice's metered power at in-force and resettled prices."""
    return metering.metered_valued(read_sources(spark, data_dir), metering.POWER)


def metered_energy_lv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's prorated low-voltage readings by meter and shift."""
    return metering.metered_energy_lv(read_sources(spark, data_dir))


def metered_readings_lv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's low-voltage meter readings without prorating by contract share."""
    return metering.metered_energy_lv(read_sources(spark, data_dir), prorate=False)


def monthly_resettlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount each slice was over- or under-billed in each month of its window."""
    return settlement.monthly_resettlement(read_sources(spark, data_dir))


def contract_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each slice's monthly statement with interest, logging months with a missing date or rate."""
    src = read_sources(spark, data_dir).in_windows
    interest.report_missing_terms(src)
    return settlement.contract_statement(src)


def history_resettlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resettlement for all calendar months from legacy invoices, estimates and the older layouts."""
    return settlement.history_resettlement(read_sources(spark, data_dir))


def metered_resettlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resettlement for all calendar months from metering valued at both price sets."""
    return settlement.metered_resettlement(read_sources(spark, data_dir))


def resettlement_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each slice's billing-based and metering-based resettlements."""
    return settlement.resettlement_gap(read_sources(spark, data_dir))


def best_available_resettlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a provisional resettlement, falling back to the next best source when one is missing."""
    return settlement.best_available_resettlement(read_sources(spark, data_dir))


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources have data for each slice and calendar month."""
    return settlement.data_availability(read_sources(spark, data_dir))


def resettlement_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's resettlement as debit and credit notes against the invoices it corrects."""
    return notes.resettlement_notes(read_sources(spark, data_dir))
