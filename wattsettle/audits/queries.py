"""Named queries that run the audits against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from wattsettle.audits import billing, documents, invoice_lines, metering, tags
from wattsettle.sources.tables import read_sources, read_table


def unmapped_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find billing tags missing from each client's tag map, with the energy dropped as a result."""
    return tags.unmapped_tags(read_sources(spark, data_dir))


def tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a group for each unmapped tag by fuzzy matching against the client's tag map."""
    return tags.tag_suggestions(read_sources(spark, data_dir))


def slice_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of slices that match the same definitive billing rows."""
    return tags.slice_overlaps(read_sources(spark, data_dir))


def layout_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that the regulator published in more than one layout."""
    return billing.find_layout_overlaps(read_sources(spark, data_dir))


def header_node_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layout 1 headers whose node lines are missing or do not reconcile, and orphan lines."""
    return billing.check_header_node_balance(read_sources(spark, data_dir))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find layout 3 billing that the dictionary join would drop or duplicate."""
    return billing.check_dictionary_coverage(read_sources(spark, data_dir))


def invoice_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invoice amounts excluded from the resettlement by client, month and reason."""
    return invoice_lines.summarize_invoice_exclusions(read_sources(spark, data_dir))


def unmapped_invoice_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice concepts, contract names and memos missing from the lookups, with the affected amounts."""
    return invoice_lines.find_unmapped_invoice_texts(read_sources(spark, data_dir))


def invoice_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines whose unit price deviates from the effective price."""
    return invoice_lines.audit_invoice_prices(read_sources(spark, data_dir))


def reloaded_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines loaded more than once, with the resulting overbilled amount."""
    return invoice_lines.find_reloaded_invoices(read_table(spark, data_dir, "invoices"))


def invoice_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile issued invoices with the accounting ledger at document level."""
    return documents.reconcile_invoices_with_ledger(
        read_table(spark, data_dir, "invoices")
    )


def folio_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of invoice numbers missing from each client's current feed."""
    return documents.folio_gaps(read_table(spark, data_dir, "invoices"))


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of each client's documents, with probability proportional to value."""
    return documents.invoice_audit_sample(read_table(spark, data_dir, "invoices"))


def invoice_correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve credit and debit notes to their original invoice and compute each invoice's net amount."""
    return documents.resolve_invoice_correction_chains(
        read_table(spark, data_dir, "invoices")
    )


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metered quantities that have no price, or more than one, in either price set."""
    return metering.check_price_coverage(read_sources(spark, data_dir))


def share_overallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter readings whose contract shares sum to more than 100%."""
    return metering.find_overallocated_shares(read_table(spark, data_dir, "metered"))


def point_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the regulator's and the grid operator's energy, by point and month."""
    return metering.reconcile_points(read_sources(spark, data_dir))


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of months in which a meter has no readings."""
    return metering.find_meter_gaps(read_table(spark, data_dir, "metered"))


def meter_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly readings that are outliers relative to their meter's median."""
    return metering.find_meter_outliers(read_table(spark, data_dir, "metered"))


def linked_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common site ID to withdrawal points that share meters, across renames and replacements."""
    return metering.find_linked_points(read_table(spark, data_dir, "metered"))
