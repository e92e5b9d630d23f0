"""Query entry points that run the jobs on a directory of source tables.

If ``output_dir`` is omitted, output goes to a new directory under the cluster's shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattsettle.jobs import migration, resettlement, tag_repair
from wattsettle.jobs import metering_repair as repair
from wattsettle.operators.relational import project
from wattsettle.plans.invoices import INVOICE_LINE
from wattsettle.sources.tables import read_sources
from wattsettle.storage.scratch import new_scratch_location

# Default six-month window that ``withdrawal_results`` resettles.
RERUN_WINDOW = (date(2022, 11, 1), date(2023, 4, 1))


def resettlement_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resettle every client over its window, write all workbooks and return the stored results."""
    return resettlement.run_resettlement(
        spark, data_dir, output_dir or new_scratch_location(spark, "resettlement")
    )


def export_slice_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one workbook per slice and return each sheet's row count and control total."""
    src = read_sources(spark, data_dir)
    return resettlement.export_slice_reports(
        src, output_dir or new_scratch_location(spark, "slice-reports")
    )


def export_group_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one summary workbook per client and group, and return each sheet's row count and total."""
    src = read_sources(spark, data_dir)
    return resettlement.export_group_reports(
        src, output_dir or new_scratch_location(spark, "group-reports")
    )


def export_metered_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each slice's valued metering as sorted text files and return the rows read back from them."""
    src = read_sources(spark, data_dir)
    return resettlement.export_metered_detail(
        src, output_dir or new_scratch_location(spark, "metered-detail")
    )


def legacy_invoice_migration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the current invoices with legacy-only lines and return one row per invoice line."""
    src = read_sources(spark, data_dir)
    merged = migration.migrate_legacy_invoices(
        src, output_dir or new_scratch_location(spark, "migration")
    )
    return project(
        merged,
        *INVOICE_LINE,
        "origin",
        "in_both",
        "month",
        "group_id",
        "loaded_at",
        "amount"
    )


def tag_map_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the suggested tag mappings to a copy of the lookups and return the amount recovered per slice."""
    return tag_repair.repair_tag_maps_and_compare(
        read_sources(spark, data_dir),
        output_dir or new_scratch_location(spark, "tag-repair"),
    )


def metering_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated copies of the metering and price tables and return the change in each slice's total."""
    src = read_sources(spark, data_dir)
    return repair.repair_metering_and_compare(
        src, output_dir or new_scratch_location(spark, "metering-repair")
    )
