"""Streaming jobs for layout 1 billing: upload validation and a stream-stream join of headers and lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod
from pyspark.sql.streaming import StreamingQuery

from wattsettle.functions.decimals import total
from wattsettle.operators.relational import (
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.billing import adjusted_totals, with_factors
from wattsettle.quality.uploads import accepted_rows, rejected_rows, with_failures
from wattsettle.schemas import (
    DATE,
    ID,
    MONEY,
    QUANTITY,
    TABLES,
    TEXT,
    to_ddl,
    columns_of_type,
)
from wattsettle.sources.tables import Sources
from wattsettle.storage.folders import Folder
from wattsettle.storage.tables import StoredTable
from wattsettle.streaming.runner import batch_write_id, start

_PAIRED_LINE_SCHEMA = {
    **columns_of_type(ID, "node_id", "header_id"),
    "month": DATE,
    **columns_of_type(TEXT, "contract_code", "point", "node"),
    **columns_of_type(QUANTITY, "energy", "power"),
    **columns_of_type(MONEY, "energy_total_adj", "power_total_adj"),
}


def upload_validation_tables(
    spark: SparkSession, location: str
) -> tuple[StoredTable, StoredTable]:
    """Return the accepted and quarantine tables written by ``start_upload_gate``."""
    upload_columns = TABLES["billing_uploads"]
    parsed_columns = {
        "month": DATE,
        **columns_of_type(QUANTITY, "withdrawn_kwh", "withdrawn_kw"),
    }
    return (
        StoredTable(
            spark, f"{location}/accepted", {**upload_columns, **parsed_columns}
        ),
        StoredTable(
            spark, f"{location}/quarantine", {**upload_columns, "failed": TEXT}
        ),
    )


def start_upload_gate(
    src: Sources, location: str, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming upload rows and write each exactly once to the accepted or quarantine table.

    Quarantined rows include their failed checks.
    """
    spark = src.spark
    accepted_table, quarantine_table = upload_validation_tables(spark, location)

    def write_batch(validated_df: DataFrame, batch_id: int) -> None:
        validated_df.persist()
        try:
            accepted_table.append(accepted_rows(validated_df), batch_write_id(batch_id))
            quarantine_table.append(
                rejected_rows(validated_df), batch_write_id(batch_id)
            )
        finally:
            validated_df.unpersist()

    return start(
        spark,
        with_failures(src.billing_uploads).writeStream.foreachBatch(write_batch),
        location,
        interval,
    )


def upload_validation_report(spark: SparkSession, location: str) -> DataFrame:
    """Return each file's latest arrival time, accepted and rejected row counts, and total accepted energy."""
    accepted_table, quarantine_table = upload_validation_tables(spark, location)
    return summarize(
        union_by_name([accepted_table.read(), quarantine_table.read()]),
        "file_name",
        received_at="max(received_at)",
        accepted_rows="count_if(failed IS NULL)",
        rejected_rows="count(failed)",
        accepted_kwh=total("withdrawn_kwh"),
    )


def read_paired_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the output written so far by ``start_line_pairing``."""
    return spark.read.schema(to_ddl(_PAIRED_LINE_SCHEMA)).parquet(f"{location}/lines")


def start_line_pairing(
    src: Sources,
    location: str,
    interval: str | None = None,
    state_partitions: int | None = None,
    salts: int = 4,
) -> StreamingQuery:
    """Join each node line to its header once both have arrived, and append the result with adjusted totals.

    Both sides are kept in state indefinitely. Streaming has no adaptive skew handling, so each header is
    replicated across ``salts`` salted join keys to spread its lines. ``salts`` must not change for a given location.
    """
    salted_headers_df = project(
        src.billing_headers,
        "header_id",
        "month",
        "contract_code",
        "point",
        salt=f"explode(sequence(0, {salts - 1}))",
    )
    salted_lines_df = project(
        where_not_null(src.billing_nodes, "header_id"),
        "header_id",
        "node_id",
        "node",
        "energy",
        "power",
        "energy_total",
        "power_total",
        salt=pmod(F.hash("node_id"), salts),
    )
    joined_df = with_factors(
        salted_lines_df.join(salted_headers_df, ["header_id", "salt"]), src.month_terms
    )
    output_dir = Folder(src.spark, f"{location}/lines")
    output_dir.create()
    writer = project(
        joined_df, *_PAIRED_LINE_SCHEMA, **adjusted_totals()
    ).writeStream.format("parquet")
    return start(
        src.spark,
        writer.option("path", output_dir.location),
        location,
        interval,
        state_partitions,
    )
