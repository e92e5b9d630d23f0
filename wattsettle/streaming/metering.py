"""Streaming jobs that update valuation totals and latest readings from the grid operator's metering data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattsettle.concurrency import parallel_map
from wattsettle.functions.decimals import sum_aggregates
from wattsettle.operators.joins import replace_by_key
from wattsettle.operators.relational import (
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.metering import (
    ENERGY,
    POWER,
    READING,
    filter_by_measure,
    metered_values,
)
from wattsettle.schemas import (
    DATE,
    ID,
    SLICE_KEY,
    SLICE_MONTH_KEY,
    TABLES,
    TEXT,
    TOTAL,
    to_ddl,
    columns_of_type,
)
from wattsettle.sources.tables import Sources
from wattsettle.storage.folders import Folder
from wattsettle.storage.scratch import Scratch
from wattsettle.storage.tables import KeyedTable, StoredTable
from wattsettle.streaming.runner import batch_write_id, start

_VALUE_COLUMNS = ("allocated", "v_total", "r_total")


def valuation_totals_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the output table of ``start_valuation``."""
    columns = {
        **columns_of_type(ID, *SLICE_KEY),
        "month": DATE,
        "measure": TEXT,
        "valued_rows": ID,
        **columns_of_type(TOTAL, *_VALUE_COLUMNS),
    }
    return StoredTable(spark, f"{location}/totals", columns)


def start_valuation(
    src: Sources, location: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that values metered rows at both price sets and sums them per slice, month and measure.

    Each micro-batch is valued as a batch query and added to the stored totals. Unlike a stateful aggregation,
    this reads only the prices for the batch's months and lets adaptive query execution handle substation skew.
    """
    table = valuation_totals_table(src.spark, location)

    def accumulate_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = [
            row.month
            for row in where_not_null(batch_df, "month")
            .select("month")
            .distinct()
            .collect()
        ]
        batch_src = src.replace(
            metered=batch_df, prices=src.prices.where(col("month").isin(months))
        )
        combined_df = union_by_name(
            [metered_values(batch_src, ENERGY, POWER), table.read()]
        )
        sums = summarize(
            combined_df,
            *SLICE_MONTH_KEY,
            "measure",
            valued_rows="sum(valued_rows)",
            **sum_aggregates(*_VALUE_COLUMNS),
        )
        table.replace(sums, batch_write_id(batch_id))

    # Prune columns here: foreachBatch receives every selected column, regardless of which ones it uses.
    required_columns = (
        "client_code",
        "measure",
        "month",
        "generator_text",
        "distributor_name",
        "source_block",
        "node_hv",
    )
    readings = project(src.metered, *required_columns, "point_lv", "allocated")
    return start(
        src.spark,
        readings.writeStream.foreachBatch(accumulate_batch),
        location,
        interval,
    )


class LatestReadings:
    """The output table of ``start_latest_readings``: a base table per month, merged on read with recent changes.

    After ``fold_after`` batches, the changes are compacted into the affected months. Other months are not rewritten.
    """

    def __init__(self, spark: SparkSession, location: str, fold_after: int = 16):
        self.columns = {
            name: TABLES["metered"][name] for name in (*READING, "line_no", "reading")
        }
        self.columns["corrected"] = "boolean"
        self._spark = spark
        self._months = f"{location}/months"
        self._fold_after = fold_after
        self._recent = KeyedTable(spark, f"{location}/readings", self.columns, READING)

    def _settled(self, month: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._months}/{month}", self.columns)

    def read(self) -> DataFrame:
        """Return the latest reading for each meter, month and shift."""
        months = Folder(self._spark, self._months).names()
        folders = [
            folder for month in months for folder in self._settled(month).log.folders()
        ]
        if not folders:
            return self._recent.read()
        base_df = self._spark.read.schema(to_ddl(self.columns)).parquet(*folders)
        return replace_by_key(base_df, self._recent.read(), READING)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert changed readings. Compaction is idempotent, so an interruption at any point loses no data."""
        self._recent.append(updates_df)
        if len(self._recent.log.folders()) <= self._fold_after:
            return
        with Scratch(self._spark) as scratch:
            recent_df = scratch.keep(self._recent.read())

            def compact_month(month: date) -> None:
                table = self._settled(month.isoformat())
                table.replace(
                    replace_by_key(
                        table.read(), recent_df.where(col("month") == month), READING
                    )
                )

            parallel_map(
                self._spark,
                compact_month,
                [month for (month,) in recent_df.select("month").distinct().collect()],
            )
            self._recent.replace(recent_df.limit(0))


def start_latest_readings(
    src: Sources,
    location: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track the reading with the highest ``line_no`` per meter, month and shift, and flag corrected readings.

    The state holds only min and max aggregates, so the result is independent of arrival order.
    """
    aggregated_df = summarize(
        where_not_null(filter_by_measure(src.metered, ENERGY), *READING, "reading"),
        *READING,
        latest="max(struct(line_no, -reading AS withdrawn))",
        corrected="min(reading) != max(reading)",
    )
    table = LatestReadings(src.spark, location)
    latest_df = project(
        aggregated_df,
        *table.columns,
        line_no="latest.line_no",
        reading="-latest.withdrawn",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    writer = latest_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(src.spark, writer, location, interval, state_partitions)
