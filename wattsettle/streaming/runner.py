"""Helpers for reading file streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattsettle.schemas import TABLES, to_ddl

# State grows with the data, so default to RocksDB on disk instead of the heap. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_source_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the source table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(folder)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    interval: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without one, it processes all available data and stops.

    The checkpoint permanently fixes ``state_partitions`` on the first start, so size it for long-term state growth.
    The default is the session's number of shuffle partitions.
    """
    writer = writer.option("checkpointLocation", f"{location}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        name: value
        for name, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    # A query copies the session's settings on start, so the originals can be restored immediately.
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def batch_write_id(batch_id: int) -> str:
    """Return the write ID for a micro-batch, which makes the write idempotent if the batch is replayed."""
    return f"batch-{batch_id}"
