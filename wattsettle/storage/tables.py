"""Parquet tables with atomic writes, so a failed or retried job never leaves a partial update."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wattsettle.functions.columns import null
from wattsettle.operators.joins import is_broadcastable, replace_by_key
from wattsettle.operators.relational import extend, project, union_by_name
from wattsettle.schemas import Columns, to_ddl
from wattsettle.storage.commits import WRITE_NUMBER_EXPR, CommitLog
from wattsettle.storage.folders import Folder
from wattsettle.storage.parts import (
    WRITE_PREFIX,
    Part,
    in_any_partition,
    scan_partitions,
    write_parts,
)


def current_paths(spark: SparkSession, location: str) -> list[str]:
    """Return a table's active Parquet paths, oldest first. ``<location>.parquet``, if present, is the initial data."""
    initial_path = f"{location}.parquet"
    return CommitLog(spark, location).folders(
        [initial_path] if Folder(spark, initial_path).is_taken() else []
    )


def _scan(spark: SparkSession, columns: Columns, *folders: str) -> DataFrame:
    if not folders:
        return project(
            spark.range(0), **{name: null(dtype) for name, dtype in columns.items()}
        )
    return spark.read.schema(to_ddl(columns)).parquet(*folders)


def _keep_latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(desc("_write_no"))
    )
    versioned_df = project(df, *df.columns, _write_no=WRITE_NUMBER_EXPR)
    return (
        extend(versioned_df, _place=row_number)
        .where("_place = 1")
        .drop("_place", "_write_no")
    )


def read_latest_rows(
    spark: SparkSession, locations: Iterable[str], columns: Columns, key: Sequence[str]
) -> DataFrame:
    """Return the latest row per ``key`` from several ``KeyedTable`` locations, whose keys must not overlap.

    The query plan does not grow with the number of tables or writes. Small tables are deduplicated in one pass;
    for large tables, only the deltas are deduplicated and then merged into the base data.
    """
    scan = partial(_scan, spark, columns)
    table_paths = [current_paths(spark, location) for location in locations]
    base_paths = [paths[0] for paths in table_paths if paths]
    delta_paths = [path for paths in table_paths for path in paths[1:]]
    if not delta_paths:
        return scan(*base_paths)
    if is_broadcastable(combined_df := scan(*base_paths, *delta_paths)):
        return _keep_latest_per_key(combined_df, key)
    return replace_by_key(
        scan(*base_paths), _keep_latest_per_key(scan(*delta_paths), key), key
    )


class StoredTable:
    """A table that supports appends, full overwrites and partition overwrites.

    Written rows may have extra columns, such as source metadata; ``read`` returns only the declared columns.
    """

    def __init__(self, spark: SparkSession, location: str, columns: Columns):
        self.spark = spark
        self.location = location
        self.columns = columns
        self.log = CommitLog(spark, location)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return scan_partitions(
            self.spark,
            current_paths(self.spark, self.location),
            self.columns,
            self._scan,
        )

    def read_appended(self, write_id: str) -> DataFrame:
        """Return the rows appended under ``write_id``."""
        return self._scan(self.log.folder_of(write_id))

    def replace(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored rows. Idempotent per ``write_id``."""
        return self._write(rows, True, write_id)

    def replace_parts(
        self,
        rows: DataFrame,
        parts: Sequence[Part],
        partition_columns: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``. Every row must match one of ``parts``.

        With ``partition_columns``, no other rows are read or written. Otherwise the whole table is rewritten,
        which is suitable for small tables.
        """
        is_full_overwrite = Part() in parts
        if partition_columns:
            write_fn = partial(
                write_parts, rows, parts, partition_columns, self.log.folders()
            )
            self.log.commit(write_fn, is_full_overwrite, prefix=WRITE_PREFIX)
        else:
            self.replace(
                rows
                if is_full_overwrite
                else union_by_name([rows, self.read().where(~in_any_partition(parts))])
            )

    def append(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Append ``rows`` and return the stored rows. Idempotent per ``write_id``."""
        return self._write(rows, False, write_id)

    def _write(
        self, rows: DataFrame, overwrite: bool, write_id: str | None
    ) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(
            self.log.commit(rows.write.parquet, overwrite, write_id)
        )

    def _scan(self, *folders: str) -> DataFrame:
        return _scan(self.spark, self.columns, *folders)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, taken from the latest write containing that key.

    An upsert writes only the changed rows, which readers merge with the existing data. After
    ``compact_after`` upserts, the table is compacted to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Columns,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, location, columns)
        self.key = key
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return read_latest_rows(self.spark, [self.location], self.columns, self.key)

    def upsert(self, rows: DataFrame, write_id: str | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return the stored rows."""
        stored_df = self.append(rows, write_id)
        if len(self.log.folders()) > self.compact_after:
            self.replace(self.read())
        return stored_df
