"""Scratch space in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wattsettle.concurrency import parallel_map
from wattsettle.storage.folders import Folder

# A row's index within its file. It distinguishes exact duplicates and is stable across task retries.
ROW_INDEX_COLUMN = "_metadata.row_index"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattsettle-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, location: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet location and read them back, computing them once and truncating lineage."""
    location = location or new_scratch_location(rows.sparkSession, "table")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


class Scratch(Folder):
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_location(spark, "scratch"))
        self._spark = spark

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in this directory. The result is valid until the ``with`` block exits."""
        return materialize(rows, f"{self.location}/{uuid.uuid4().hex}")

    def keep_all(
        self, plan_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and materialize several independent plans in parallel."""
        materialized_dfs = parallel_map(
            self._spark,
            lambda build_plan: self.keep(build_plan()),
            plan_builders.values(),
        )
        return dict(zip(plan_builders, materialized_dfs, strict=True))
