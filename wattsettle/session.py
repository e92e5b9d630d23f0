"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# With long strings, Spark's default Arrow batches use a few hundred megabytes of off-heap memory per task.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}

SETTINGS = {
    **_ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates several hundred classes and reuses many of them; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, so there is no need to recompile generated code for each class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wattsettle", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size from ``SETTINGS`` to an externally created session, unless it is already set."""
    for name, value in _ARROW_BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
