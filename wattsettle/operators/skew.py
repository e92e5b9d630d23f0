"""Salted join for skewed keys, such as a host, a common word or duplicated text."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wattsettle.concurrency import get_task_count
from wattsettle.operators.joins import is_broadcastable
from wattsettle.storage.scratch import Scratch, materialize

_SALTS_PER_TASK = 4


def find_hot_keys(counts: DataFrame, key: Sequence[str], num_buckets: int) -> DataFrame:
    """Return keys whose ``count`` exceeds one of ``num_buckets`` equal buckets, with the salts needed as ``_lanes``.

    There are fewer hot keys than buckets regardless of data size, so the result can always be broadcast.
    """
    (total,) = counts.agg(F.sum("count")).first()
    bucket_size = math.ceil((total or 1) / num_buckets)
    return counts.where(col("count") > bucket_size).select(
        *key, ceil(col("count") / bucket_size).alias("_lanes")
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join to a materialized ``lookup``, splitting each hot ``key`` across tasks.

    A small lookup is broadcast. Otherwise hot keys are salted with a hash of ``salt_cols``, which is deterministic
    across task retries, and their lookup rows are replicated per salt. Passing ``counts`` (the row ``count``
    per key) saves a pass over the data; it affects only the salting, never the result.
    """
    spark, key = rows.sparkSession, list(key)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), key, how)
    with Scratch(spark) as scratch:
        counts = scratch.keep(rows.groupBy(*key).count()) if counts is None else counts
        hot_keys = materialize(
            find_hot_keys(counts, key, _SALTS_PER_TASK * get_task_count(spark))
        )
    if hot_keys.isEmpty():
        return rows.join(lookup, key, how)
    rows, lookup = (
        side.join(broadcast(hot_keys), key, "left") for side in (rows, lookup)
    )
    num_salts = coalesce("_lanes", lit(1))
    salted = rows.withColumn("_lane", pmod(xxhash64(*salt_cols), num_salts)).drop(
        "_lanes"
    )
    replicated = lookup.withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    ).drop("_lanes")
    return salted.join(replicated, [*key, "_lane"], how).drop("_lane")
