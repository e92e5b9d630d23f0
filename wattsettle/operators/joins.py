"""Joins against lookup tables and aggregates, and upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from wattsettle.operators.relational import extend, project

# Broadcast threshold, compared with the optimizer's size estimate (compressed bytes for Parquet).
BROADCAST_BYTES = 8 * 1024 * 1024

_NUM_SALTS = 16


def is_broadcastable(df: DataFrame, copies: int = 1) -> bool:
    """Return whether the estimated size of ``df`` times ``copies`` fits in ``BROADCAST_BYTES``. Runs no Spark job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes * copies <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small enough and a regular join otherwise."""
    return rows.join(
        lookup.hint("broadcast") if is_broadcastable(lookup) else lookup, on, how
    )


def cross_join_catalog(
    rows: DataFrame, catalog: DataFrame, salt_cols: Sequence[str]
) -> DataFrame:
    """Cross join with a small, manually maintained table. A subsequent filter is pushed into the join.

    Used to build slices from contracts and groups and to attach the calendar. Not suitable for growing tables.
    Rows are salted by ``salt_cols`` and the catalog is replicated per salt, so the rows are not shuffled
    when the catalog can be broadcast, and are distributed evenly when it cannot.
    """
    salted = extend(rows, _lane=f"hash({', '.join(salt_cols)}) & {_NUM_SALTS - 1}")
    replicated = extend(catalog, _lane=f"explode(sequence(0, {_NUM_SALTS - 1}))")
    return salted.join(
        (
            replicated.hint("broadcast")
            if is_broadcastable(catalog, _NUM_SALTS)
            else replicated
        ),
        "_lane",
    ).drop("_lane")


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may be skewed on ``key`` to a DataFrame that was just aggregated by that key.

    Spark would reuse the summary's partitioning, but AQE splits skewed partitions only when both sides are
    reshuffled. Adding the key's hash to the join key forces that, at the cost of shuffling the summary again.
    """
    left, right = (
        extend(df, _key_hash=f"hash({', '.join(key)})") for df in (rows, summary)
    )
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def replace_by_key(
    existing: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing all rows for each key present in ``updates``.

    Keys are compared as structs, so the comparison is null-safe.
    """
    key_struct = f"struct({', '.join(key)})"
    update_keys = project(updates, _key=key_struct).distinct()
    unchanged = join_summary(
        extend(existing, _key=key_struct), update_keys, ["_key"], "left_anti"
    )
    return unchanged.drop("_key").unionByName(updates)
