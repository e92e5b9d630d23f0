"""Sorting and running totals over groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from wattsettle.functions.columns import Expr
from wattsettle.functions.decimals import add_known, zero_if_null
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project, summarize
from wattsettle.storage.scratch import materialize

# Positions are 64-bit integers: 2**14 positions per block, 2**25 blocks per parent block, and 2**25 parent blocks.
_BLOCK_BITS = (14, 25)


def sort_for_report(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | int],
    tiebreak: Expr = "xxhash64(*)",
) -> DataFrame:
    """Sort ascending by ``key`` and ``order_by``, nulls first. Integers in ``order_by`` are 1-based column ordinals.

    The result is range-partitioned. A large key spans multiple partitions, with ties distributed by ``tiebreak``.
    """
    sort_cols = [
        *key,
        *(
            rows.columns[column - 1] if isinstance(column, int) else column
            for column in order_by
        ),
    ]
    partitioned = extend(rows, _tiebreak=tiebreak).repartitionByRange(
        *sort_cols, "_tiebreak"
    )
    return partitioned.drop("_tiebreak").sortWithinPartitions(*sort_cols)


def with_input_order_row_numbers(
    rows: DataFrame, key: Sequence[str], chunk_id: Expr, name: str
) -> DataFrame:
    """Add 1-based row numbers per ``key``, ordered by ``chunk_id`` and then input order. The key must be non-null.

    Rows with the same key and chunk must be contiguous within one partition. Rows are materialized with their
    positions, which a small table of per-chunk offsets converts to row numbers, so the rows are never sorted.
    """
    indexed = materialize(
        extend(rows, _part=chunk_id, _position=monotonically_increasing_id())
    )
    chunks = summarize(
        indexed, *key, "_part", rows="count(*)", last_position="max(_position)"
    )
    last_row_number = F.sum("rows").over(Window.partitionBy(*key).orderBy("_part"))
    offsets = materialize(
        project(chunks, *key, "_part", _shift=last_row_number - col("last_position"))
    )
    return project(
        join_lookup(indexed, offsets, [*key, "_part"]),
        *rows.columns,
        **{name: "_position + _shift"}
    )


def with_row_numbers(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Number materialized rows from 1 per ``key`` by ``order_by``. Unlike a window, splits large keys across tasks."""
    return with_input_order_row_numbers(
        sort_for_report(rows, key, order_by), key, spark_partition_id(), name
    )


def with_sum_before(
    rows: DataFrame, key: Sequence[str], position: str, value: Expr, name: str
) -> DataFrame:
    """Add the exclusive running sum of ``value`` per ``key``, ordered by ``position``; 0 for the first row.

    ``position`` must be an integer that is unique within a key. A plain window would sort each key
    in a single task. Instead, each block of adjacent positions is sorted independently and offset by the
    total of the preceding blocks, so no window partition exceeds one block, however skewed the positions are.
    """
    return _with_preceding_aggregate(rows, key, position, value, name, F.sum, add_known)


def with_max_before(
    rows: DataFrame, key: Sequence[str], position: str, value: Expr, name: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows, or null if there is none. See ``with_sum_before``."""
    return _with_preceding_aggregate(rows, key, position, value, name, F.max, greatest)


def _with_preceding_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    value: Expr,
    name: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("_position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return aggregate("_value").over(window)

    def prefix_scan(level: DataFrame, block_bits: Sequence[int]) -> DataFrame:
        if not block_bits:
            return extend(level, _before=aggregate_preceding(*key))
        level = extend(level, _block=shiftright("_position", block_bits[0]))
        blocks = summarize(
            level, *key, "_block", _value=aggregate("_value")
        ).withColumnRenamed("_block", "_position")
        block_prefixes = project(
            prefix_scan(blocks, block_bits[1:]),
            *key,
            _block="_position",
            _carried="_before"
        )
        joined = extend(level, _before=aggregate_preceding(*key, "_block")).join(
            block_prefixes, [*key, "_block"]
        )
        return extend(joined, _before=combine("_before", "_carried")).drop(
            "_block", "_carried"
        )

    # With a nullable position, Spark would infer a different filter per level and rescan the input for each.
    scanned = prefix_scan(
        extend(rows, _position=zero_if_null(position), _value=value), _BLOCK_BITS
    )
    return scanned.withColumnRenamed("_before", name).drop("_position", "_value")
