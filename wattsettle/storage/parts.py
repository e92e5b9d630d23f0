"""Partition-level overwrites for tables partitioned by columns such as client and month.

Each write is standard partitioned Parquet plus a small manifest of the partitions owned by it and by earlier writes.
Readers load all writes in a single scan. Superseded data is excluded by a filter on the partition columns,
so Spark skips it through the same partition pruning that applies to a query's client and month filters.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from wattsettle.operators.relational import extend, project, union_by_name
from wattsettle.schemas import (
    DERIVED_PARTITION_COLUMNS,
    ID,
    TEXT,
    Columns,
    to_ddl,
    columns_of_type,
)
from wattsettle.storage.folders import Folder

# This prefix exposes a write's directory name as an extra partition column. Names sort in write order.
WRITE_PREFIX = "write="

_MANIFEST_FILE = "_parts.json"


def _with_derived_partition_columns(
    rows: DataFrame, column_names: Iterable[str]
) -> DataFrame:
    return extend(
        rows,
        **{
            name: DERIVED_PARTITION_COLUMNS[name]
            for name in column_names
            if name in DERIVED_PARTITION_COLUMNS
        },
    )


@dataclass(frozen=True)
class Part:
    """A partition spec matching rows with one of the ``values`` in each listed column and a ``month`` in ``period``.

    Values are strings, or None for null. ``Part()`` matches the whole table.
    """

    values: Mapping[str, Sequence[str | None]] = field(default_factory=dict)
    period: Sequence[date] | None = None

    @classmethod
    def of(cls, rows: DataFrame, column_name: str) -> "Part":
        """Build a spec from the distinct values of one partition column in ``rows``."""
        values = (
            _with_derived_partition_columns(rows, [column_name])
            .selectExpr(f"string({column_name})")
            .distinct()
            .collect()
        )
        return cls({column_name: sorted((value for (value,) in values), key=str)})

    def holds(self) -> Column:
        """Return a predicate for rows matching this spec. It never evaluates to null."""
        predicate = col("month").between(*self.period) if self.period else lit(True)
        for name, values in self.values.items():
            predicate &= when(isnull(name), None in values).otherwise(
                col(name).cast(TEXT).isin(list(values))
            )
        return coalesce(predicate, lit(False))

    def covers(self, other: "Part") -> bool:
        """Return whether every row matching ``other`` is guaranteed to match this spec."""
        period, other_period = self.period, other.period
        covers_period = not period or bool(
            other_period
            and period[0] <= other_period[0]
            and other_period[1] <= period[1]
        )
        subset_checks = (
            name in other.values and {*other.values[name]} <= {*values}
            for name, values in self.values.items()
        )
        return covers_period and all(subset_checks)


def in_any_partition(parts: Iterable[Part]) -> Column:
    """Return a predicate for rows matching any of ``parts``, which must not be empty."""
    return greatest(lit(False), *[part.holds() for part in parts])


def is_laid_out(path: str) -> bool:
    """Return whether ``path`` is a partitioned write created by ``write_parts``."""
    return basename(path).startswith(WRITE_PREFIX)


def _parse_write_name(path: str) -> str:
    return basename(path).removeprefix(WRITE_PREFIX)


def _read_latest_manifest(
    spark: SparkSession, paths: Sequence[str]
) -> tuple[list[str], list[tuple[str, Part]]]:
    """Return the partition columns and the active (write name, partition spec) pairs."""
    latest_path = next(filter(is_laid_out, reversed(paths)), None)
    partition_columns, entries = (
        json.loads(Folder(spark, latest_path).read(_MANIFEST_FILE))
        if latest_path
        else ([], [])
    )
    parts = [
        (write_name, Part(values, period and [*map(date.fromisoformat, period)]))
        for write_name, values, period in entries
    ]
    return partition_columns, parts


def write_parts(
    rows: DataFrame,
    parts: Sequence[Part],
    folder_columns: Sequence[str],
    earlier: Sequence[str],
    folder: str,
) -> None:
    """Write the rows for ``parts`` and a manifest to a new ``folder``. ``earlier`` lists the table's existing paths."""
    existing_partition_columns, active_parts = _read_latest_manifest(
        rows.sparkSession, earlier
    )
    active_parts = [
        (write_name, old_part)
        for write_name, old_part in active_parts
        if not any(part.covers(old_part) for part in parts)
    ]
    if active_parts and existing_partition_columns != list(folder_columns):
        raise ValueError(
            f"The table is laid out by {', '.join(existing_partition_columns)}."
        )
    rows = _with_derived_partition_columns(rows, folder_columns)
    # Spark reads an empty-string partition value back as null, so escape it with a leading underscore.
    string_columns = [
        name for name, dtype in rows.dtypes if name in folder_columns and dtype == TEXT
    ]
    escaped_df = extend(
        rows,
        **{
            name: f"if(left({name}, 1) IN ('', '_'), '_' || {name}, {name})"
            for name in string_columns
        },
    )
    # Rebalancing writes one file per small partition and splits large partitions across tasks.
    escaped_df.hint("rebalance", *folder_columns).write.partitionBy(
        *folder_columns
    ).parquet(folder)
    active_parts += [(_parse_write_name(folder), part) for part in parts]
    manifest = [
        folder_columns,
        [
            (write_name, dict(part.values), part.period)
            for write_name, part in active_parts
        ],
    ]
    Folder(rows.sparkSession, folder).write(
        _MANIFEST_FILE, json.dumps(manifest, default=date.isoformat)
    )


def scan_partitions(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Columns,
    scan_unpartitioned: Callable[..., DataFrame],
) -> DataFrame:
    """Read a table's ``paths``, given oldest first, excluding rows superseded by a later write.

    ``scan_unpartitioned`` reads the paths not created by ``write_parts``. ``columns`` may include one of the
    ``DERIVED_PARTITION_COLUMNS`` so that filters on it benefit from partition pruning.
    """
    partition_columns, active_parts = _read_latest_manifest(spark, paths)
    if not active_parts:
        return _with_derived_partition_columns(scan_unpartitioned(*paths), columns)
    extra_columns = [name for name in partition_columns if name not in columns]
    columns = {**columns, **columns_of_type(ID, *extra_columns)}

    def is_current(write_name: Column) -> Column:
        return ~greatest(
            lit(False),
            *[
                (write_name < active_write) & part.holds()
                for active_write, part in active_parts
            ],
        )

    active_paths = [
        path
        for path in filter(is_laid_out, paths)
        if _parse_write_name(path) in dict(active_parts)
    ]
    stored_df = (
        spark.read.schema(to_ddl({**columns, "write": TEXT}))
        .option("basePath", dirname(active_paths[0]))
        .parquet(*active_paths)
    )
    string_columns = [name for name in partition_columns if columns[name] == TEXT]
    unescaped_df = extend(
        stored_df,
        **{
            name: f"if(startswith({name}, '_'), substring({name}, 2), {name})"
            for name in string_columns
        },
    )
    dfs = [project(unescaped_df.where(is_current(col("write"))), *columns)]
    last_write = ""
    for is_partitioned, path_group in groupby(paths, is_laid_out):
        if is_partitioned:
            last_write = max(map(_parse_write_name, path_group))
        else:
            dfs.append(
                _with_derived_partition_columns(
                    scan_unpartitioned(*path_group), columns
                ).where(is_current(lit(last_write)))
            )
    return union_by_name(dfs).drop(*extra_columns)
