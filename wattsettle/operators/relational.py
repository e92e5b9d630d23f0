"""Projection, aggregation and union helpers that take computed columns as keyword arguments."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from wattsettle.functions.columns import Expr, as_column


def extend(rows: DataFrame, /, **exprs: Expr) -> DataFrame:
    """Add the computed columns, replacing any existing columns of the same name."""
    return (
        rows.withColumns({name: as_column(expr) for name, expr in exprs.items()})
        if exprs
        else rows
    )


def project(rows: DataFrame, /, *cols: str, **exprs: Expr) -> DataFrame:
    """Select the named and computed columns. A computed column also listed in ``cols`` takes that position."""
    if not all(isinstance(expr, str) for expr in exprs.values()):
        return project(extend(rows, **exprs), *cols, *exprs)
    select_exprs = {name: f"`{name}`" for name in cols} | {
        name: f"{expr} AS `{name}`" for name, expr in exprs.items()
    }
    return rows.selectExpr(*select_exprs.values())


def summarize(rows: DataFrame, /, *key: str, **aggregates: Expr) -> DataFrame:
    """Group by ``key`` and compute the given aggregates."""
    return (
        rows.groupBy(*key)
        .agg(*map(as_column, aggregates.values()))
        .toDF(*key, *aggregates)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def where_not_null(rows: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``. Unlike ``dropna``, this predicate is pushed down to the file scan."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in cols))
