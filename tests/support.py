"""Test helpers for building small DataFrames and source tables and comparing results with SQL specifications."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattsettle.schemas import TABLES, to_ddl


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Decimals and dates may be strings, and omitted columns are null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    typed_records = [
        {
            field.name: _coerce_value(record.get(field.name), field.type)
            for field in arrow_schema
        }
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_records, arrow_schema), spark_schema
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    return create_df(spark, to_ddl(TABLES[name]), rows)


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _to_multiset(result: pa.Table) -> Counter:
    return Counter(
        zip(
            *[map(_to_hashable, column.to_pylist()) for column in result.columns],
            strict=True,
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [
        _to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a directory of source tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order but counting duplicates."""
    actual_table, expected_table = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    columns = [
        [(field.name, _format_type(field.type)) for field in result.schema]
        for result in (actual_table, expected_table)
    ]
    assert (
        columns[0] == columns[1]
    ), f"columns differ: {set(columns[0]) ^ set(columns[1])}"
    if not any(pa.types.is_nested(field.type) for field in actual_table.schema):
        sort_keys = [(name, "ascending") for name in actual_table.column_names]
        if (
            actual_table.sort_by(sort_keys).columns
            == expected_table.sort_by(sort_keys).columns
        ):
            return
    actual_counts = _to_multiset(actual_table)
    expected_counts = _to_multiset(expected_table)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:2]}; {len(missing)} lacking: {missing[:2]}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
