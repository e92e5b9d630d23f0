"""Export detail rows that do not fit in a workbook as sorted CSV files, partitioned by key."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, monotonically_increasing_id
from pyspark.sql.types import DecimalType, StructType

from wattsettle.operators.ordered import with_input_order_row_numbers
from wattsettle.operators.relational import extend, project, union_by_name
from wattsettle.schemas import ID, TEXT, to_ddl, columns_of_type
from wattsettle.storage.commits import CommitLog

# Standard CSV that preserves surrounding whitespace and line breaks. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Part file names contain a five-digit task number, so they sort in task order up to this many tasks.
_MAX_FILES = 100_000
_INDEX = "index"


def read_export_index(
    spark: SparkSession, location: str, key_columns: Sequence[str]
) -> DataFrame:
    """Read the index that maps each exported key to its current ``folder``, relative to ``location``."""
    schema = to_ddl({**columns_of_type(ID, *key_columns), "folder": TEXT})
    return spark.read.csv(
        [f"{run_dir}/{_INDEX}" for run_dir in CommitLog(spark, location).folders()],
        schema,
        header=True,
    )


def _strip_trailing_zeros(df: DataFrame) -> DataFrame:
    """Format each decimal as its shortest exact string. Unlike a cast, ``try_cast`` never uses scientific notation."""
    decimal_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.dataType.scale
    ]
    # The lambda bypasses whole-stage codegen, whose output for a wide table is too large for the JVM to compile.
    trim_lambda = "text -> trim(TRAILING '.' FROM trim(TRAILING '0' FROM text))"
    trimmed_columns = {
        name: f"transform(array(try_cast(`{name}` AS string)), {trim_lambda})[0]"
        for name in decimal_columns
    }
    return extend(df, **trimmed_columns)


def export_sorted(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    location: str,
    scope: DataFrame | None = None,
) -> str:
    """Write CSV files partitioned by the IDs in ``key_columns`` and sorted by ``order_by``. Return the run directory.

    Rows are range-partitioned, so a large key spans several files whose names sort in read order.
    The input is not persisted, so recomputing it must produce the same rows, though their order may differ.
    Decimals are written without trailing fractional zeros.
    On commit, the export atomically replaces the partitions of its own keys and of those in ``scope``, which may
    now have no rows. Other partitions are unchanged. The CSV file under ``index`` lists all current partitions.
    """
    spark = df.sparkSession
    sort_columns = [*key_columns, *order_by]
    partition_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    file_limit = (
        [_MAX_FILES]
        if any(
            int(spark.conf.get(name, None) or 0) > _MAX_FILES
            for name in partition_settings
        )
        else []
    )

    def write_run(run_dir: str) -> None:
        # Presorting improves shuffle compression and keeps the generated row IDs deterministic across task retries.
        presorted_df = df.sortWithinPartitions(
            *sort_columns,
            *[f"`{name}`" for name in df.columns if name not in sort_columns],
        )
        numbered_df = extend(presorted_df, _copy=monotonically_increasing_id())
        partitioned_df = numbered_df.repartitionByRange(
            *file_limit, *sort_columns, "_copy"
        ).drop("_copy")
        _strip_trailing_zeros(
            partitioned_df.sortWithinPartitions(*sort_columns)
        ).write.partitionBy(*key_columns).options(**_CSV_OPTIONS).csv(run_dir)
        path_segments = [
            lit(run_dir.removeprefix(f"{location}/")),
            *[concat(lit(f"{name}="), name) for name in key_columns],
        ]
        new_index_df = extend(
            df.select(*key_columns).distinct(), folder=concat_ws("/", *path_segments)
        )
        replaced_keys_df = (
            new_index_df if scope is None else union_by_name([new_index_df, scope])
        )
        retained_index_df = read_export_index(spark, location, key_columns).join(
            replaced_keys_df, list(key_columns), "left_anti"
        )
        union_by_name([new_index_df, retained_index_df]).repartition(
            1
        ).sortWithinPartitions(*key_columns).write.csv(
            f"{run_dir}/{_INDEX}", header=True
        )

    return CommitLog(spark, location).commit(write_run, replaces_all=True)


def read_export(
    spark: SparkSession,
    location: str,
    schema: StructType,
    key_columns: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all current partitions, adding a ``row_no`` that numbers each key's rows from 1 in file order."""
    paths_by_run: dict[str, list[str]] = {}
    for (folder,) in (
        read_export_index(spark, location, key_columns).select("folder").collect()
    ):
        paths_by_run.setdefault(folder.rsplit("/", len(key_columns))[0], []).append(
            f"{location}/{folder}"
        )
    columns = [name for name in columns or schema.names if name not in key_columns]

    def read_partitions(paths: list[str], **extra_options: str) -> DataFrame:
        # The default nullValue is the empty string, which would make the reader parse "" as null too.
        options = {
            **_CSV_OPTIONS,
            "multiLine": True,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
            **extra_options,
        }
        csv_df = spark.read.schema(schema).options(**options).csv(paths)
        return project(csv_df, *key_columns, *columns, _file="_metadata.file_name")

    df = union_by_name(
        [
            read_partitions(paths, basePath=f"{location}/{run_dir}")
            for run_dir, paths in paths_by_run.items()
        ]
        or [read_partitions([])]
    )
    return project(
        with_input_order_row_numbers(df, key_columns, "_file", "row_no"),
        *key_columns,
        "row_no",
        *columns,
    )
