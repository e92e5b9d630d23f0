"""Tests for tables partitioned by client and month: partition overwrites, files written and partition pruning."""

import random
import re
from datetime import date

import pytest
from tests.support import (
    assert_results_equal,
    get_executed_plan,
    create_df,
    collect_sorted_rows,
)
from wattsettle.plans.settlement import contract_statement
from wattsettle.schemas import DATE, ID, TEXT, to_ddl
from wattsettle.storage.folders import Folder
from wattsettle.storage.parts import Part
from wattsettle.storage.tables import StoredTable

COLUMNS = {"client_code": TEXT, "month": DATE, "value": ID}
PARTITION_COLUMNS = ("client_code", "month")
JAN = date(2023, 1, 1)
MID_JAN = date(2023, 1, 15)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)


@pytest.fixture
def rows(spark):
    return lambda records: create_df(spark, to_ddl(COLUMNS), records)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), COLUMNS)


def test_null_and_special_partition_values_round_trip(rows, table):
    codes = [
        None,
        "",
        " ",
        "_",
        "__HIVE_DEFAULT_PARTITION__",
        "007",
        "a/b=c%20*",
        "NULL",
        "x ",
        "É",
    ]
    input_df = rows(
        [(code, month, 1) for code in codes for month in (None, MID_JAN)] * 2
    )
    table.replace_parts(input_df, [Part()], PARTITION_COLUMNS)
    assert_results_equal(table.read(), input_df)


def test_random_appends_and_overwrites_match_in_memory_model(rows, table):
    rng = random.Random(4)
    partition_keys = [
        (code, month)
        for code in ("A", "B", "", None)
        for month in (None, JAN, MID_JAN, FEB, MAR)
    ]
    expected = [(*key, -1) for key in partition_keys]
    rows(expected).write.parquet(f"{table.location}.parquet")

    def matches_part(part: Part, code: str | None, month: date | None) -> bool:
        in_period = not part.period or (
            month is not None and part.period[0] <= month <= part.period[1]
        )
        return in_period and code in part.values.get("client_code", [code])

    for step in range(9):
        values = rng.choice(
            [
                {"client_code": ["A"]},
                {"client_code": ["A", None]},
                {"client_code": ["", "B"]},
            ]
        )
        part = Part(
            {} if step == 5 else values,
            rng.choice([None, (JAN, JAN), (MID_JAN, MAR)][step == 5 :]),
        )
        new_rows = [
            (*key, step)
            for key in partition_keys
            if matches_part(part, *key) and rng.random() < 0.6 and step
        ]
        if step % 4 == 3:
            table.append(rows(new_rows))
        else:
            table.replace_parts(rows(new_rows), [part], PARTITION_COLUMNS)
            expected = [row for row in expected if not matches_part(part, *row[:2])]
        expected += new_rows
        assert_results_equal(table.read(), rows(expected))


def test_overwritten_partitions_are_pruned_and_refreshes_do_not_accumulate_input_files(
    rows, table, tmp_path
):
    table.replace_parts(
        rows([(code, month, 0) for code in "AB" for month in (JAN, FEB, MAR)]),
        [Part()],
        PARTITION_COLUMNS,
    )
    (stale_file,) = tmp_path.rglob("client_code=A/month=2023-02-01/*.parquet")
    for value in (1, 2, 3):
        table.replace_parts(
            rows([("A", JAN, value)]),
            [Part({"client_code": ["A"]}, (JAN, FEB))],
            PARTITION_COLUMNS,
        )
    # Deliberately corrupt the stale file so the query fails if it reads it.
    stale_file.write_bytes(b"no longer Parquet")
    assert collect_sorted_rows(table.read()) == [
        ("A", JAN, 3),
        ("A", MAR, 0),
        ("B", JAN, 0),
        ("B", FEB, 0),
        ("B", MAR, 0),
    ]
    assert (
        len(table.read().inputFiles()) == 7
        and get_executed_plan(table.read()).count("FileScan") == 1
    )


def test_interrupted_overwrite_preserves_old_data_and_retry_succeeds(
    rows, table, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    old_rows = [("A", JAN, 0), ("A", FEB, 0)]
    refresh_args = (rows([("A", FEB, 1)]), [Part(period=(JAN, FEB))])
    table.replace_parts(rows(old_rows), [Part()], PARTITION_COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "touch", fail_commit)
        table.replace_parts(*refresh_args, PARTITION_COLUMNS)
    with pytest.raises(ValueError, match="laid out by client_code, month"):
        table.replace_parts(*refresh_args, ["month"])
    before_retry_df = table.read()
    table.replace_parts(*refresh_args, PARTITION_COLUMNS)
    assert collect_sorted_rows(before_retry_df) == old_rows and collect_sorted_rows(
        table.read()
    ) == [("A", FEB, 1)]


def test_overwrite_by_derived_partition_column_replaces_rows_in_unpartitioned_files(
    spark, tmp_path
):
    columns = {"header_id": ID, "value": ID}
    lines_table = StoredTable(spark, str(tmp_path / "lines"), columns)
    create_df(
        spark, to_ddl(columns), [(1, 0), (2**32, 0), (2**20, 0), (-1, 0), (None, 0)]
    ).write.parquet(f"{lines_table.location}.parquet")
    updates_df = create_df(spark, to_ddl(columns), [(2, 1), (None, 1)])
    lines_table.replace_parts(
        updates_df, [Part.of(updates_df, "header_block")], ["header_block"]
    )
    assert collect_sorted_rows(lines_table.read()) == [
        (None, 1),
        (-1, 0),
        (2, 1),
        (2**20, 0),
    ]
