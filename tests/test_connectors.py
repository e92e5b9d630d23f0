"""Tests for CSV exports, databases, client tables and ad hoc SQL. Edge-case strings and credentials are synthetic."""

import csv
import uuid
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import rand

from tests.damage import EDGE_CASE_STRINGS
from tests.market import make_invoice, make_price, make_sources
from tests.support import (
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)
from wattsettle.plans.prices import SUBSTATION_JOIN_KEY, substation_prices
from wattsettle.sinks.delimited import export_sorted, read_export
from wattsettle.sources.adhoc import run_sql
from wattsettle.sources.clients import ClientTables, summarize_invoice_tables
from wattsettle.sources.tables import read_table


def test_export_round_trips_strings_in_sorted_order(spark, tmp_path):
    texts = [
        None,
        *sorted(
            [*EDGE_CASE_STRINGS, "\r", "\n", "a\rb", '""', "#x", "\\", "\x00", "É"]
        ),
    ]
    df = create_df(
        spark,
        "k long, text string, amount decimal(20,4)",
        [(1, text, "0.0001") for text in reversed(texts)],
    )
    export_sorted(df, ["k"], ["text"], str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), df.schema, ["k"]), "row_no", "text"
    ) == list(enumerate(texts, 1))


def test_skewed_key_spans_files_named_in_row_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("if(id < 800, 1, 2) AS k", "id").orderBy(rand(1))
    files = sorted(
        Path(export_sorted(df, ["k"], ["id"], str(tmp_path)), "k=1").glob("*.csv")
    )
    assert len(files) > 3
    written_ids = [
        int(row["id"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert written_ids == list(range(800))
    numbered_df = read_export(spark, str(tmp_path), df.schema, ["k"])
    assert collect_sorted_rows(numbered_df, "id", "row_no") == [
        (i, i % 800 + 1) for i in range(900)
    ]


def test_export_rerun_overwrites_only_keys_in_scope(spark, tmp_path):
    df = create_df(spark, "k long, id long", [(1, 10), (1, 11), (2, 20), (3, 30)])
    location = str(tmp_path)
    assert read_export(spark, location, df.schema, ["k"]).isEmpty()
    export_sorted(df, ["k"], ["id"], location)
    rerun_dir = export_sorted(
        df.where("id = 11"),
        ["k"],
        ["id"],
        location,
        scope=create_df(spark, "k long", [(1,), (3,)]),
    )
    assert collect_sorted_rows(read_export(spark, location, df.schema, ["k"])) == [
        (1, 1, 11),
        (2, 1, 20),
    ]
    (index_file,) = Path(rerun_dir, "index").glob("*.csv")
    partition_dirs = {
        row["k"]: tmp_path / row["folder"]
        for row in csv.DictReader(index_file.read_text().splitlines())
    }
    assert (
        list(partition_dirs) == ["1", "2"]
        and partition_dirs["1"] == Path(rerun_dir, "k=1")
        and list(partition_dirs["2"].glob("*.csv"))
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("1 AS k", "'same' AS text")
    assert (
        len(
            list(
                Path(export_sorted(df, ["k"], ["text"], str(tmp_path))).glob(
                    "k=1/*.csv"
                )
            )
        )
        == 8
    )
    assert collect_sorted_values(
        read_export(spark, str(tmp_path), df.schema, ["k"]), "row_no"
    ) == list(range(1, 901))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_exported_exactly_in_order_and_without_padding(
    spark, tmp_path, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    decimal_strings = [
        "-9999999999.9999999999",
        "-100",
        "0",
        "0.0000000001",
        "9.05",
        "10",
        "100.5",
    ]
    df = create_df(
        spark,
        "k long, x decimal(20,10), whole decimal(5,0)",
        [(1, text, 100) for text in [*decimal_strings, None]],
    )
    files = sorted(
        Path(export_sorted(df, ["k"], ["x"], str(tmp_path)), "k=1").glob("*.csv")
    )
    lines = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert lines == [f"{text},100" for text in ["", *decimal_strings]]
    assert_results_equal(
        read_export(spark, str(tmp_path), df.schema, ["k"]).drop("row_no"), df
    )


def test_export_writes_no_intermediate_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "parquet")
    df = spark.range(50).selectExpr("1 AS k", "CAST(50 - id AS decimal(9,2)) AS x")
    files = sorted(
        Path(export_sorted(df, ["k"], ["x"], str(tmp_path)), "k=1").glob("*.csv")
    )
    assert [
        float(line) for file in files for line in file.read_text().splitlines()[1:]
    ] == list(range(1, 51))


def test_join_key_sorts_contract_prices_contiguously_by_month(spark):
    prices = [
        make_price(month=f"2023-0{month}-01", node_hv=f"SE{i}")
        for i in range(20)
        for month in (1, 2, 3)
    ]
    sorted_rows = (
        substation_prices(make_sources(spark, prices=prices))
        .orderBy(*SUBSTATION_JOIN_KEY)
        .collect()
    )
    assert len(list(groupby(row.month for row in sorted_rows))) == 3
    assert len({row.key_hash for row in sorted_rows}) == len(prices)


def test_each_client_reads_only_its_own_table(spark, tmp_path):
    tables = ClientTables(spark, str(tmp_path), "invoices")
    rows = [
        make_invoice(amount=1),
        make_invoice(amount=2),
        make_invoice(folio=None),
        *(make_invoice(client_code=code) for code in "BC"),
    ]
    tables.write(table(spark, "invoices", rows), ["A", "B", "IDLE"])
    assert collect_sorted_rows(
        summarize_invoice_tables(tables, ["A", "IDLE", "C", "../B", "A"]).drop(
            "table_name"
        )
    ) == [
        ("../B", "refused", None, None, None),
        ("A", "ok", 3, 1, 48_003),
        ("C", "missing", None, None, None),
        ("IDLE", "ok", 0, 0, 0),
    ]


def test_bound_parameters_prevent_sql_injection(spark):
    payload = "' OR '1'='1 {invoices} :x ?"
    src = make_sources(
        spark, invoices=[make_invoice(folio=1), make_invoice(folio=2, memo=payload)]
    )
    assert collect_sorted_rows(
        run_sql(
            src, "SELECT folio FROM {invoices} WHERE memo = :memo", {"memo": payload}
        )
    ) == [(2,)]
    assert collect_sorted_rows(
        run_sql(
            src,
            "SELECT folio FROM {invoices} WHERE memo = ? AND folio > ?",
            [payload, 0],
        )
    ) == [(2,)]


def test_only_table_placeholders_are_substituted(spark):
    src = make_sources(spark, invoices=[make_invoice(folio=1), make_invoice(folio=22)])
    statement = "SELECT folio, '{invoices}}' FROM {invoices} WHERE string(folio) RLIKE '^[0-9]{1}$' /* {note} */"
    assert collect_sorted_rows(run_sql(src, statement)) == [(1, "{invoices}}")]
    assert collect_sorted_rows(run_sql(src, "SELECT '{1}'")) == [("{1}",)]
