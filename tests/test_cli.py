"""Tests for the command-line interface."""

import shutil
import uuid

import pytest
from tests.support import assert_results_equal
from wattsettle.catalog import QUERIES
from wattsettle.cli import main
from wattsettle.streaming.billing import upload_validation_report


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_query_saves_result_as_parquet(spark, small_dir, tmp_path):
    assert (
        main(["query", "booked_ledger", small_dir, "--save", str(tmp_path / "out")])
        == 0
    )
    assert_results_equal(
        spark.read.parquet(str(tmp_path / "out")),
        QUERIES["booked_ledger"](spark, small_dir),
    )


def test_stream_processes_available_data_and_exits(spark, small_dir, tmp_path):
    (tmp_path / "billing_uploads").mkdir()
    shutil.copy(f"{small_dir}/billing_uploads.parquet", tmp_path / "billing_uploads")
    assert (
        main(["stream", "upload-gate", small_dir, str(tmp_path), str(tmp_path / "out")])
        == 0
    )
    assert not upload_validation_report(spark, str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("resettle {input} {output} --client NOBODY", "Unknown clients"),
        ("withdrawals {input} {output} --window 2023-02-01 2023-01-01", "window"),
        ("load {output}/absent {output}", "no folder"),
        ("publish {input} results", "WATTSETTLE_JDBC_URL"),
    ],
)
def test_invalid_commands_log_error_and_write_nothing(
    spark, small_dir, tmp_path, caplog, command, complaint
):
    assert (
        main([arg.format(input=small_dir, output=tmp_path) for arg in command.split()])
        == 1
    )
    assert complaint in caplog.text and not list(tmp_path.iterdir())
