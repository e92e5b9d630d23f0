"""Tests for the resettlement jobs: outputs, reruns, interruptions and invalid input."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from tests.market import (
    make_contract,
    make_header,
    make_invoice,
    lookups,
    make_node,
    make_price,
    make_reading,
    make_sources,
    write_source_tables,
)
from tests.spreadsheets import read_workbook
from tests.support import collect_sorted_rows, collect_sorted_values
from wattsettle.jobs.migration import merge_invoices, migrate_legacy_invoices
from wattsettle.jobs.resettlement import export_slice_reports, run_resettlement
from wattsettle.schemas import TABLES
from wattsettle.storage.tables import StoredTable

JANUARY_SERIAL_TEXT = str((date(2023, 1, 1) - date(1899, 12, 30)).days)


@pytest.fixture
def two_clients(spark):
    lines = [
        make_invoice(node="b", loaded_at="2023-02-10"),
        make_invoice(
            node="a",
            line_no=2,
            concept="kW",
            quantity=10,
            amount=40_000,
            loaded_at="2024-03-01",
        ),
        make_invoice(client_code="B", amount=100),
        make_invoice(feed="legacy", amount=90_000),
    ]
    return make_sources(
        spark,
        contracts=[
            make_contract(),
            make_contract(contract_no=2, client_code="B", tender="T/2"),
        ],
        billing_headers=[make_header()],
        billing_nodes=[make_node()],
        invoices=lines,
        metered=[make_reading()],
        prices=[make_price(), make_price(price_set="resettled", energy_price=42)],
    )


@pytest.fixture
def input_dir(two_clients, tmp_path):
    return write_source_tables(two_clients, tmp_path / "input")


def test_resettlement_writes_results_and_workbooks_per_client(
    spark, input_dir, tmp_path
):
    output_dir = tmp_path / "output"
    stored_df = run_resettlement(spark, input_dir, str(output_dir))
    energy_columns = ("invoiced_kwh", "definitive_lv_kwh", "metered_hv_kwh")
    actual = collect_sorted_rows(
        stored_df, "client_code", "definitive_resettlement", *energy_columns
    )
    assert actual == [("A", 2652, 1000, 980, 0), ("B", -102, 1000, 0, 0)]
    written_paths = sorted(
        str(path.relative_to(output_dir)) for path in output_dir.glob("*/*.*")
    )
    assert written_paths == [
        "A/1-NORTE.xlsx",
        "A/T1 Alfa B1 1-NORTE.xlsx",
        "B/1-NORTE.xlsx",
        "B/T_2 Alfa B1 1-NORTE.xlsx",
    ]

    sheets = read_workbook(output_dir / written_paths[1])
    assert len(sheets) == 15 and sheets["CEN_Energia"] == sheets["EFACT_EST_CEN"] == [
        ["SIN_DATA"]
    ]
    for monthly_sheet in (sheets["ReliquidacionEFACT"], sheets["ResumenRetiros"]):
        assert monthly_sheet[:3] == [
            ["generator", "Alfa"],
            ["group", "NORTE"],
            ["block", "B1"],
        ]
        assert (monthly_sheet[5][0], monthly_sheet[-1][0], len(monthly_sheet)) == (
            JANUARY_SERIAL_TEXT,
            "Total",
            8,
        )
    assert Decimal(sheets["ReliquidacionEFACT"][-1][-1]) == 2652
    assert list(map(Decimal, sheets["ResumenRetiros"][-1][1:])) == [
        1000,
        1000,
        980,
        0,
        0,
    ]
    assert list(map(Decimal, sheets["ResumenMensual"][-1][1:6])) == [
        1000,
        10,
        48_000,
        40_000,
        88_000,
    ]
    header, *lines = sheets["FACT_EMITIDA"]
    assert [line[header.index("node")] for line in lines] == ["a", "b"]
    assert [sheets["SIGGE_P"][1], sheets["SIGGE_E"][1]] == lines
    assert Decimal(sheets["INTERESES"][1][-1]) == Decimal("0.0002")

    group_sheets = read_workbook(output_dir / written_paths[0])
    assert list(group_sheets) == ["Resumen", "ALFA_GX_B1"]
    assert (group_sheets["Resumen"][0], group_sheets["Resumen"][-1]) == (
        ["month", "ALFA_GX_B1"],
        ["Total", "2652.0000"],
    )


def test_debug_mode_does_not_write_result_tables(spark, input_dir, tmp_path):
    output_dir = tmp_path / "output"
    result_df = run_resettlement(spark, input_dir, str(output_dir), ["A"], debug=True)
    assert collect_sorted_values(result_df, "definitive_resettlement") == [2652]
    assert {path.suffix for path in output_dir.glob("*/*")} == {".xlsx"}


@pytest.mark.parametrize("job", [run_resettlement])
def test_invalid_input_fails_job_before_any_write(spark, input_dir, tmp_path, job):
    output_dir = tmp_path / "output"
    invoices_path = f"{input_dir}/invoices.parquet"
    with pytest.raises(ValueError, match="NOBODY"):
        job(spark, input_dir, str(output_dir), ["A", "NOBODY"])
    pq.write_table(pq.read_table(invoices_path).drop_columns("amount"), invoices_path)
    with pytest.raises(ValueError, match=r"invoices\.amount"):
        job(spark, input_dir, str(output_dir))
    assert not output_dir.exists()


def test_slices_with_the_same_file_name_do_not_overwrite_each_other(spark, tmp_path):
    colliding_contracts = [
        make_contract(client_code="../X", tender="T/"),
        make_contract(client_code="../X", tender="t?", contract_no=2),
    ]
    export_slice_reports(
        make_sources(spark, contracts=colliding_contracts), str(tmp_path)
    )
    written_paths = sorted(
        path.relative_to(tmp_path).parts[1:] for path in tmp_path.rglob("*.xlsx")
    )
    assert written_paths == [
        ("2", "t_ Alfa B1 1-NORTE.xlsx"),
        ("T_ Alfa B1 1-NORTE.xlsx",),
    ]


def test_migration_quarantines_unnumbered_rows_and_is_idempotent(spark, tmp_path):
    legacy = make_invoice(feed="legacy", month=None, group_id=None, amount=1)
    rows = [
        make_invoice(),
        legacy,
        legacy | {"folio": 2},
        legacy | {"folio": None},
        make_invoice(feed="ledger", line_no=None),
    ]
    other_group = {
        "kind": "contract_name",
        "client_code": "A",
        "label": "NORTE - ALFA ",
        "group_id": 7,
    }
    src = make_sources(spark, invoices=rows, lookups=lookups(other_group))
    for _ in range(2):
        merged_df = migrate_legacy_invoices(src, str(tmp_path))
    lines = collect_sorted_rows(
        merged_df, "folio", "feed", "origin", "in_both", "group_id", "amount"
    )
    assert lines == [
        (1, "current", "current", True, 1, 48_000),
        (2, "current", "legacy", False, 1, 1),
    ]
    assert (
        StoredTable(spark, f"{tmp_path}/unnumbered_invoices", TABLES["invoices"])
        .read()
        .count()
        == 1
    )
    backfilled_df = merged_df.select(*TABLES["invoices"])
    remerged_df = merge_invoices(
        src.replace(invoices=backfilled_df.union(src.invoices))
    )
    assert collect_sorted_rows(
        remerged_df, *backfilled_df.columns
    ) == collect_sorted_rows(backfilled_df)
