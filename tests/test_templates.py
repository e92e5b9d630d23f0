"""End-to-end tests for client-specific formulas and rates, from template parsing to stored results and workbooks."""

from datetime import date
from decimal import Decimal

import pytest

from tests.market import (
    make_contract,
    make_header,
    make_invoice,
    make_node,
    make_sources,
    write_source_tables,
)
from tests.spreadsheets import read_workbook, write_workbook
from tests.support import collect_sorted_rows
from wattsettle.jobs.resettlement import run_resettlement

JANUARY_SERIAL = (date(2023, 1, 1) - date(1899, 12, 30)).days


def write_template(
    template_dir, client_code: str, formulas: list[list], rates: list[list] = ()
) -> None:
    sheets = {
        "ReliquidacionEFACT": [["step", "formula"], *formulas],
        "INTERESES": [["month", "daily_rate"], *rates],
    }
    write_workbook(template_dir / f"Template_{client_code}.xlsx", sheets)


@pytest.fixture
def src(spark):
    return make_sources(
        spark,
        contracts=[make_contract(), make_contract(contract_no=2, client_code="B")],
        billing_headers=[make_header()],
        billing_nodes=[make_node()],
        invoices=[
            make_invoice(amount=88_000),
            make_invoice(client_code="B", amount=100),
        ],
    )


def test_template_is_applied_to_stored_results_and_workbooks(spark, src, tmp_path):
    input_dir = write_source_tables(src, tmp_path / "input")
    output_dir = tmp_path / "output"
    write_template(tmp_path, "A", [["interest", "=intereses"]])
    with pytest.raises(ValueError, match="interest formula of A"):
        run_resettlement(spark, input_dir, str(output_dir), template_dir=str(tmp_path))
    assert not output_dir.exists()

    write_template(
        tmp_path,
        "A",
        [["interest_days", "=MIN(payment_date - due_date, 5E1)"]],
        [[JANUARY_SERIAL, 0.001]],
    )
    results_df = run_resettlement(
        spark, input_dir, str(output_dir), template_dir=str(tmp_path)
    )
    assert collect_sorted_rows(
        results_df, "client_code", "definitive_resettlement"
    ) == [("A", 2730), ("B", -102)]
    sheets = read_workbook(output_dir / "A" / "T1 Alfa B1 1-NORTE.xlsx")
    assert Decimal(sheets["ReliquidacionEFACT"][-1][-2]) == 2730
    assert Decimal(sheets["INTERESES"][1][-1]) == Decimal("0.001")
    assert read_workbook(output_dir / "A" / "1-NORTE.xlsx")["Resumen"][-1] == [
        "Total",
        "2730.0000",
    ]
