"""Tests for resettlement business rules, using cases small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.market import (
    make_billing_v3_row,
    make_contract,
    make_dictionary_entry,
    make_billing_v2_row,
    make_header,
    make_invoice,
    lookups,
    make_node,
    make_price,
    make_reading,
    make_sources,
    terms,
)
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    collect_sorted_values,
)
from wattsettle.analytics.resettlement import compute_carried_balance
from wattsettle.codes import ENERGY_CLASS, POWER_CLASS
from wattsettle.operators.relational import union_by_name
from wattsettle.plans import billing, invoices, metering, settlement
from wattsettle.plans.interest import report_missing_terms
from wattsettle.quality.statements import find_zero_months
from wattsettle.sources.tables import read_sources

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


@pytest.fixture
def worked_example(spark):
    lines = [
        make_invoice(),
        make_invoice(),
        make_invoice(line_no=2, concept="KW ", quantity=10, amount=40_000),
    ]
    return make_sources(
        spark,
        billing_headers=[make_header()],
        billing_nodes=[make_node()],
        invoices=lines,
    )


def test_contract_statement_matches_worked_example(worked_example):
    columns = (
        "month",
        "billed",
        "definitive",
        "difference",
        "interest_days",
        "interest_factor",
        "interest",
        "total",
    )
    assert collect_sorted_rows(
        settlement.contract_statement(worked_example), *columns
    ) == [
        (JANUARY, 88_000, 90_600, 2600, 100, Decimal("0.02"), 52, 2652),
        (FEBRUARY, 0, 0, 0, None, None, 0, 0),
    ]


def test_contract_statement_accepts_custom_interest_rule(worked_example):
    statement_df = settlement.contract_statement(
        worked_example, lambda rate, days: F.pow(1 + rate, days) - 1
    )
    assert collect_sorted_values(statement_df, "interest") == [0, Decimal("52.5182")]


def test_carried_balance_accrues_interest_in_months_without_data(spark):
    src = make_sources(
        spark, invoices=[make_invoice()], month_terms=[terms(), terms(month=FEBRUARY)]
    )
    balances_df = compute_carried_balance(
        settlement.compute_monthly_differences(src), src.month_terms
    )
    assert collect_sorted_rows(
        balances_df, "month", "opening", "interest", "closing"
    ) == [
        (JANUARY, 0, 0, -48_000),
        (FEBRUARY, -48_000, Decimal("-268.8"), Decimal("-48268.8")),
    ]


def test_months_without_terms_are_reported(spark, caplog):
    src = make_sources(
        spark,
        month_terms=[terms(daily_rate=None), terms(month="2022-12-01", due_date=None)],
    )
    assert report_missing_terms(src.in_windows) == [JANUARY, FEBRUARY]
    assert report_missing_terms(src) == [date(2022, 12, 1), JANUARY]
    assert "2023-02-01" in caplog.text


def test_billing_drops_unmapped_rows_and_keeps_months_without_factors(spark):
    unmapped_headers = [
        make_header(header_id=2, supplier_name=None),
        make_header(header_id=3, distributor_code="D9"),
    ]
    headers = [make_header(month=FEBRUARY), *unmapped_headers]
    src = make_sources(
        spark,
        billing_headers=headers,
        billing_nodes=[make_node(node_id=key, header_id=key) for key in (1, 2, 3)],
    )
    lines_df = billing.definitive_billing(src)
    assert collect_sorted_rows(
        lines_df, "header_id", "energy_total", "energy_total_adj"
    ) == [(1, 50_000, None)]


def test_blocks_match_as_literal_substrings(spark):
    contracts = [
        make_contract(contract_no=number, block=block)
        for number, block in enumerate(["B1", "b1a", "B_A", "B%"])
    ]
    dictionary = [
        make_dictionary_entry(contract_code="C-B1A", generator_text="alfa / alf spa")
    ]
    src = make_sources(
        spark,
        contracts=contracts,
        billing_v3=[make_billing_v3_row()],
        billing_v3_dictionary=dictionary,
    )
    assert collect_sorted_values(billing.billing_lines(src, [3]), "contract_no") == [
        0,
        1,
    ]


def test_billing_computes_prices_for_v2_and_v3_layouts(spark):
    src = make_sources(
        spark,
        billing_v2=[
            make_billing_v2_row(),
            make_billing_v2_row(price_version="itd "),
            make_billing_v2_row(price_version="ITP", energy_usd_mwh=1),
        ],
        billing_v3=[make_billing_v3_row()] * 3,
        billing_v3_dictionary=[make_dictionary_entry()] * 3,
    )
    prices = collect_sorted_rows(
        billing.definitive_billing(src),
        "header_id",
        "energy_price",
        "energy_price_adj",
        "power_price",
    )
    assert prices == [
        (None, 48, Decimal("48.96"), 6400),
        (-1, 40, Decimal("8.16"), None),
    ]


def test_withdrawals_include_headers_without_lines_and_exclude_v3_layout(spark):
    src = make_sources(
        spark,
        billing_headers=[make_header()],
        billing_v2=[
            make_billing_v2_row(node="X", withdrawn_kwh=5),
            make_billing_v2_row(node="Y", withdrawn_kwh=5),
        ],
        billing_v3=[make_billing_v3_row()],
        billing_v3_dictionary=[make_dictionary_entry(withdrawn_kwh=7)],
    )
    assert collect_sorted_values(
        billing.definitive_withdrawals_lv(src), "withdrawn_kwh"
    ) == [5, 980]


def test_prices_differing_only_in_node_factor_produce_two_estimates(spark):
    prices = [
        make_price(),
        make_price(node_hv="SE2"),
        make_price(energy_node_factor=1),
        make_price(price_set="resettled", energy_price=1),
    ]
    src = make_sources(
        spark,
        billing_headers=[make_header()],
        billing_nodes=[make_node(), make_node(node_id=2, node="?")],
        prices=prices,
    )
    assert collect_sorted_rows(
        billing.estimated_billing(src), "node_id", "energy_total"
    ) == [(1, 40_000), (1, 40_000), (2, None)]


def test_only_legacy_feed_keeps_lines_with_null_folio(spark):
    legacy_invoice = make_invoice(feed="legacy", folio=None, month=None, group_id=None)
    src = make_sources(
        spark,
        invoices=[
            make_invoice(folio=None),
            legacy_invoice,
            legacy_invoice | {"memo": "unknown"},
        ],
    )
    assert invoices.issued_invoices(src).isEmpty()
    assert collect_sorted_values(invoices.issued_invoices_legacy(src), "month") == [
        None,
        JANUARY,
    ]


def test_period_bounds_are_inclusive(spark):
    months = ["2022-12-31", "2023-01-01", "2023-02-01", "2023-02-02", None]
    src = make_sources(spark, invoices=[make_invoice(month=month) for month in months])
    assert collect_sorted_values(invoices.issued_invoices(src), "month") == [
        JANUARY,
        FEBRUARY,
    ]


def test_count_weighted_price_totals_match_detail_rows(spark):
    prices = [
        make_price(),
        make_price(),
        make_price(energy_price=41),
        *[make_price(price_set="resettled", energy_price=50)] * 2,
    ]
    prices.append(make_price(node_hv="SE2", node="N 110"))
    src = make_sources(
        spark, metered=[make_reading(), make_reading(node_hv="SE2")], prices=prices
    )
    detail_rows = collect_sorted_rows(
        metering.metered_valued(src, metering.ENERGY), "v_total", "r_total"
    )
    assert detail_rows == [(None, None), *[(2000, 2500)] * 4, *[(2050, 2500)] * 2]
    monthly_df = settlement.metered_resettlement(src)
    assert collect_sorted_rows(monthly_df, "billed", "definitive", "unpriced_rows") == [
        (12_100, 15_000, 1)
    ]


def test_rows_and_mappings_are_isolated_per_client(spark):
    contracts = [make_contract(), make_contract(contract_no=2, client_code="B")]
    src = make_sources(
        spark,
        contracts=contracts,
        billing_headers=[make_header()],
        billing_nodes=[make_node()],
        invoices=[make_invoice(client_code="B")],
    )
    january_df = settlement.monthly_resettlement(src).where(col("month") == JANUARY)
    assert collect_sorted_rows(january_df, "contract_no", "billed", "definitive") == [
        (1, 0, 90_600),
        (2, 48_000, 0),
    ]


def test_non_empty_source_takes_precedence_even_with_null_amounts(spark):
    readings = [make_reading(), make_reading(month=FEBRUARY)]
    prices = [
        make_price(month=month, price_set=name)
        for month in (JANUARY, FEBRUARY)
        for name in ("in_force", "resettled")
    ]
    src = make_sources(
        spark, invoices=[make_invoice(amount=None)], metered=readings, prices=prices
    )
    assert collect_sorted_rows(
        settlement.best_available_resettlement(src),
        "month",
        "billed_source",
        "billed",
        "definitive",
    ) == [
        (JANUARY, "FACT_EMITIDA", 0, 2000),
        (FEBRUARY, "FACT_EST_CEN", 2000, 2000),
    ]


def test_full_run_matches_union_of_per_client_runs(spark, damaged_dir):
    src = read_sources(spark, damaged_dir)
    per_client_df = union_by_name(
        billing.definitive_billing(src.for_clients([code])) for code in src.client_codes
    )
    assert_results_equal(billing.definitive_billing(src), per_client_df)


def test_run_for_selected_slices_matches_filtered_full_run(spark, damaged_dir):
    src = read_sources(spark, damaged_dir)
    slices_df = spark.range(1, 4).selectExpr("id AS contract_no", "id AS group_id")
    expected_df = billing.definitive_billing(src).join(
        slices_df, ["contract_no", "group_id"]
    )
    assert_results_equal(
        billing.definitive_billing(src.for_slices(slices_df)), expected_df
    )


@pytest.mark.parametrize(
    "lines", [invoices.issued_invoices, invoices.issued_invoices_legacy]
)
def test_union_of_energy_and_power_lines_equals_all_lines(spark, damaged_dir, lines):
    src = read_sources(spark, damaged_dir)
    assert_results_equal(
        lines(src), lines(src, [ENERGY_CLASS]).union(lines(src, [POWER_CLASS]))
    )
