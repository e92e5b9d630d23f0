"""Test reports against hand-calculated results on small datasets covering nulls, ties, duplicates and thresholds.

In the test data, a billing header with its node line totals 90,600, and January's interest rate is 2%.
"""

from datetime import date, datetime
from decimal import Decimal

from tests.market import (
    TAG_V1,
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
    write_source_tables,
)
from tests.support import collect_sorted_rows, table
from wattsettle.analytics import activity, prices, resettlement
from wattsettle.audits import billing, documents, invoice_lines, metering, tags
from wattsettle.jobs.tag_repair import get_added_tags_table, repair_tag_maps_and_compare
from wattsettle.plans import invoices, settlement
from wattsettle.plans.notes import resettlement_notes
from wattsettle.quality.statements import find_months_missing_interest_terms
from wattsettle.sources.tables import read_sources, read_table

JAN, FEB, MAR, APR, MAY, JUN = (date(2023, month, 1) for month in range(1, 7))
PUBLISHED_BILLING = {"billing_headers": [make_header()], "billing_nodes": [make_node()]}
BOTH_PRICES = [make_price(), make_price(price_set="resettled", energy_price=42)]
SOUTH_GROUP_LOOKUP = {"kind": "group", "label": "SUR", "group_id": 2}
EXCLUDED_GROUP_LOOKUP = {"kind": "group", "label": "ISLA", "group_id": 12}


def test_booked_invoices(spark):
    sale = make_invoice(
        generator_text="ALFA_GX", article="venta ppa energia ", amount=10
    )
    excluded_cases = [
        {"article": "OTRO"},
        {"group_id": -1},
        {"month": MAR},
        {"generator_text": "ALF"},
    ]
    rows = [
        sale,
        sale,
        sale | {"concept": None},
        sale | {"folio": None, "amount": None},
        *(sale | c for c in excluded_cases),
    ]
    booked_df = invoices.booked_invoices(make_sources(spark, invoices=rows))
    assert collect_sorted_rows(booked_df, "folio", "account", "amount") == [
        (None, -1, None),
        (1, -1, 30),
    ]


def test_booked_ledger(spark):
    posting = make_invoice(
        feed="ledger",
        generator_text="ALF SPA",
        account=7,
        loaded_at="2023-02-10 08:00",
        amount=10,
    )
    overrides = [
        {},
        {"loaded_at": "2023-02-10 23:59"},
        {"account": 8},
        {"month": None},
        {"group_id": None},
    ]
    booked_df = invoices.booked_ledger(
        make_sources(spark, invoices=[posting | override for override in overrides])
    )
    posted_on = date(2023, 2, 10)
    expected = [
        (None, posted_on, 7, 10),
        (JAN, posted_on, 7, 20),
        (JAN, posted_on, 8, 10),
    ]
    assert (
        collect_sorted_rows(booked_df, "month", "posted_on", "account", "amount")
        == expected
    )


def test_data_availability(spark):
    src = make_sources(
        spark,
        month_terms=[terms(month=month) for month in (JAN, FEB, MAR, APR)],
        invoices=[make_invoice(folio=None, concept="unknown", amount=None)],
        billing_headers=[make_header(month=FEB), make_header(header_id=2, month=MAR)],
        billing_nodes=[make_node()],
        billing_v2=[
            make_billing_v2_row(month=APR),
            make_billing_v2_row(price_version="ITP"),
        ],
        billing_v3=[make_billing_v3_row(month=MAR)],
    )
    assert [
        row[2:] for row in collect_sorted_rows(settlement.data_availability(src))
    ] == [
        (JAN, 1, 0, 0, "FACT_EMITIDA", "SIN_DATA"),
        (FEB, 0, 1, 1, "FACT_EST_EFACT", "EFACT_CNE"),
        (MAR, 0, 0, 0, "SIN_DATA", "SIN_DATA"),
        (APR, 0, 0, 1, "SIN_DATA", "EFACT_CNE"),
    ]


def test_resettlement_gap_breaks_ties_by_earliest_month(spark):
    lines = [make_invoice(month=FEB, amount=-102)]
    src = make_sources(
        spark,
        lookups=lookups(SOUTH_GROUP_LOOKUP),
        invoices=lines,
        metered=[make_reading()],
        prices=BOTH_PRICES,
    )
    assert collect_sorted_rows(settlement.resettlement_gap(src)) == [
        (1, 1, 102, 102, 0, JAN, -102),
        (1, 2, 0, 0, 0, None, None),
    ]


def test_months_missing_interest_terms(spark):
    lines = [make_invoice(amount=5), make_invoice(group_id=2, amount=-7)]
    src = make_sources(
        spark,
        lookups=lookups(SOUTH_GROUP_LOOKUP),
        month_terms=[terms(daily_rate=None)],
        invoices=lines,
    )
    result_df = find_months_missing_interest_terms(settlement.contract_statement(src))
    assert collect_sorted_rows(result_df) == [
        (JAN, "rate", 2, 7, -5),
        (FEB, "dates", 0, 0, 0),
    ]


def test_unmapped_tags(spark):
    def make_tag_mapping(code: str, group_id: int) -> dict:
        return {
            "kind": "tag_v1",
            "client_code": "A",
            "label": TAG_V1.replace("D1", code),
            "group_id": group_id,
        }

    headers = [make_header(distributor_code=code) for code in ("D1", "D2", "D3", None)]
    headers += [
        make_header(distributor_code="d3", month=None, withdrawn_kwh=None),
        make_header(generator_text="Beta"),
    ]
    src = make_sources(
        spark,
        contracts=[make_contract(), make_contract(contract_no=2)],
        lookups=lookups(
            EXCLUDED_GROUP_LOOKUP,
            make_tag_mapping("D2", 12),
            make_tag_mapping("D3", -1),
        ),
        billing_headers=headers,
        billing_v2=[make_billing_v2_row(distributor_code=None)] * 2
        + [make_billing_v2_row(distributor_code=None, price_version="ITP")],
    )
    assert collect_sorted_rows(tags.unmapped_tags(src)) == [
        ("A", 1, None, 1, 980, JAN, JAN),
        ("A", 1, TAG_V1.replace("D1", "D3").lower(), 2, 980, JAN, JAN),
        ("A", 2, None, 2, 200, JAN, JAN),
    ]


def test_slice_overlaps(spark):
    src = make_sources(
        spark,
        contracts=[
            make_contract(),
            make_contract(contract_no=2, block="B"),
            make_contract(contract_no=3, block="Supply"),
        ],
        billing_headers=[make_header(), make_header(header_id=2, withdrawn_kwh=None)],
        billing_v2=[make_billing_v2_row()] * 2,
        billing_v3=[make_billing_v3_row()] * 2,
        billing_v3_dictionary=[
            make_dictionary_entry(),
            make_dictionary_entry(withdrawn_kwh=5),
        ],
    )
    assert collect_sorted_rows(
        tags.slice_overlaps(src),
        "layout",
        "contract_no_a",
        "contract_no_b",
        "shared_rows",
        "kwh",
    ) == [
        (1, 1, 2, 2, 980),
        (1, 1, 3, 2, 980),
        (1, 2, 3, 2, 980),
        (2, 1, 2, 1, 100),
        (3, 1, 2, 1, 200),
    ]


def test_layout_overlaps(spark):
    src = make_sources(
        spark,
        billing_headers=[
            make_header(),
            make_header(point="p1 ", withdrawn_kwh=990),
            make_header(point="P2"),
            make_header(point=None),
        ],
        billing_v2=[
            make_billing_v2_row(),
            make_billing_v2_row(point="P2", price_version="ITP"),
            make_billing_v2_row(point=None),
        ],
        billing_v3=[make_billing_v3_row()],
        billing_v3_dictionary=[
            make_dictionary_entry(withdrawn_kwh=5),
            make_dictionary_entry(point="P2", point_id=2),
        ],
    )
    assert collect_sorted_rows(billing.find_layout_overlaps(src)) == [
        (JAN, "c-b1", "p1", "1,2,3", 990, None, 5)
    ]


def test_header_node_balance_ten_percent_tolerance_is_inclusive(spark):
    node_energy = [
        (1, 55),
        (1, 55),
        (2, "110.0001"),
        (4, None),
        (9, 1),
        (None, 1),
        (None, 2),
    ]
    src = make_sources(
        spark,
        billing_headers=[
            make_header(header_id=header_id, withdrawn_kwh=100)
            for header_id in (1, 2, 3, 4)
        ],
        billing_nodes=[
            make_node(header_id=header_id, energy=kwh) for header_id, kwh in node_energy
        ],
    )
    assert collect_sorted_rows(
        billing.check_header_node_balance(src),
        "header_id",
        "finding",
        "node_lines",
        "node_kwh",
    ) == [
        (None, "no_header", 2, 3),
        (2, "unbalanced", 1, Decimal("110.0001")),
        (3, "no_lines", 0, None),
        (4, "no_quantity", 1, None),
        (9, "no_header", 1, 1),
    ]


def test_dictionary_coverage(spark):
    facts = [make_billing_v3_row(point_id=point_id) for point_id in (1, 2, 2, None)] + [
        make_billing_v3_row(point_id=2, energy_total=None, power_total=5)
    ]
    entries = [
        make_dictionary_entry(point_id=point_id) for point_id in (1, 1, 2, None)
    ] + [make_dictionary_entry(point_id=2, withdrawn_kwh=1)]
    result_df = billing.check_dictionary_coverage(
        make_sources(spark, billing_v3=facts, billing_v3_dictionary=entries)
    )
    assert [row[5:] for row in collect_sorted_rows(result_df)] == [
        (None, "missing", 0, 1, 8000),
        (2, "ambiguous", 2, 2, 8005),
    ]


def test_invoice_exclusions_report_first_matching_reason(spark):
    overrides = [
        {},
        {"month": "2023-01-15"},
        {"concept": "?"},
        {"folio": None},
        {"source_block": "B9"},
        {"group_id": 12},
    ]
    rows = [make_invoice(amount=None)]
    for override in [*overrides, {"group_id": -1}]:
        rows.append(rows[-1] | override | {"amount": len(rows)})
    src = make_sources(
        spark,
        contracts=[make_contract(), make_contract(contract_no=2)],
        lookups=lookups(EXCLUDED_GROUP_LOOKUP),
        invoices=rows,
    )
    assert collect_sorted_rows(
        invoice_lines.summarize_invoice_exclusions(src), "amount", "reason", "row_count"
    ) == [
        (1, "counted", 2),
        (2, "outside_window", 1),
        (3, "no_class", 1),
        (4, "no_folio", 1),
        (5, "no_contract", 1),
        (6, "excluded_group", 1),
        (7, "no_group", 1),
    ]


def test_unmapped_invoice_texts(spark):
    rows = [
        make_invoice(concept="Peaje", memo="?", amount=1),
        make_invoice(concept="PEAJE ", amount=None),
        make_invoice(concept=None),
    ]
    rows += [
        make_invoice(feed="legacy", client_code="B", amount=2),
        make_invoice(feed="ledger", concept="?"),
    ]
    assert collect_sorted_rows(
        invoice_lines.find_unmapped_invoice_texts(make_sources(spark, invoices=rows))
    ) == [
        ("A", "concept", None, 1, 48_000),
        ("A", "concept", "peaje", 2, 1),
        ("B", "contract_name", "norte - alfa", 1, 2),
        ("B", "memo", "january", 1, 2),
    ]


def test_reloaded_invoices(spark):
    loads = [
        (1, 1, 5),
        (1, 1, 7),
        (1, 2, None),
        (1, 3, 4),
        (2, 1, 9),
        (2, 1, 9),
        (3, 1, 6),
        (3, 2, 6),
    ]
    rows = [
        make_invoice(folio=folio, loaded_at=datetime(2023, 2, day), amount=amount)
        for folio, day, amount in loads
    ]
    result_df = invoice_lines.find_reloaded_invoices(
        table(spark, "invoices", [*rows, make_invoice(folio=2)])
    )
    columns = ("folio", "loads", "kept_amount", "surplus_amount", "changed")
    assert collect_sorted_rows(result_df, *columns) == [
        (1, 3, 4, 7, True),
        (3, 2, 6, 6, False),
    ]


def test_invoice_ledger_reconciliation(spark):
    amounts_by_feed = {
        "current": [(1, 5), (1, 5), (2, 5), (3, None), (None, 1)],
        "ledger": [(1, 5), (2, None), (4, 8)],
    }
    rows = [
        make_invoice(feed=feed, folio=folio, amount=amount)
        for feed in amounts_by_feed
        for folio, amount in amounts_by_feed[feed]
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            documents.reconcile_invoices_with_ledger(table(spark, "invoices", rows))
        )
    ] == [
        (1, 5, 5, 0, "agrees"),
        (2, 5, 0, 5, "differs"),
        (3, 0, None, 0, "not_booked"),
        (4, None, 8, -8, "not_invoiced"),
    ]


def test_price_coverage(spark):
    readings = [make_reading(node_hv=name) for name in ("SE1", "SE2", "se2 ", None)]
    readings.append(make_reading(node_hv="SE2", measure="power"))
    price_rows = [make_price(node_hv=name) for name in ("SE2", "SE2", None)]
    price_rows.append(make_price(node_hv="SE2", price_set="resettled", node="N 110"))
    result_df = metering.check_price_coverage(
        make_sources(spark, metered=readings, prices=[*BOTH_PRICES, *price_rows])
    )
    assert [row[4:] for row in collect_sorted_rows(result_df)] == [
        (None, 0, 0, 1, 50, 0),
        ("se2", 2, 0, 3, 100, 50),
    ]


def test_share_overallocation(spark):
    rows = [
        make_reading(share="0.5"),
        make_reading(share="0.4", source_block="b1 "),
        make_reading(share="0.500001", client_code="B"),
    ]
    rows += [
        make_reading(shift="B", share="0.5"),
        make_reading(shift="B", share="0.50000101", source_block="B2"),
    ]
    result_df = metering.find_overallocated_shares(
        table(spark, "metered", [*rows, make_reading(share=9, source_block=None)])
    )
    assert collect_sorted_rows(result_df) == [
        ("M1", JAN, "B", 2, Decimal("1.00000101"))
    ]


def test_point_reconciliation_one_percent_tolerance_is_inclusive(spark):
    headers = [
        make_header(header_id=i, point=f"P{i}", withdrawn_kwh=100) for i in (1, 2, 3)
    ]
    readings = [
        make_reading(point="p1 ", reading=-404),
        make_reading(point="P2", reading=-408),
        make_reading(point="P4"),
    ]
    src = make_sources(
        spark, billing_headers=headers, metered=[*readings, make_reading(month=FEB)]
    )
    assert [row[3:] for row in collect_sorted_rows(metering.reconcile_points(src))] == [
        ("p2", "differs", 100, 102, -2),
        ("p3", "only_definitive", 100, None, 100),
        ("p4", "only_metered", None, 50, -50),
    ]


def test_meter_gaps(spark):
    rows = [
        make_reading(),
        make_reading(month=FEB, reading=None),
        make_reading(month=MAR, measure="power"),
    ]
    rows += [
        make_reading(month="2023-04-20", reading=0),
        make_reading(month=JUN),
        make_reading(month=MAY, meter_key="m1"),
    ]
    assert collect_sorted_rows(
        metering.find_meter_gaps(table(spark, "metered", rows))
    ) == [("M1", FEB, MAR, 2), ("M1", MAY, MAY, 1)]


def test_resettlement_rollup_and_payment_schedule(spark):
    src = make_sources(
        spark,
        contracts=[make_contract(), make_contract(contract_no=2, block="B2")],
        lookups=lookups(SOUTH_GROUP_LOOKUP),
        invoices=[
            make_invoice(amount=100),
            make_invoice(group_id=2, amount=-300),
            make_invoice(source_block="B2", amount=50),
        ],
    )
    grand_totals = (4, 150, 3, 153, 306, -153)
    assert [
        (row[0], *row[5:])
        for row in collect_sorted_rows(resettlement.build_resettlement_rollup(src))
    ] == [
        *[(depth, *grand_totals) for depth in range(4)],
        (4, 2, 200, 4, 204, 306, -102),
        (4, 2, -50, -1, -51, 0, -51),
    ]
    payments = collect_sorted_rows(
        resettlement.build_payment_schedule(src),
        "group_name",
        "payment_date",
        "last_month",
        "total",
    )
    assert payments == [
        ("NORTE", date(2023, 6, 9), JAN, -153),
        ("SUR", date(2023, 6, 9), JAN, 306),
    ]


def test_price_volume_variance(spark):
    lines = [
        make_invoice(quantity=800, amount=40_002),
        make_invoice(concept="kW", quantity=0, amount="0.25"),
    ]
    monthly_df = settlement.monthly_resettlement(
        make_sources(spark, invoices=lines, **PUBLISHED_BILLING)
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            resettlement.compute_price_volume_variance(monthly_df)
        )
    ] == [
        (JAN, 10_001, 997, Decimal("39599.75"), 0, Decimal("50597.75")),
        (FEB, 0, 0, 0, 0, 0),
    ]


def test_late_invoice_restatement(spark):
    loads = [
        (None, 600),
        ("2023-02-01", 10_000),
        ("2023-02-28", 20_000),
        ("2023-05-05", None),
    ]
    src = make_sources(
        spark,
        invoices=[
            make_invoice(loaded_at=loaded_at, amount=amount)
            for loaded_at, amount in loads
        ],
        **PUBLISHED_BILLING,
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            resettlement.compute_late_invoice_restatement(src)
        )
    ] == [
        (None, 1, 600, 600, 90_000),
        (FEB, 2, 30_000, 30_600, 60_000),
        (MAY, 3, 0, 30_600, 60_000),
    ]


def test_top_resettled_points(spark):
    rows = [
        make_reading(point_lv=point, allocated=kwh)
        for point, kwh in (("b", 5), ("a", -5), ("c", 1), (None, 99))
    ]
    src = make_sources(
        spark,
        metered=[*rows, make_reading(point_lv="d", node_hv="unpriced")],
        prices=BOTH_PRICES,
    )
    top_points = collect_sorted_rows(resettlement.top_resettled_points(src, count=2))
    assert [row[2:] for row in top_points] == [
        (1, "a", -200, -210, -10, 2),
        (2, "b", 200, 210, 10, 2),
    ]


def test_price_version_impact(spark):
    totals = [
        ("P1", "ITD", 10),
        ("P1", "ITD", 10),
        ("p1", "ITP ", 17),
        ("P2", "ITD", 3),
        ("P2", "itp", None),
    ]
    rows = [
        make_billing_v2_row(point=point, price_version=version, energy_total=amount)
        for point, version, amount in totals
    ]
    result_df = prices.compute_price_version_impact(
        table(
            spark,
            "billing_v2",
            [*rows, make_billing_v2_row(point="P3", price_version="ITP")],
        )
    )
    assert collect_sorted_rows(result_df) == [(JAN, "c-b1", "itp", 2, 17, 13, -4, 7)]


def test_price_periods(spark):
    monthly_prices = [
        (JAN, 40),
        (FEB, 40),
        (FEB, None),
        (MAR, None),
        (APR, None),
        ("2023-05-15", None),
        (JUN, None),
    ]
    prices_df = table(
        spark,
        "prices",
        [
            make_price(month=month, energy_price=value)
            for month, value in monthly_prices
        ],
    )
    assert collect_sorted_rows(
        prices.compute_price_periods(prices_df),
        "valid_from",
        "valid_to",
        "months",
        "energy_price",
    ) == [
        (JAN, FEB, 2, 40),
        (MAR, APR, 2, None),
        (JUN, JUN, 1, None),
    ]


def test_forward_fill_prices(spark):
    monthly_prices = [(FEB, 3), (FEB, 2), (MAR, None), (JUN, 9)]
    resettled_prices = [
        make_price(price_set="resettled", month=month, energy_price=value)
        for month, value in monthly_prices
    ]
    src = make_sources(
        spark,
        metered=[make_reading(month=month) for month in (JAN, FEB, MAY, MAY)],
        prices=[make_price(), *resettled_prices],
    )
    assert [
        row[4:] for row in collect_sorted_rows(prices.price_carry_forward(src))
    ] == [
        (JAN, 50, None, None, None),
        (FEB, 50, FEB, 2, 100),
        (MAY, 100, FEB, 2, 200),
    ]


def test_load_delay_percentiles(spark):
    load_dates = ["2023-01-30"] * 6 + ["2023-02-10"] * 4 + ["2023-03-02", None]
    result_df = activity.compute_load_delay_percentiles(
        table(
            spark,
            "invoices",
            [make_invoice(loaded_at=load_date) for load_date in load_dates],
        )
    )
    assert collect_sorted_rows(result_df) == [
        ("A", "current", None, 11, -1, 10, 30, 30)
    ]


def test_resettlement_notes_sum_exactly_for_max_amounts(spark):
    max_amount = 9 * 10**15
    lines = [
        make_invoice(folio=folio, document_type="fa ", amount=max_amount)
        for folio in (3, 1, 2)
    ]
    lines += [
        make_invoice(folio=4, document_type="ND", amount="0.0002"),
        make_invoice(month=FEB, document_type="FA", amount=-8),
    ]
    prorated_amount = -Decimal("1.02") * max_amount
    assert [
        row[2:]
        for row in collect_sorted_rows(
            resettlement_notes(make_sources(spark, invoices=lines))
        )
    ] == [
        (JAN, 1, "NC", max_amount, prorated_amount - Decimal("0.0001")),
        (JAN, 2, "NC", max_amount, prorated_amount - Decimal("0.0001")),
        (JAN, 3, "NC", max_amount, prorated_amount),
        (FEB, None, "ND", 0, 8),
    ]


def test_tag_repair_recovers_billing_and_is_idempotent(spark, tmp_path):
    headers = [
        make_header(header_id=i, distributor_code=code)
        for i, code in enumerate(("D1", "D!", "far off"))
    ]
    lines = [make_node(node_id=i, header_id=i) for i in range(3)]
    src = make_sources(
        spark,
        lookups=lookups(SOUTH_GROUP_LOOKUP),
        billing_headers=headers,
        billing_nodes=lines,
    )
    for _ in range(2):
        report_df = repair_tag_maps_and_compare(src, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        (1, 1, 1, 1, 2, 92_412, 184_824, 92_412),
        (1, 2, 0, 0, 0, 0, 0, 0),
    ]
    added_df = read_table(spark, str(tmp_path), "lookups").exceptAll(src.lookups)
    assert collect_sorted_rows(added_df) == [
        ("tag_v1", "A", TAG_V1.replace("D1", "D!").lower(), 1, None, None, None)
    ]


def test_in_place_tag_repair_does_not_match_against_inferred_tags(spark, tmp_path):
    headers = [
        make_header(header_id=i, distributor_code=code)
        for i, code in enumerate(("D1", "D1xx", "D1xxxx"))
    ]
    lines = [make_node(node_id=i, header_id=i) for i in range(3)]
    data_dir = write_source_tables(
        make_sources(spark, billing_headers=headers, billing_nodes=lines), tmp_path
    )
    for _ in range(2):
        report_df = repair_tag_maps_and_compare(read_sources(spark, data_dir), data_dir)
        assert collect_sorted_rows(report_df) == [
            (1, 1, 1, 1, 2, 92_412, 184_824, 92_412)
        ]
        added_tags = collect_sorted_rows(
            get_added_tags_table(spark, data_dir).read(),
            "label",
            "known_tag",
            "distance",
        )
        assert added_tags == [(TAG_V1.replace("D1", "D1xx").lower(), TAG_V1.lower(), 2)]
        assert read_table(spark, data_dir, "lookups").count() == len(lookups()) + 1
