"""Tests for audit and report edge cases that rarely occur in generated data."""

from decimal import Decimal

from tests.market import make_invoice, make_price, make_reading, make_sources
from tests.support import collect_sorted_rows, run_sql, table, collect_sorted_values
from wattsettle.analytics import activity, queries
from wattsettle.audits import documents, invoice_lines, metering


def test_folio_gaps_handle_huge_ranges_and_count_folios_in_other_feeds(spark):
    rows = [
        make_invoice(folio=folio) for folio in (-3, 1, 2, 2, 5 * 10**9, 2**63 - 1, None)
    ]
    rows += [
        make_invoice(folio=folio, feed=feed)
        for folio in (-9, 2, 3, 2**20, 2**62)
        for feed in ("legacy", "ledger")
    ]
    rows.append(make_invoice(folio=4, client_code="B"))
    assert collect_sorted_rows(
        documents.folio_gaps(table(spark, "invoices", rows))
    ) == [
        ("A", -2, 0, 3, 0),
        ("A", 3, 5 * 10**9 - 1, 5 * 10**9 - 3, 2),
        ("A", 5 * 10**9 + 1, 2**63 - 2, 2**63 - 2 - 5 * 10**9, 1),
    ]


def test_sampling_point_on_boundary_selects_earlier_document(spark):
    amounts = {1: 1, 2: 0, 3: -1, 2**40: 398}
    rows = [
        make_invoice(folio=folio, amount=amount) for folio, amount in amounts.items()
    ] * 2
    sample_df = documents.invoice_audit_sample(
        table(spark, "invoices", [*rows, make_invoice(client_code="B", amount=None)])
    )
    assert collect_sorted_rows(sample_df, "folio", "running_weight", "hits") == [
        (1, 1, 1),
        (2**40, 400, 199),
    ]


def test_correction_parent_is_lowest_earlier_document_referenced_in_memo(spark):
    memos = [
        (10, "Corrige folio 30"),
        (20, "CORRIGE FOLIO 010, again"),
        (30, "Corrige folio 5"),
        (30, "Corrige folio 20"),
        (40, "Corrige folio " + "0" * 17 + "10"),
        (50, " Corrige folio 10"),
    ]
    invoices_df = table(
        spark,
        "invoices",
        [make_invoice(folio=folio, memo=memo, amount=1) for folio, memo in memos],
    )
    assert collect_sorted_rows(
        documents.resolve_invoice_correction_chains(invoices_df).drop("client_code")
    ) == [
        (10, None, 10, 0, 1, 4),
        (20, 10, 10, 1, 1, 4),
        (30, 20, 10, 2, 2, 4),
        (40, None, 40, 0, 1, 1),
        (50, None, 50, 0, 1, 1),
    ]


def test_price_audit_expects_nearest_price_and_prefers_lower_on_tie(spark):
    billed_prices = ["40.4", "40.5", 45, 46, None]
    lines = [
        make_invoice(line_no=line_no, node="n 220", unit_price=price)
        for line_no, price in enumerate(billed_prices)
    ]
    src = make_sources(
        spark,
        invoices=lines,
        prices=[
            make_price(),
            make_price(),
            make_price(energy_price=50),
            make_price(energy_price=None),
        ],
    )
    actual = collect_sorted_rows(
        invoice_lines.audit_invoice_prices(src),
        "line_no",
        "expected_price",
        "overbilled",
    )
    assert actual == [(1, 40, 500), (2, 40, 5000), (3, 50, -4000)]


def test_median_of_even_count_is_exact(spark):
    kwh_values = ["0.0001", "1.0001", "1.0001", "1.0002", "3.0004", "3.0005"]
    rows = [
        make_reading(month=f"2023-0{month}-01", reading=f"-{kwh}")
        for month, kwh in enumerate(kwh_values, 1)
    ]
    actual = collect_sorted_rows(
        metering.find_meter_outliers(table(spark, "metered", rows)),
        "kwh",
        "median_kwh",
        "finding",
    )
    assert actual == [
        (Decimal("0.0001"), Decimal("1.00015"), "low"),
        (Decimal("3.0005"), Decimal("1.00015"), "high"),
    ]


def test_points_are_linked_transitively_by_non_null_meter_keys(spark):
    point_meter_pairs = [
        ("É", "1"),
        ("z ", "1"),
        ("Z", "2"),
        ("b", "2"),
        ("c", None),
        ("d", None),
        (None, "2"),
    ]
    metered_df = table(
        spark,
        "metered",
        [
            make_reading(point=point, meter_key=meter)
            for point, meter in point_meter_pairs
        ],
    )
    expected = [
        ("b", "b", 3, 2),
        ("c", "c", 1, 0),
        ("d", "d", 1, 0),
        ("z", "b", 3, 2),
        ("é", "b", 3, 2),
    ]
    assert collect_sorted_rows(metering.find_linked_points(metered_df)) == expected


def test_meter_estimates_are_close_to_exact_counts(spark, damaged_dir):
    exact_counts = run_sql(
        damaged_dir,
        """SELECT lower(rtrim(distributor_name, ' ')) AS name, year(month) AS year, count(*) AS row_count,
            count(DISTINCT meter_key) AS meters, count(DISTINCT point_lv) AS points
        FROM metered WHERE measure = 'energy' AND distributor_name IS NOT NULL AND month IS NOT NULL
        GROUP BY ROLLUP (name, year)""",
    ).to_pylist()
    rows = queries.approx_active_meters(spark, damaged_dir).collect()
    estimates = {(row.distributor_name, row.year): row for row in rows}
    assert len(estimates) == len(exact_counts)
    for expected in exact_counts:
        estimate = estimates[expected["name"], expected["year"]]
        assert estimate.row_count == expected["row_count"]
        assert all(
            abs(estimate[name] - expected[name]) <= max(2, 0.05 * expected[name])
            for name in ("meters", "points")
        )


def test_meter_estimates_are_accurate_at_high_cardinality(spark):
    constants = [
        "'energy' AS measure",
        "'Norte' AS distributor_name",
        "date'2023-01-01' AS month",
    ]
    metered_df = spark.range(600_000).selectExpr(
        *constants, "string(id % 400000) AS meter_key", "string(NULL) AS point_lv"
    )
    estimates_df = activity.approx_active_meters(metered_df)
    assert all(
        abs(meters - 400_000) < 20_000
        for meters in collect_sorted_values(estimates_df, "meters")
    )
    assert collect_sorted_values(estimates_df, "points") == [0, 0, 0]
