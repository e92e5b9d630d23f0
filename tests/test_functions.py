"""Tests for string, date and decimal expressions against hand-computed values or exact fractions."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.support import create_df
from wattsettle.functions import dates, decimals, pricing, text
from wattsettle.schemas import FACTOR, MONEY, PRICE, QUANTITY, TOTAL


def evaluate(spark, schema, rows, column) -> list:
    return [row[0] for row in create_df(spark, schema, rows).select(column).collect()]


def round_half_up(value: Fraction, scale: int) -> Fraction:
    rounded = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return rounded if value >= 0 else -rounded


def generate_decimal_rows(*decimal_specs: tuple[int, int]) -> list[tuple[Decimal, ...]]:
    """Generate rows of random nonzero decimals, with one column per (maximum precision, scale) pair."""
    rng = random.Random(1)

    def generate_decimal(precision: int, scale: int) -> Decimal:
        return Decimal(
            rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randint(1, precision))
        ).scaleb(-scale)

    return [
        tuple(generate_decimal(*spec) for spec in decimal_specs) for _ in range(2000)
    ]


def test_fold_lowercases_and_trims_only_trailing_spaces(spark):
    rows = [("ÑU Él  ",), (" a\t",), (None,)]
    assert evaluate(spark, "t string", rows, text.fold("t")) == ["ñu él", " a\t", None]


def test_composite_tag_is_null_if_any_part_is_null(spark):
    rows = [("a", ""), ("a", None)]
    assert evaluate(
        spark, "x string, y string", rows, text.composite_tag("x", "y")
    ) == ["a|", None]


def test_sanitize_file_name_replaces_reserved_and_control_characters(spark):
    rows = [('a/b\\c:*?"<>|\t\x7fÉ.x',)]
    assert evaluate(spark, "t string", rows, text.sanitize_file_name("t")) == [
        "a_b_c________\x7fÉ.x"
    ]


def test_parse_compact_date_accepts_only_valid_eight_digit_dates(spark):
    valid_dates = {
        "20240229": date(2024, 2, 29),
        "16780101": date(1678, 1, 1),
        "22611231": date(2261, 12, 31),
    }
    invalid_dates = [
        "20230229",
        "20231301",
        "16771231",
        "22620101",
        "2023-1-1",
        "2023011",
        " 20230101",
        "20230101\n",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        "t string",
        [(t,) for t in [*valid_dates, *invalid_dates]],
        dates.parse_compact_date("t"),
    )
    assert parsed == [*valid_dates.values(), *[None] * len(invalid_dates)]


def test_months_within_returns_month_starts_in_window(spark):
    windows = [
        ("2023-01-01", "2023-03-01"),
        ("2023-01-02", "2023-02-28"),
        ("2023-01-05", "2023-01-20"),
    ]
    windows.append(("2023-03-01", "2023-01-01"))
    months = evaluate(spark, "a date, b date", windows, dates.months_within("a", "b"))
    assert [[month.month for month in window] for window in months] == [
        [1, 2, 3],
        [2],
        [],
        [],
    ]


def test_converts_usd_prices_to_pesos(spark):
    schema = f"usd {PRICE}, fx {PRICE}"
    assert evaluate(
        spark, schema, [(60, 800)], pricing.convert_price("usd", "fx", per_mwh=True)
    ) == [48]
    rows = [(8, 800), (8, None), (10**11, 800)]
    assert evaluate(spark, schema, rows, pricing.convert_price("usd", "fx")) == [
        6400,
        None,
        None,
    ]


def test_implied_price_is_zero_without_positive_quantity(spark):
    rows = [
        (10, 800, 200),
        (10, 800, 0),
        (10, 800, -1),
        (10, 800, None),
        (None, 800, 1),
        (10**15, 800, "0.0001"),
    ]
    prices = evaluate(
        spark,
        f"usd {MONEY}, fx {PRICE}, q {QUANTITY}",
        rows,
        pricing.implied_price("usd", "fx", "q"),
    )
    assert prices == [40, 0, 0, 0, None, None]


def test_prorated_withdrawal_is_negated_share_of_reading(spark):
    rows = [(-200, "0.25"), (3, "0.00005"), (None, 1)]
    withdrawals = evaluate(
        spark, f"r {QUANTITY}, s {FACTOR}", rows, pricing.prorated_withdrawal("r", "s")
    )
    assert withdrawals == [50, Decimal("-0.0002"), None]


def test_wide_total_avoids_double_rounding(spark):
    rows = [("0.0001", "0.499999"), ("-0.0001", "0.5"), (10**19, 10**6)]
    totals = evaluate(
        spark, f"a {TOTAL}, b {PRICE}", rows, decimals.wide_total("a", "b")
    )
    assert totals == [0, Decimal("-0.0001"), None]


@pytest.mark.parametrize(
    ("types", "shapes", "build", "exact", "places"),
    [
        (
            [TOTAL, PRICE],
            [(17, 4), (12, 6)],
            decimals.wide_total,
            lambda a, b: a * b,
            4,
        ),
        (
            [TOTAL] * 3,
            [(12, 4), (11, 4), (15, 4)],
            decimals.wide_share,
            lambda a, b, c: a * b / c,
            0,
        ),
        (
            [MONEY, PRICE, QUANTITY],
            [(8, 4), (9, 6), (12, 4)],
            pricing.implied_price,
            lambda a, b, c: a * b / c if c > 0 else 0,
            6,
        ),
        (
            [MONEY, PRICE, FACTOR],
            [(14, 4), (10, 6), (9, 8)],
            lambda usd, fx, factor: pricing.convert_price(
                usd, fx, per_mwh=True, factor=factor
            ),
            lambda a, b, c: a * b * c / 1000,
            6,
        ),
        (
            [PRICE, PRICE, FACTOR],
            [(13, 6), (10, 6), (9, 8)],
            lambda usd, fx, factor: pricing.convert_price(usd, fx, factor=factor),
            lambda a, b, c: a * b * c,
            6,
        ),
    ],
    ids=[
        "wide_total",
        "wide_share",
        "implied_price",
        "adjusted_energy_price",
        "adjusted_power_price",
    ],
)
def test_high_precision_arithmetic_matches_exact_fractions(
    spark, types, shapes, build, exact, places
):
    rows = generate_decimal_rows(*shapes)
    column_names = "abc"[: len(types)]
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in zip(column_names, types, strict=True)
    )
    results = evaluate(spark, schema, rows, build(*map(col, column_names)))
    assert list(map(Fraction, results)) == [
        round_half_up(exact(*map(Fraction, row)), places) for row in rows
    ]


def test_prices_are_exact_at_maximum_exchange_rates(spark):
    rows = [
        (1, 10**11, 1),
        ("0.0001", "999999999999.994999", 1),
        (10, "999999999999.999999", 10),
    ]
    schema = f"usd {MONEY}, fx {PRICE}, q {QUANTITY}"
    expected = [10**11, Decimal("99999999.999999")]
    assert evaluate(spark, schema, rows, pricing.convert_price("usd", "fx")) == [
        *expected,
        None,
    ]
    assert evaluate(
        spark, schema, rows, pricing.convert_price("usd", "fx", per_mwh=True)
    ) == [10**8, 10**5, 10**10]
    assert evaluate(spark, schema, rows, pricing.implied_price("usd", "fx", "q")) == [
        *expected,
        Decimal(rows[2][1]),
    ]
