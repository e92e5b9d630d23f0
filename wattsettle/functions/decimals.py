"""Exact decimal arithmetic. Every result is rounded once, with ties away from zero (HALF_UP).

Spark keeps a product exact as long as its precision is at most 38 digits. A wider product or quotient is
rounded to scale 6, and rounding that again to scale 4 can be off by one in the last digit. To avoid double
rounding, the ``wide_`` functions shift the decimal point so that Spark rounds directly at the target scale.
"""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, try_multiply

from wattsettle.functions.columns import Expr, as_column
from wattsettle.schemas import PRICE, TOTAL

# An operand of this type pushes a product past the maximum precision, so Spark reduces its scale to 6.
_WIDE_DECIMAL = "decimal(38,18)"
_INTEGER_DECIMAL = "decimal(38,0)"


def product(left: Expr, right: Expr, result_type: str) -> Column:
    """Multiply operands with a combined precision of at most 37; null if the result overflows ``result_type``."""
    return (as_column(left) * as_column(right)).try_cast(result_type)


def wide_price(left: Column, right: Column) -> Column:
    """Multiply operands of any precision and return a ``PRICE`` (scale 6), or null on overflow."""
    return try_multiply(left, right.cast(_WIDE_DECIMAL)).try_cast(PRICE)


def wide_total(left: Expr, right: Expr) -> Column:
    """Multiply operands of any precision and return a ``TOTAL`` (scale 4), or null on overflow."""
    scaled = try_multiply(
        as_column(left), (as_column(right) * Decimal("0.01")).cast(_WIDE_DECIMAL)
    )
    return try_multiply(scaled, lit(100)).try_cast(TOTAL)


def wide_share(amount: Column, part: Column, whole: Column) -> Column:
    """Compute ``amount * part / whole`` for ``TOTAL`` operands, rounded to an integer; null if ``whole`` is 0."""
    scaled = try_divide(
        amount * (part * 10**4).cast(_INTEGER_DECIMAL),
        (whole * Decimal(10**10)).cast(_INTEGER_DECIMAL),
    )
    return try_multiply(scaled, lit(10**6)).try_cast(TOTAL)


def zero_if_null(value: Expr) -> Column:
    """Replace null with 0."""
    return coalesce(as_column(value), lit(0))


def add_known(*values: Expr) -> Column:
    """Sum the values row-wise, treating nulls as 0."""
    return reduce(add, map(zero_if_null, values))


def subtract_amounts(left: Expr, right: Expr) -> Column:
    """Return ``left - right`` cast to ``TOTAL``."""
    return (as_column(left) - as_column(right)).cast(TOTAL)


def total(value: Expr) -> Column:
    """Build a sum aggregate that ignores nulls and returns 0 for empty or all-null input."""
    return zero_if_null(F.sum(as_column(value))).cast(TOTAL)


def sum_aggregates(*columns: str) -> dict[str, Column]:
    """Return a ``total`` aggregate for each column, keyed by column name."""
    return {column: total(column) for column in columns}
