"""The ``Expr`` type alias and general-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# A Column, a column name or a Spark SQL expression string. Never interpolate data into these strings.
Expr = Column | str


def as_column(value: Expr) -> Column:
    """Convert an expression to a Column."""
    return expr(value) if isinstance(value, str) else value


def null(data_type: str) -> Column:
    """Return a null literal of the given type."""
    return expr(f"CAST(NULL AS {data_type})")


def first_matching_case(
    cases: Mapping[str, Expr], default: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the first key of ``cases`` whose condition is true, otherwise ``default``."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = when(as_column(condition), label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(as_column(condition), label)
    return case_expr if default is None else case_expr.otherwise(default)
