"""Helpers for date parsing and formatting, timestamps and month ranges."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    expr,
    last_day,
    lit,
    month,
    sequence,
    to_date,
    when,
    year,
)

from wattsettle.functions.columns import Expr, as_column
from wattsettle.schemas import DATE, TIME

# Manually entered dates outside this year range are treated as typos.
FIRST_YEAR = 1678
LAST_YEAR = 2261


def format_display_date(date_col: Expr) -> Column:
    """Format a date as ``dd-MM-yyyy`` for reports."""
    return date_format(as_column(date_col), "dd-MM-yyyy")


def format_compact_date(date_col: Expr) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return date_format(as_column(date_col), "yyyyMMdd")


def parse_compact_date(text: Expr) -> Column:
    """Parse a string of exactly eight digits as ``yyyyMMdd``. Invalid or out-of-range input yields null."""
    text = as_column(text)
    is_candidate = text.rlike(r"\A[0-9]{8}\z") & text.between(
        f"{FIRST_YEAR}0101", f"{LAST_YEAR}1231"
    )
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(is_candidate, iso_date.try_cast(DATE))


def truncate_to_date(timestamp: Expr) -> Column:
    """Truncate a timestamp to a date."""
    return to_date(as_column(timestamp))


def month_parts(month_col: str = "month") -> dict[str, Column]:
    """Derive the ``month_text``, ``year`` and ``month_no`` columns used in billing reports."""
    return {
        "month_text": format_display_date(month_col),
        "year": year(month_col),
        "month_no": month(month_col),
    }


def month_index(date_col: Expr) -> Column:
    """Return an index that increments by one per calendar month."""
    date_col = as_column(date_col)
    return year(date_col) * 12 + month(date_col)


def months_within(start: Expr, end: Expr) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive, empty if the range is reversed."""
    first_month = date_add(last_day(date_sub(as_column(start), 1)), 1)
    end = as_column(end)
    # A sequence of dates would use the session time zone, where a DST transition can drop the last month.
    months = sequence(
        first_month.cast(TIME), end.cast(TIME), expr("INTERVAL 1 MONTH")
    ).cast(f"array<{DATE}>")
    return when(first_month <= end, months).otherwise(array())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return lit(timestamp.isoformat()).cast(TIME)
