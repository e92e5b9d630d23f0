"""Calculate interest on each monthly difference from its due date to its payment date."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from wattsettle.functions.dates import months_within
from wattsettle.functions.decimals import wide_total, zero_if_null
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project, where_not_null
from wattsettle.schemas import FACTOR, TOTAL
from wattsettle.sources.tables import Sources

log = logging.getLogger(__name__)

InterestRule = Callable[[Column, Column], Column]

TERMS = ("decree", "due_date", "payment_date", "daily_rate")


def simple_interest(daily_rate: Column, days: Column) -> Column:
    """Return the simple interest factor (daily rate times days). This is the default rule."""
    return daily_rate * days


def with_terms(monthly_df: DataFrame, month_terms_df: DataFrame) -> DataFrame:
    """Add each month's ``TERMS`` and ``interest_days``, which is 0 if payment precedes the due date."""
    days = "if(payment_date < due_date, 0, datediff(payment_date, due_date))"
    return join_lookup(
        monthly_df,
        project(month_terms_df, "month", *TERMS, interest_days=days),
        "month",
        "left",
    )


def with_interest(
    monthly_df: DataFrame,
    month_terms_df: DataFrame,
    rule: InterestRule = simple_interest,
) -> DataFrame:
    """Add the terms, ``interest_factor``, ``interest`` and ``total`` to rows with a ``month`` and a ``difference``.

    Months with a missing date or rate accrue no interest; ``report_missing_terms`` lists them.
    """
    interest_factor = rule(col("daily_rate"), col("interest_days"))
    accrued_df = extend(
        with_terms(monthly_df, month_terms_df),
        interest_factor=interest_factor.try_cast(FACTOR),
        interest=zero_if_null(wide_total("difference", interest_factor)),
    )
    return extend(accrued_df, total=f"CAST(difference + interest AS {TOTAL})")


def report_missing_terms(src: Sources) -> list[date]:
    """Log and return the in-scope months that accrue no interest because a date or rate is missing."""
    if src.windowed:
        months_df = project(
            src.contracts, month=explode(months_within("period_start", "period_end"))
        )
    else:
        months_df = src.month_terms.select("month")
    complete_months_df = where_not_null(
        src.month_terms, "due_date", "payment_date", "daily_rate"
    ).select("month")
    incomplete_months = sorted(
        row.month
        for row in join_lookup(months_df, complete_months_df, "month", "left_anti")
        .distinct()
        .collect()
    )
    if incomplete_months:
        log.warning(
            "No interest accrues for lack of dates or a rate in: %s",
            ", ".join(map(str, incomplete_months)),
        )
    return incomplete_months
