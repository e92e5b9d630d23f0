"""Data quality checks to run on results before statements are sent."""

from pyspark.sql import DataFrame

from wattsettle.functions.decimals import total
from wattsettle.operators.relational import summarize
from wattsettle.schemas import SLICE_KEY


def find_zero_months(monthly_df: DataFrame) -> DataFrame:
    """Find slices with a definitive amount of 0 in any month, which usually indicates missing data or factors.

    Anything billed in such a month would be refunded in full; ``billed_at_risk`` reports that amount.
    """
    return summarize(
        monthly_df.where("definitive = 0"),
        *SLICE_KEY,
        zero_months="count(*)",
        billed_zero_months="count_if(billed != 0)",
        billed_at_risk=total("billed"),
        first_month="min(month)",
        last_month="max(month)",
    )


def find_months_missing_interest_terms(statement_df: DataFrame) -> DataFrame:
    """Find months that accrue no interest because dates or a rate are missing, and sum the affected differences."""
    missing_term_expr = "if(max(interest_days) IS NULL, 'dates', 'rate')"
    return summarize(
        statement_df.where("interest_factor IS NULL"),
        "month",
        lacks=missing_term_expr,
        slices="count_if(difference != 0)",
        receivable=total("greatest(difference, 0)"),
        payable=total("least(difference, 0)"),
    )
