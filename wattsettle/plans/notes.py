"""Build debit and credit notes that allocate each month's resettlement to the invoices it corrects."""

from pyspark.sql import DataFrame

from wattsettle.codes import CREDIT_NOTE, DEBIT_NOTE, INVOICE
from wattsettle.functions.decimals import total
from wattsettle.functions.text import matches_any
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.ordered import with_row_numbers
from wattsettle.operators.relational import extend, project, union_by_name, summarize
from wattsettle.plans.invoices import issued_invoices
from wattsettle.plans.settlement import contract_statement, invoiced_amount
from wattsettle.schemas import SLICE_MONTH_KEY, TOTAL
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import Scratch, materialize

# Amounts are allocated in integer units of their last decimal place (0.0001 peso).
_UNITS_PER_PESO = 10**4
_LIMB_BASE = 10**8


def _with_share(df: DataFrame) -> DataFrame:
    """Add the integer quotient (``share``) and ``remainder`` of ``units * part / whole``.

    The product can overflow decimal precision, so this uses long division on eight digits of ``units`` at a time.
    """
    df = extend(df, share="0BD", remainder="0BD")
    for place_value in (_LIMB_BASE**2, _LIMB_BASE, 1):
        df = extend(
            df,
            dividend=f"remainder * {_LIMB_BASE}BD + int(units % {place_value * _LIMB_BASE}BD div {place_value}) * part",
        )
        share_expr = (
            f"CAST(share * {_LIMB_BASE}BD + dividend div whole AS decimal(24,0))"
        )
        df = extend(df, share=share_expr, remainder="dividend % whole")
    return df


def resettlement_notes(src: Sources) -> DataFrame:
    """Allocate each month's total across its invoices in proportion to ``invoiced``, with one note per invoice.

    Uses the largest remainder method so the notes sum exactly to the total: shares are truncated, and leftover units go
    to the largest remainders, with ties broken by lowest folio. A month with no positive invoice gets one note with
    a null folio. Ranking is range-partitioned, so it scales to any number of invoices per month.
    """
    month_key = list(SLICE_MONTH_KEY)
    lines_df = issued_invoices(src).where(matches_any("document_type", INVOICE))
    invoice_totals_df = summarize(
        lines_df, *month_key, "folio", invoiced=total(invoiced_amount())
    )
    with Scratch(src.spark) as scratch:
        invoices_df = scratch.keep(invoice_totals_df.where("invoiced > 0"))
        monthly_invoiced_df = summarize(
            invoices_df,
            *month_key,
            whole=f"CAST(sum(invoiced) * {_UNITS_PER_PESO} AS decimal(27,0))",
        )
        amounts_due_df = project(
            contract_statement(src).where("total != 0"), *month_key, "total"
        ).join(monthly_invoiced_df, month_key, "left")
        amounts_due_df = materialize(
            extend(
                amounts_due_df,
                units=f"CAST(abs(total) * {_UNITS_PER_PESO} AS decimal(24,0))",
            )
        )
        weights_df = extend(
            join_lookup(invoices_df, amounts_due_df, month_key),
            part=f"CAST(invoiced * {_UNITS_PER_PESO} AS decimal(24,0))",
        )
        shares_df = project(
            _with_share(weights_df),
            *month_key,
            "folio",
            "invoiced",
            "total",
            "units",
            "share",
            gain="-remainder",
        )
        ranked_df = with_row_numbers(
            scratch.keep(shares_df), month_key, ["gain", "folio"], "place"
        )
    leftover_units_df = materialize(
        summarize(ranked_df, *month_key, left_over="max(units) - sum(share)")
    )
    allocated_units_expr = "CAST(share + int(place <= left_over) AS decimal(24,0))"
    allocated_df = extend(
        join_lookup(ranked_df, leftover_units_df, month_key),
        amount=f"if(total > 0, 0.0001, -0.0001) * {allocated_units_expr}",
    )
    return project(
        union_by_name(
            [
                allocated_df,
                extend(
                    amounts_due_df.where("whole IS NULL"), invoiced="0", amount="total"
                ),
            ]
        ),
        *month_key,
        "folio",
        document_type=f"if(total > 0, '{DEBIT_NOTE}', '{CREDIT_NOTE}')",
        invoiced="invoiced",
        amount=f"CAST(amount AS {TOTAL})",
    )
