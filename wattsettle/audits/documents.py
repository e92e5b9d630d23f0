"""Invoice document audits: folio gaps, correction chains, ledger reconciliation and sampling.

Each client uses a single folio sequence for all its documents, and the table may be heavily skewed to one client.
These audits therefore never sort or collect a client's documents in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, regexp_extract

from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.decimals import (
    add_known,
    subtract_amounts,
    total,
    zero_if_null,
)
from wattsettle.operators.graphs import with_roots
from wattsettle.operators.joins import join_lookup, join_summary
from wattsettle.operators.ordered import with_max_before, with_sum_before
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans.invoices import (
    CURRENT,
    DOCUMENT,
    LEDGER,
    LEGACY,
    filter_numbered_invoices,
)
from wattsettle.schemas import ID, TOTAL
from wattsettle.storage.scratch import materialize

NUM_SAMPLING_POINTS = 200

# Extracts the corrected folio from the lowercased memo of a credit or debit note.
_CORRECTED_FOLIO_PATTERN = r"\Acorrige folio ([0-9]{1,18})(?![0-9])"


def reconcile_invoices_with_ledger(invoices_df: DataFrame) -> DataFrame:
    """Compare each document's invoiced amount with the amount booked in the ledger."""
    amount_aggs = {
        alias: f"CAST(sum(coalesce(amount, 0)) FILTER (WHERE feed = '{feed}') AS {TOTAL})"
        for alias, feed in (("invoiced", CURRENT), ("booked", LEDGER))
    }
    status_conditions = {
        "not_booked": "booked IS NULL",
        "not_invoiced": "invoiced IS NULL",
        "agrees": "invoiced = booked",
    }
    return extend(
        summarize(
            filter_numbered_invoices(invoices_df, CURRENT, LEDGER).distinct(),
            *DOCUMENT,
            **amount_aggs,
        ),
        gap=subtract_amounts(zero_if_null("invoiced"), zero_if_null("booked")),
        status=first_matching_case(status_conditions, "differs"),
    )


def folio_gaps(invoices_df: DataFrame) -> DataFrame:
    """Find folio ranges missing from each client's current feed and count the missing folios present in other feeds."""
    is_current = F.max(col("feed") == CURRENT)
    folios_df = summarize(
        filter_numbered_invoices(invoices_df, CURRENT, LEGACY, LEDGER),
        *DOCUMENT,
        is_current=is_current,
    )
    folios_df = with_max_before(
        folios_df, ["client_code"], "folio", "if(is_current, folio, NULL)", "previous"
    )
    # Each gap_start group holds any folios from other feeds, followed by the current-feed folio that closes the gap.
    gap_folios_df = extend(folios_df, gap_start="previous + 1").where(
        "folio > if(is_current, gap_start, previous)"
    )
    gaps_df = summarize(
        gap_folios_df,
        "client_code",
        "gap_start",
        gap_end="max(if(is_current, folio - 1, NULL))",
        found_elsewhere="count_if(NOT is_current)",
    )
    output_cols = ("client_code", "gap_start", "gap_end", "missing", "found_elsewhere")
    return project(
        where_not_null(gaps_df, "gap_end"),
        *output_cols,
        missing="gap_end - gap_start + 1",
    )


def invoice_audit_sample(
    invoices_df: DataFrame, num_points: int = NUM_SAMPLING_POINTS
) -> DataFrame:
    """Draw a monetary-unit sample of documents using evenly spaced sampling points on each client's cumulative value.

    Selection probability is proportional to document value, and the sample is deterministic.
    """

    def count_points_up_to(weight_expr: str) -> Column:
        return expr(
            f"({2 * num_points} * ({weight_expr}) + client_weight) div (2 * nullif(client_weight, 0))"
        )

    documents_df = summarize(
        filter_numbered_invoices(invoices_df, CURRENT).distinct(),
        *DOCUMENT,
        weight=F.abs(total("amount")),
    )
    documents_df = materialize(documents_df)
    client_totals_df = materialize(
        summarize(documents_df, "client_code", client_weight=total("weight"))
    )
    cumulative_df = with_sum_before(
        documents_df, ["client_code"], "folio", "weight", "before"
    )
    cumulative_df = extend(
        cumulative_df, running_weight=add_known("before", "weight").cast(TOTAL)
    )
    hits = (
        count_points_up_to("running_weight")
        - count_points_up_to("running_weight - weight")
    ).cast("int")
    with_totals_df = join_lookup(cumulative_df, client_totals_df, "client_code")
    return project(
        with_totals_df, *DOCUMENT, "weight", "running_weight", hits=hits
    ).where("hits > 0")


def resolve_invoice_correction_chains(invoices_df: DataFrame) -> DataFrame:
    """Resolve each current-feed document to its root invoice and compute that invoice's amount net of all notes.

    A note's parent is the lowest existing earlier folio referenced in its memos, so chains are acyclic.
    Only notes take part in the root search; every other document is its own root.
    """
    referenced_folio = regexp_extract(
        lower("memo"), _CORRECTED_FOLIO_PATTERN, 1
    ).try_cast(ID)
    lines_df = extend(
        filter_numbered_invoices(invoices_df, CURRENT).distinct(),
        named=referenced_folio,
    )
    references_df = materialize(
        summarize(lines_df, *DOCUMENT, "named", amount="sum(amount)")
    )
    documents_df = summarize(references_df, *DOCUMENT, amount=total("amount"))

    existing_folios_df = project(references_df, "client_code", named="folio")
    valid_references_df = references_df.where("named < folio").join(
        existing_folios_df, ["client_code", "named"], "left_semi"
    )
    parents_df = summarize(
        valid_references_df, *DOCUMENT, parent="min(named)"
    ).withColumnRenamed("folio", "node")
    notes_df = with_roots(parents_df, ["client_code"]).withColumnRenamed(
        "node", "folio"
    )

    chains_df = project(
        documents_df.join(notes_df, list(DOCUMENT), "left"),
        *DOCUMENT,
        parent_folio="parent",
        root_folio="coalesce(root, folio)",
        depth="coalesce(depth, 0)",
        amount="amount",
    )
    net_amounts_df = summarize(
        chains_df, "client_code", "root_folio", net_amount=total("amount")
    )
    return project(
        join_summary(chains_df, net_amounts_df, ["client_code", "root_folio"]),
        *chains_df.columns,
        "net_amount",
    )
