"""Audits for excluded, mispriced and duplicate invoice lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from wattsettle.codes import ENERGY_CLASS, EXCLUDED_GROUPS, POWER_CLASS
from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.decimals import subtract_amounts, product, total, zero_if_null
from wattsettle.functions.text import fold
from wattsettle.operators.assignment import with_contract
from wattsettle.operators.joins import join_lookup, join_summary
from wattsettle.operators.lookups import concept_classes, get_distributor_groups
from wattsettle.operators.ordered import with_max_before
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans.invoices import (
    CURRENT,
    INVOICE_LINE,
    LEGACY,
    filter_by_feed,
    issued_invoices,
)
from wattsettle.plans.prices import NODE_PRICE_KEY, contract_prices
from wattsettle.schemas import SLICE_KEY, TOTAL
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import materialize

# Maximum relative deviation of a unit price from the effective price.
PRICE_TOLERANCE = Decimal("0.01")


def summarize_invoice_exclusions(src: Sources) -> DataFrame:
    """Aggregate current invoice rows by the first reason that excludes them from the resettlement, if any.

    Rows are pre-aggregated by the few columns that determine exclusion, which keeps the join inputs small.
    """
    group_cols = (
        "client_code",
        "month",
        "group_id",
        "generator_text",
        "source_block",
        "concept",
        "numbered",
    )
    lines = extend(filter_by_feed(src.invoices, CURRENT), numbered="folio IS NOT NULL")
    grouped = summarize(lines, *group_cols, row_count="count(*)", amount="sum(amount)")
    grouped = summarize(
        with_contract(grouped, src.contracts, "alias_invoice", "left"),
        *grouped.columns,
        contracts="count(contract_no)",
        windows="count_if(day(month) = 1 AND month BETWEEN period_start AND period_end)",
    )
    classes = summarize(
        concept_classes(src.lookups), "label", concept_class="max(concept_class)"
    )
    grouped = join_lookup(
        extend(grouped, label=fold("concept")), classes, "label", "left"
    )
    grouped = join_lookup(
        grouped, get_distributor_groups(src.lookups), "group_id", "left"
    )
    exclusion_rules = {
        "no_group": "group_name IS NULL",
        "excluded_group": col("group_id").isin(*EXCLUDED_GROUPS),
        "no_contract": "contracts = 0",
        "no_folio": "NOT numbered",
        "no_class": "concept_class IS NULL",
        "outside_window": "windows = 0",
    }
    classified = extend(grouped, reason=first_matching_case(exclusion_rules, "counted"))
    return summarize(
        classified,
        "client_code",
        "month",
        "reason",
        row_count="sum(row_count)",
        amount=total("amount"),
    )


def find_unmapped_invoice_texts(src: Sources) -> DataFrame:
    """Find concepts, legacy contract names and legacy memos that are missing from the lookup tables.

    The result tells lookup maintainers which entries to add and the invoice amount affected by each.
    """
    unpivot_expr = f"""stack(3, 'concept', concept, true, 'contract_name', contract_name, feed = '{LEGACY}',
        'memo', memo, feed = '{LEGACY}') AS (kind, text, is_used)"""
    texts = (
        filter_by_feed(src.invoices, CURRENT, LEGACY)
        .selectExpr("client_code", "amount", unpivot_expr)
        .where("is_used")
    )
    text_totals = summarize(
        texts, "client_code", "kind", "text", row_count="count(*)", amount="sum(amount)"
    )
    # Concepts are shared across all clients.
    scope = "if(kind = 'concept', '', client_code)"
    known = project(src.lookups, "kind", scope=scope, label=fold("label"))
    unmapped = join_lookup(
        extend(text_totals, scope=scope, label=fold("text")),
        known,
        known.columns,
        "left_anti",
    )
    return summarize(
        unmapped,
        "client_code",
        "kind",
        "label",
        row_count="sum(row_count)",
        amount=total("amount"),
    )


def _find_nearest_prices(src: Sources, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Find the nearest effective price for each key and billed ``unit_price``. Ties resolve to the lower price.

    Billed and effective prices are unioned and ordered by price, then effective prices are forward- and back-filled
    block by block. The cost scales with the sum of both row counts, regardless of how many prices a key has.
    """
    unpivot_expr = f"stack(2, '{ENERGY_CLASS}', energy_price, '{POWER_CLASS}', power_price) AS (concept_class, unit_price)"
    effective = extend(
        contract_prices(src).selectExpr(*NODE_PRICE_KEY, unpivot_expr),
        quoted="unit_price",
    )
    combined = where_not_null(
        union_by_name(
            [effective, project(lines, *keys, "unit_price", is_billed="true")]
        ),
        *keys,
        "unit_price",
    )
    prices = materialize(
        summarize(
            combined,
            *keys,
            "unit_price",
            quoted="max(quoted)",
            is_billed="max(is_billed)",
        )
    )
    forward_filled = with_max_before(
        extend(prices, up="bigint(unit_price * 1000000)"), keys, "up", "quoted", "below"
    )
    back_filled = with_max_before(
        extend(materialize(forward_filled), down="-up"),
        keys,
        "down",
        "-quoted",
        "minus_above",
    )
    nearest = (
        "if(below IS NULL OR 2 * unit_price > below - minus_above, -minus_above, below)"
    )
    return project(
        back_filled.where("is_billed"),
        *keys,
        "unit_price",
        expected_price=f"coalesce(quoted, {nearest})",
    )


def audit_invoice_prices(src: Sources) -> DataFrame:
    """Find issued lines whose unit price deviates from the effective price for their contract, node and month.

    If a node has multiple prices, the nearest is used as the expected price to avoid false positives.
    """
    keys = [*NODE_PRICE_KEY, "concept_class"]
    line_cols = (
        *SLICE_KEY,
        "folio",
        "line_no",
        "month",
        "loaded_at",
        "concept_class",
        "node",
        "quantity",
        "unit_price",
    )
    issued = extend(issued_invoices(src), quantity="coalesce(energy, power)")
    lines = materialize(project(issued, *line_cols, node_key=fold("node")))
    exceeds_tolerance = (
        f"abs(unit_price - expected_price) > {PRICE_TOLERANCE} * abs(expected_price)"
    )
    mispriced = join_summary(
        lines,
        _find_nearest_prices(src, lines, keys).where(exceeds_tolerance),
        [*keys, "unit_price"],
    )
    overbilled = product("quantity", "unit_price - expected_price", TOTAL)
    return project(mispriced, *line_cols, "expected_price", overbilled=overbilled)


def find_reloaded_invoices(invoices: DataFrame) -> DataFrame:
    """Find invoice lines loaded more than once. The duplicates differ in ``loaded_at``, so each one is billed."""
    lines = where_not_null(
        filter_by_feed(invoices, CURRENT), *INVOICE_LINE, "loaded_at"
    )
    loads = summarize(
        lines, *INVOICE_LINE, "loaded_at", amount=zero_if_null("max(amount)")
    )
    latest_amount = max_by("amount", "loaded_at")
    return summarize(
        loads,
        *INVOICE_LINE,
        loads="count(*)",
        first_loaded_at="min(loaded_at)",
        last_loaded_at="max(loaded_at)",
        kept_amount=latest_amount,
        surplus_amount=subtract_amounts("sum(amount)", latest_amount),
        changed="min(amount) != max(amount)",
    ).where("loads > 1")
