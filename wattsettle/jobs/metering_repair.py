"""Deduplicate the metering and price tables, and measure the impact on the metered resettlement.

The valuation counts each metered row once per matching price row. Exact duplicates, readings superseded by a later
line and multiple prices for one substation therefore all inflate the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattsettle.codes import PRICING_VOLTAGE
from wattsettle.concurrency import run_concurrently, parallel_map
from wattsettle.functions.decimals import subtract_amounts, sum_aggregates
from wattsettle.functions.text import fold
from wattsettle.operators.alignment import sum_onto_spine
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import (
    extend,
    project,
    union_by_name,
    summarize,
    where_not_null,
)
from wattsettle.plans import settlement
from wattsettle.plans.metering import ENERGY, POWER, metered_values
from wattsettle.plans.prices import SUBSTATION_TEXTS
from wattsettle.plans.slices import calendar_months, build_slices
from wattsettle.schemas import (
    PARTITION_COLUMNS,
    ID,
    SLICE_KEY,
    SLICE_MONTH_KEY,
    TABLES,
    TEXT,
)
from wattsettle.sources.tables import Sources
from wattsettle.storage.parts import Part, is_laid_out
from wattsettle.storage.scratch import Scratch, materialize
from wattsettle.storage.tables import StoredTable

REPEAT = "repeat"
SUPERSEDED = "superseded"
DOUBLE_PRICE = "double price"


@dataclass(frozen=True)
class _DedupRule:
    """Deduplication rule that keeps the rows with the highest ``standing`` (the ranking expression) per key.

    The key consists of the ``equal`` expressions and the normalized ``matching`` columns. The rule only applies to
    rows that satisfy the ``compete`` predicate and have no null in the key.
    """

    equal: Sequence[str]
    matching: Sequence[str]
    standing: str
    reason: str
    compete: str = "true"


_DEDUP_RULES = {
    "metered": _DedupRule(
        equal=(
            "client_code",
            "measure",
            "month",
            "shift",
            f"if(measure = '{ENERGY}', meter_key, point_lv)",
        ),
        matching=("generator_text", "source_block"),
        standing="line_no",
        reason=SUPERSEDED,
    ),
    "prices": _DedupRule(
        equal=("client_code", "price_set", "month"),
        matching=tuple(SUBSTATION_TEXTS),
        # Nulls sort first, so they rank lowest. The remaining columns break ties deterministically.
        standing=f"struct(-energy_price, -power_price, {', '.join(TABLES['prices'])})",
        reason=DOUBLE_PRICE,
        compete=f"contains(node, '{PRICING_VOLTAGE}')",
    ),
}


def get_quarantine_table(spark: SparkSession, location: str, name: str) -> StoredTable:
    """Return the table of rows removed from ``metered`` or ``prices``, with their ``reason`` and ``copies`` count."""
    return StoredTable(
        spark,
        f"{location}/removed_{name}",
        {**TABLES[name], "reason": TEXT, "copies": ID},
    )


def _flag_duplicates(df: DataFrame, rule: _DedupRule, scratch: Scratch) -> DataFrame:
    """Return the distinct rows with a ``copies`` count, setting ``has_lost`` on rows outranked within their key.

    The full data is shuffled once, to collapse exact duplicates. Duplicate keys are rare, so candidates are found by
    counting key hashes, and only those candidates are grouped by the full key.
    """
    dedup_key = {
        f"_key{i}": expr
        for i, expr in enumerate([*rule.equal, *map(fold, rule.matching)])
    }
    distinct_rows = scratch.keep(summarize(df, *df.columns, copies="count(*)"))
    is_eligible = " AND ".join(
        [rule.compete, *(f"{name} IS NOT NULL" for name in dedup_key)]
    )
    # Hash ineligible rows on all columns so that they spread across tasks instead of causing skew.
    hash_expr = f"if({is_eligible}, xxhash64({', '.join(dedup_key)}), xxhash64({', '.join(df.columns)}))"
    keyed = extend(
        extend(distinct_rows, **dedup_key),
        _competes=is_eligible,
        _hash=hash_expr,
        _standing=rule.standing,
    )
    duplicate_hashes = scratch.keep(
        keyed.where("_competes")
        .groupBy("_hash")
        .count()
        .where("count > 1")
        .select("_hash")
    )
    candidates = join_lookup(
        keyed.where("_competes"), duplicate_hashes, "_hash", "left_semi"
    )
    group_columns = ["_hash", "_competes", *dedup_key]
    best_per_key = scratch.keep(
        where_not_null(
            summarize(candidates, *group_columns, _best="max(_standing)"), "_best"
        )
    )
    is_outranked = "_best IS NOT NULL AND NOT _standing <=> _best"
    return project(
        join_lookup(keyed, best_per_key, group_columns, "left"),
        *distinct_rows.columns,
        has_lost=is_outranked,
    )


def _repair_table(src: Sources, location: str, name: str) -> DataFrame:
    table = StoredTable(src.spark, f"{location}/{name}", TABLES[name])
    quarantine = get_quarantine_table(src.spark, location, name)
    with Scratch(src.spark) as scratch:
        flagged = _flag_duplicates(src.table(name), _DEDUP_RULES[name], scratch)
        exact_duplicates = extend(
            flagged.where("copies > 1"), reason=lit(REPEAT), copies="copies - 1"
        )
        outranked = extend(
            flagged.where("has_lost"),
            reason=lit(_DEDUP_RULES[name].reason),
            copies="1L",
        )
        # Write the quarantine first and append only new rows, so a failure loses no data and a rerun is idempotent.
        quarantine.append(
            project(
                union_by_name([exact_duplicates, outranked]), *quarantine.columns
            ).subtract(quarantine.read())
        )
        partition_columns = (
            PARTITION_COLUMNS[name]
            if any(map(is_laid_out, table.log.folders()))
            else ()
        )
        table.replace_parts(
            project(flagged.where("NOT has_lost"), *table.columns),
            [Part()],
            partition_columns,
        )
    return table.read()


def repair_metering(src: Sources, location: str) -> Sources:
    """Deduplicate and store ``metered`` and ``prices``, and return the sources with both tables replaced.

    Exact duplicates are dropped. For each reading and contract, the rows with the highest ``line_no`` are kept. At the
    pricing voltage, one price is kept per substation, price set and month: the lowest by energy price, then by power
    price. Rows with a null in the key are only checked for exact duplicates. Retained rows are not modified, so the
    repair is idempotent.

    ``location`` may be the input directory, in which case the tables keep their partition layout. Removed rows go to
    an append-only quarantine table (see ``get_quarantine_table``).
    """
    repaired = parallel_map(
        src.spark, partial(_repair_table, src, location), _DEDUP_RULES
    )
    return src.replace(**dict(zip(_DEDUP_RULES, repaired, strict=True)))


def _aggregate_valuation_by_month(src: Sources) -> DataFrame:
    valuation = metered_values(src, ENERGY, POWER)
    return materialize(
        summarize(
            valuation,
            *SLICE_MONTH_KEY,
            lines="sum(valued_rows)",
            **sum_aggregates("v_total", "r_total"),
        )
    )


def repair_metering_and_compare(src: Sources, location: str) -> DataFrame:
    """Run ``repair_metering`` and return each slice's valued line count and metered resettlement before and after."""
    valuations = run_concurrently(
        src.spark,
        partial(_aggregate_valuation_by_month, src),
        lambda: _aggregate_valuation_by_month(repair_metering(src, location)),
    )
    valuation_by_phase = dict(zip(("before", "after"), valuations, strict=True))

    def build_metered_statement(df: DataFrame) -> DataFrame:
        return settlement.build_statement(
            src, settlement.compare_metering(calendar_months(src), df)
        )

    comparison = sum_onto_spine(
        build_slices(src).select(*SLICE_KEY),
        *(
            project(df, *SLICE_KEY, **{f"lines_{phase}": "lines"})
            for phase, df in valuation_by_phase.items()
        ),
        *(
            project(
                build_metered_statement(df), *SLICE_KEY, **{f"total_{phase}": "total"}
            )
            for phase, df in valuation_by_phase.items()
        ),
    )
    return extend(comparison, change=subtract_amounts("total_after", "total_before"))
