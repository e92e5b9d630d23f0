"""Assign source rows to slices.

Groups and contracts are resolved in separate joins, each against one manually maintained table. A single
scan of the source therefore serves all slices, with no shuffle as long as those tables can be broadcast.
A row that matches several slices is emitted once per slice; unmatched rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lower, when

from wattsettle.functions.columns import Expr
from wattsettle.functions.text import fold, lookup_key
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.lookups import get_client_map, settled_groups
from wattsettle.operators.relational import extend, project

_GENERATOR_MATCH_CONDITION = (
    "(contains(_seller, _generator) OR contains(_seller, _alias))"
)
_WORKING_COLUMNS = ("_seller", "_mention", "_client", "_generator", "_alias", "_block")


def with_group(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Keep the rows whose ``group_id`` is a settled group, and add ``group_name``."""
    return join_lookup(rows, settled_groups(lookups), "group_id")


def with_named_group(rows: DataFrame, lookups: DataFrame, name: Expr) -> DataFrame:
    """Add ``group_id`` and ``group_name`` of each settled group whose name matches ``name``."""
    groups_by_name = extend(settled_groups(lookups), label=fold("group_name"))
    return join_lookup(
        extend(rows, label=lookup_key(name)), groups_by_name, "label"
    ).drop("label")


def with_mapped_group(
    rows: DataFrame, lookups: DataFrame, kind: str, text: Expr
) -> DataFrame:
    """Add each settled group that ``text`` maps to in the client's mapping of the given ``kind``.

    Market-wide rows, which have no ``client_code``, are joined to every client's mapping and gain that column.
    """
    join_keys = ["client_code", "label"] if "client_code" in rows.columns else ["label"]
    mapped = join_lookup(
        extend(rows, label=lookup_key(text)),
        get_client_map(lookups, kind, "group_id"),
        join_keys,
    )
    return with_group(mapped.drop("label"), lookups)


def _select_candidate_contracts(
    contracts: DataFrame, alias_col: str, block: Column
) -> DataFrame:
    match_cols = {
        "_client": "client_code",
        "_generator": "lower(generator)",
        "_alias": lower(alias_col),
        "_block": block,
    }
    return project(contracts, "contract_no", "period_start", "period_end", **match_cols)


def with_contract(
    rows: DataFrame, contracts: DataFrame, alias_col: str, how: str = "inner"
) -> DataFrame:
    """Join a client's rows to its matching contracts, adding ``contract_no`` and the contract window.

    The row's ``source_block`` must match the block, and its ``generator_text`` must contain the
    generator or the name in the contract's ``alias_col`` as a literal, case-insensitive substring.
    """
    normalized = extend(
        rows, _seller="lower(generator_text)", _mention=lookup_key("source_block")
    )
    condition = expr(
        f"client_code = _client AND _mention = _block AND {_GENERATOR_MATCH_CONDITION}"
    )
    return join_lookup(
        normalized,
        _select_candidate_contracts(contracts, alias_col, fold("block")),
        condition,
        how,
    ).drop(*_WORKING_COLUMNS)


def with_mentioned_contract(
    rows: DataFrame, contracts: DataFrame, block_col: str, blocks: Sequence[str]
) -> DataFrame:
    """Join regulator rows to the contracts they mention, adding ``contract_no`` and the contract window.

    ``block_col`` must contain the block, and ``generator_text`` must contain the generator or its regulator
    alias. Rows with a ``client_code`` are matched against that client's contracts. Other rows are matched against
    the contracts of each of the lowercase ``blocks`` they mention, and take the contract's ``client_code``.
    """
    normalized = extend(
        rows, _seller="lower(generator_text)", _mention=lower(block_col)
    )
    candidates = _select_candidate_contracts(
        contracts, "alias_definitive", lower("block")
    )
    if "client_code" in rows.columns:
        pairs = join_lookup(normalized, candidates, expr("client_code = _client"))
        pairs = pairs.where("coalesce(contains(_mention, _block), false)")
    else:
        matches = array(
            *[when(col("_mention").contains(block), block) for block in blocks]
        ).cast("array<string>")
        pairs = join_lookup(
            extend(normalized, _block=explode(matches)), candidates, "_block"
        )
        pairs = pairs.withColumnRenamed("_client", "client_code")
    return pairs.where(_GENERATOR_MATCH_CONDITION).drop(*_WORKING_COLUMNS)
