"""The two price sets, keyed for the joins that use them.

Prices *in force* (prefix ``v_``) are those that invoices were written at; *resettled* prices (``r_``)
are those that turned out to apply.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattsettle.codes import PRICING_VOLTAGE
from wattsettle.functions.text import fold
from wattsettle.operators.joins import join_lookup
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.sources.tables import Sources

IN_FORCE = "in_force"
RESETTLED = "resettled"
PREFIXES = {IN_FORCE: "v_", RESETTLED: "r_"}

# The texts that a price row and a metered row must have in common, and the names of their folded forms.
SUBSTATION_TEXTS = {
    "generator_text": "generator_key",
    "source_block": "block_key",
    "node_hv": "substation_key",
}
SUBSTATION_PRICE_KEY = ["client_code", "month", *SUBSTATION_TEXTS.values()]

# Joins lead with a hash of that key, so that sorting seldom has to compare its texts. The substation fills only its
# lower half: a contract's prices of one month have most terms in common, and compress far better next to each other.
_KEY_HASH = (
    "shiftleft(bigint(hash(client_code, month, generator_key, block_key)), 32)"
    " | shiftrightunsigned(xxhash64(substation_key), 32)"
)
SUBSTATION_JOIN_KEY = ["key_hash", *SUBSTATION_PRICE_KEY]

# Billing and invoices know no substation; they are priced at the national node.
NODE_PRICE_KEY = ["contract_no", "month", "node_key"]


def price_set(prices: DataFrame, name: str) -> DataFrame:
    """The rows of one price set."""
    return prices.where(col("price_set") == name)


def with_substation_keys(rows: DataFrame) -> DataFrame:
    """Add the columns of ``SUBSTATION_JOIN_KEY`` to price or metered rows."""
    keyed = extend(rows, **{key: fold(text) for text, key in SUBSTATION_TEXTS.items()})
    return extend(keyed, key_hash=_KEY_HASH)


def substation_prices(src: Sources) -> DataFrame:
    """The price rows that can value metering: those with a whole key, at the pricing voltage."""
    prices = where_not_null(src.in_period(src.prices), "month", *SUBSTATION_TEXTS)
    return with_substation_keys(prices.where(col("node").contains(PRICING_VOLTAGE)))


def contract_prices(src: Sources) -> DataFrame:
    """Prices in force, once for each contract they are quoted for, with the columns of ``NODE_PRICE_KEY``."""
    names = {"generator_key": fold("alias_metered"), "block_key": fold("block")}
    contracts = project(src.contracts, "contract_no", "client_code", **names)
    prices = with_substation_keys(price_set(src.in_period(src.prices), IN_FORCE))
    return join_lookup(
        extend(prices, node_key=fold("node")), contracts, ["client_code", *names]
    )


def node_quotes(src: Sources) -> DataFrame:
    """The different prices and node factors per ``NODE_PRICE_KEY``, which many substations repeat."""
    quoted = ("energy_price", "power_price", "energy_node_factor", "power_node_factor")
    return project(contract_prices(src), *NODE_PRICE_KEY, *quoted).distinct()


def select_prefixed_prices(
    prices: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    """The key and the given columns of one set of substation prices, the latter under the set's prefix."""
    renamed = {PREFIXES[name] + column: column for column in columns}
    return project(price_set(prices, name), *SUBSTATION_JOIN_KEY, **renamed)


def _join_price_sets(prices: DataFrame, columns: Sequence[str]) -> DataFrame:
    return select_prefixed_prices(prices, IN_FORCE, columns).join(
        select_prefixed_prices(prices, RESETTLED, columns), SUBSTATION_JOIN_KEY, "full"
    )


def price_combinations(src: Sources, columns: Sequence[str]) -> DataFrame:
    """Per substation and month, each row in force beside each resettled row; a set without a row gives nulls.

    Pairing the sets first leaves a single join for the much larger metering, in which adaptive
    execution is free to split a busy substation over several tasks.
    """
    return _join_price_sets(substation_prices(src), columns)


def counted_price_combinations(src: Sources, columns: Sequence[str]) -> DataFrame:
    """``price_combinations`` with equal rows merged beforehand, and their number in ``copies``."""
    counted = summarize(
        substation_prices(src),
        *SUBSTATION_JOIN_KEY,
        "price_set",
        *columns,
        copies="count(*)"
    )
    combined = _join_price_sets(counted, [*columns, "copies"])
    return extend(
        combined, copies="coalesce(v_copies, 1) * coalesce(r_copies, 1)"
    ).drop("v_copies", "r_copies")
