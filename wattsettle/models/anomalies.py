"""Anomaly scoring of invoice lines relative to their peer groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from wattsettle.concurrency import parallel_map
from wattsettle.functions.decimals import zero_if_null
from wattsettle.functions.text import lookup_key
from wattsettle.operators.joins import join_lookup, join_summary
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans.invoices import CURRENT, INVOICE_LINE, filter_by_feed
from wattsettle.storage.scratch import materialize

# Peer groups within a client, from broadest to narrowest, and the text columns that define them.
_PEER_GROUPS = {
    "client": (),
    "concept": ("concept",),
    "contract": ("generator_text", "source_block", "article"),
}

# Line count at which a peer group's own quartiles get half the weight; the rest goes to the next broader group.
_SHRINKAGE_LINES = 10

# Measures compared between peers, as (integer SQL expression, minimum spread).
# Quantities and prices are bucketed in one-percent steps, and the load delay in days.
_MEASURES = {
    "quantity": ("int(round(100 * ln(1 + abs(quantity))))", 25),
    "price": ("int(round(100 * ln(1 + abs(unit_price))))", 10),
    "timing": ("datediff(date(loaded_at), last_day(month))", 15),
}

# Text columns scored for spelling rarity, each among the client's lines that match on its context columns.
_CONTRACT = ("generator_text", "source_block")
_TEXT_CONTEXTS = dict.fromkeys(_CONTRACT, ()) | dict.fromkeys(
    ("article", "concept", "contract_name", "buyer_name"), _CONTRACT
)

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def _build_match_key(label: str, text_cols: Sequence[str]) -> Column:
    """Build a hashed join key shared by a client's lines that match on ``text_cols``."""
    return xxhash64("client_code", lit(label), *map(lookup_key, text_cols))


def _prepare_invoice_lines(invoices: DataFrame) -> DataFrame:
    return extend(
        filter_by_feed(invoices, CURRENT),
        **{f"{measure}_value": expr for measure, (expr, _) in _MEASURES.items()},
    )


def _compute_quartiles(lines: DataFrame) -> DataFrame:
    """Compute each measure's line count, median and IQR per peer group, from histograms merged before the shuffle."""
    peer_lines = extend(
        lines,
        peers=explode(
            array(*[_build_match_key(*group) for group in _PEER_GROUPS.items()])
        ),
    )
    values = peer_lines.unpivot(
        "peers", [f"{measure}_value" for measure in _MEASURES], "measure", "value"
    )
    histogram = summarize(
        where_not_null(values, "value"), "peers", "measure", "value", lines="count(*)"
    )
    measure_window = Window.partitionBy("peers", "measure")
    cumulative_fraction = F.sum("lines").over(measure_window.orderBy("value")) / F.sum(
        "lines"
    ).over(measure_window)

    def build_stats_sql(measure: str) -> str:
        measure_filter = f"measure = '{measure}_value'"
        q1, q2, q3 = (
            f"min(value) FILTER (WHERE {measure_filter} AND reached >= {quantile})"
            for quantile in (0.25, 0.5, 0.75)
        )
        return f"struct(sum(lines) FILTER (WHERE {measure_filter}) AS lines, {q2} AS median, {q3} - {q1} AS span) AS {measure}"

    return summarize(
        extend(histogram, reached=cumulative_fraction),
        "peers",
        norms=f"struct({', '.join(map(build_stats_sql, _MEASURES))})",
    )


def _spelling_key(text_col: str) -> Column:
    return _build_match_key(text_col, [*_TEXT_CONTEXTS[text_col], text_col])


def _score_spelling_rarity(lines: DataFrame) -> DataFrame:
    """Score how much rarer each spelling is than a typical line's in the same context, as a natural log ratio."""
    pairs = [
        struct(
            _build_match_key(text_col, context_cols).alias("context"),
            _spelling_key(text_col).alias("spelling"),
        )
        for text_col, context_cols in _TEXT_CONTEXTS.items()
    ]
    spelling_counts = summarize(
        lines.select(inline(array(*pairs))), "context", "spelling", lines="count(*)"
    )
    mean_log_counts = summarize(
        spelling_counts, "context", typical="sum(lines * ln(lines)) / sum(lines)"
    )
    return project(
        join_summary(spelling_counts, mean_log_counts, ["context"]),
        "spelling",
        rarity="greatest(typical - ln(lines), 0)",
    )


def _with_peer_statistics(lines: DataFrame) -> DataFrame:
    """Join peer group quartiles and spelling rarity. Both are materialized first so that their sizes are known."""
    quartiles, spellings = parallel_map(
        lines.sparkSession,
        materialize,
        [_compute_quartiles(lines), _score_spelling_rarity(lines)],
    )
    for group, text_cols in _PEER_GROUPS.items():
        group_stats = quartiles.withColumnRenamed("norms", f"{group}_norms")
        lines = join_lookup(
            extend(lines, peers=_build_match_key(group, text_cols)),
            group_stats,
            "peers",
            "left",
        )
    for text_col in _TEXT_CONTEXTS:
        rarity = spellings.withColumnRenamed("rarity", f"{text_col}_rarity")
        lines = join_lookup(
            extend(lines, spelling=_spelling_key(text_col)), rarity, "spelling", "left"
        )
    return lines


def _shrinkage_estimate(measure: str, statistic: str) -> str:
    """Build SQL for a measure's median or IQR in the narrowest peer group, shrunk towards the broader groups.

    Smaller groups are shrunk more. A typo in generator, block or article leaves a line with almost no peers, and
    that line must not become its own baseline.
    """
    broadest, *narrower = (f"{group}_norms.{measure}" for group in _PEER_GROUPS)
    estimate = f"{broadest}.{statistic}"
    for stats in narrower:
        estimate = f"({stats}.lines * {stats}.{statistic} + {_SHRINKAGE_LINES} * {estimate}) / ({stats}.lines + {_SHRINKAGE_LINES})"
    return estimate


def _robust_z_score(measure: str) -> Column:
    """Return a measure's absolute distance from the peer median, in robust standard deviations."""
    _, min_spread = _MEASURES[measure]
    spread = f"greatest({_shrinkage_estimate(measure, 'span')} / {_IQR_PER_STDDEV}D, {min_spread})"
    return F.expr(
        f"abs({measure}_value - {_shrinkage_estimate(measure, 'median')}) / {spread}"
    )


def _with_review_rank(scored_df: DataFrame) -> DataFrame:
    """Rank materialized lines within each client, using a score histogram to avoid sorting the lines."""
    histogram = summarize(scored_df, "client_code", "score", lines="count(*)")
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("client_code").orderBy(desc("score"))
    )
    ranks = materialize(
        project(
            histogram,
            "client_code",
            "score",
            review_rank=cumulative_count - col("lines") + 1,
        )
    )
    return project(
        join_lookup(scored_df, ranks, ["client_code", "score"]),
        *scored_df.columns,
        "review_rank",
    )


def invoice_anomaly_scores(invoices: DataFrame) -> DataFrame:
    """Return every current invoice row with its anomaly ``score``, main ``reason`` and per-client ``review_rank``.

    Quantity, price and timing are scored by their distance from the peer median, and text columns by
    spelling rarity. ``score`` is the Euclidean norm of these four components.
    """
    components = {measure: _robust_z_score(measure) for measure in _MEASURES}
    components["text"] = greatest(
        *[f"{text_col}_rarity" for text_col in _TEXT_CONTEXTS]
    )
    scores = {
        f"{name}_score": F.round(zero_if_null(component), 2)
        for name, component in components.items()
    }
    output_cols = (
        *INVOICE_LINE,
        "month",
        "loaded_at",
        *_TEXT_CONTEXTS,
        "quantity",
        "unit_price",
        "amount",
    )
    scored_df = extend(
        project(
            _with_peer_statistics(_prepare_invoice_lines(invoices)),
            *output_cols,
            **scores,
        ),
        score=F.round(sqrt(sum(col(name) ** 2 for name in scores)), 2),
        reason=greatest(
            *[
                F.expr(f"struct({name}_score AS part, '{name}' AS name)")
                for name in components
            ]
        )["name"],
    )
    return _with_review_rank(materialize(scored_df))
