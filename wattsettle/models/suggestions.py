"""Suggested lookup entries for invoice lines that the manually maintained lookup tables do not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from wattsettle.codes import ENERGY_CLASS, POWER_CLASS
from wattsettle.functions.columns import first_matching_case
from wattsettle.functions.text import fold
from wattsettle.operators.joins import join_lookup, join_summary
from wattsettle.operators.lookups import concept_classes, get_distributor_groups
from wattsettle.operators.relational import extend, project, summarize, where_not_null
from wattsettle.plans.invoices import CURRENT, INVOICE_LINE, filter_by_feed
from wattsettle.sources.tables import Sources
from wattsettle.storage.scratch import Scratch, materialize

# Additive smoothing: the pseudocount added to every token in every class.
_SMOOTHING = 0.01

_NUMERIC_COLUMNS = ("quantity", "unit_price", "amount")


def _trigrams(text_col: str) -> Column:
    """Extract overlapping character trigrams, most of which are unaffected by a typo."""
    padded = concat_ws("", lit(" "), lower(text_col), lit(" "))
    return regexp_extract_all(padded, lit("(?=(...))"))


def _token_likelihoods(
    training: DataFrame, classes: list[str], scratch: Scratch
) -> DataFrame:
    """Return the log ``likelihoods`` of every training token in ``classes`` order, with no frequency cutoff."""
    tokens = project(training, "known", "weight", token="explode(tokens)")
    class_counts = [
        F.sum(when(col("known") == name, col("weight")).otherwise(0)) + _SMOOTHING
        for name in classes
    ]
    counts = scratch.keep(summarize(tokens, "token", counts=array(*class_counts)))
    class_totals = counts.select(
        *[F.sum(col("counts")[i]) for i in range(len(classes))]
    ).first()
    log_likelihoods = [
        log(col("counts")[i] / (total or 1.0)) for i, total in enumerate(class_totals)
    ]
    return materialize(project(counts, "token", likelihoods=array(*log_likelihoods)))


def _classify(examples: DataFrame, rows: DataFrame, fallback: str | None) -> DataFrame:
    """Add ``predicted`` and ``confidence`` using naive Bayes on ``tokens``; predict ``fallback`` without examples.

    ``examples`` has one row per distinct example, with its ``tokens``, ``known`` class and ``row_count``.
    Counts are log-scaled so that a very frequent example does not dominate. The model is a DataFrame
    with one row per token, so the vocabulary size is not limited.
    """
    with Scratch(rows.sparkSession) as scratch:
        training = scratch.keep(
            project(
                examples, "tokens", known="string(known)", weight="1 + ln(row_count)"
            )
        )
        priors = dict(
            sorted(summarize(training, "known", prior="ln(sum(weight))").collect())
        )
        if not priors:
            return extend(
                rows, predicted=lit(fallback).cast("string"), confidence=lit(0.0)
            )
        model = _token_likelihoods(training, list(priors), scratch)
    rows = materialize(extend(rows, case_id="xxhash64(tokens)"))
    tokens = project(
        rows.select("case_id", "tokens").distinct(), "case_id", token="explode(tokens)"
    )
    scores = [
        f"{prior}D + coalesce(sum(likelihoods[{i}]), 0)"
        for i, prior in enumerate(priors.values())
    ]
    scored = summarize(
        join_lookup(tokens, model, "token", "left"),
        "case_id",
        scores=f"array({', '.join(scores)})",
    )
    predictions = project(
        scored,
        "case_id",
        predicted=element_at(
            lit(list(priors)), expr("int(array_position(scores, array_max(scores)))")
        ),
        confidence="1 / aggregate(scores, 0D, (odds, score) -> odds + exp(score - array_max(scores)))",
    )
    return join_summary(rows, predictions, ["case_id"])


def concept_class_suggestions(src: Sources) -> DataFrame:
    """Classify each distinct current invoice line with an unknown concept as energy, power or other.

    The features are the concept's trigrams and the orders of magnitude of quantity, price and amount.
    """
    codes = {"energy": ENERGY_CLASS, "power": POWER_CLASS}
    known_class = first_matching_case(
        {name: F.max(col("concept_class") == code) for name, code in codes.items()},
        "other",
    )
    classes = summarize(concept_classes(src.lookups), "label", known=known_class)
    magnitudes = {
        f"{name}_magnitude": f"round(log10(abs({name})))" for name in _NUMERIC_COLUMNS
    }
    lines = extend(
        filter_by_feed(src.invoices, CURRENT), label=fold("concept"), **magnitudes
    )
    lines = join_lookup(lines, classes, "label", "left")

    # Repeat each magnitude token so that it carries about the same weight as a word's trigrams.
    tokens = concat(
        _trigrams("label"),
        *[expr(f"array_repeat(concat_ws('=', '{m}', {m}), 4)") for m in magnitudes],
    )
    examples = summarize(
        where_not_null(lines, "known"),
        "known",
        "label",
        *magnitudes,
        row_count="count(*)",
    )
    unlabeled = lines.where("known IS NULL").distinct()
    classified = _classify(
        extend(examples, tokens=tokens), extend(unlabeled, tokens=tokens), "other"
    )
    passthrough_cols = (*INVOICE_LINE, "concept", *_NUMERIC_COLUMNS, "article")
    return project(
        classified,
        *passthrough_cols,
        predicted_class="predicted",
        confidence="confidence",
    )


def invoice_group_suggestions(src: Sources) -> DataFrame:
    """Suggest a group for the names on unassigned current invoices, by similarity to the names on assigned ones."""
    name_cols = ("client_code", "contract_name", "buyer_name", "buyer")
    known_groups = project(
        get_distributor_groups(src.lookups), "group_id", known="group_id"
    )
    lines = join_lookup(
        filter_by_feed(src.invoices, CURRENT), known_groups, "group_id", "left"
    )
    # Add a constant token so that rows without names still have a token to score.
    tokens = concat(_trigrams("contract_name"), _trigrams("buyer_name"), array(lit("")))
    examples = extend(
        materialize(summarize(lines, *name_cols, "known", row_count="count(*)")),
        tokens=tokens,
    )
    classified = _classify(
        where_not_null(examples, "known"), examples.where("known IS NULL"), None
    )
    return project(
        classified,
        *name_cols,
        "row_count",
        predicted_group_id="bigint(predicted)",
        confidence="confidence",
    )
