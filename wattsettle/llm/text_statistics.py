"""Counts that describe the make-up of a text, as built-in expressions that need no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattsettle.llm.expressions import NON_BLANK_PATTERN, bind, count_covered_positions

REPEAT_WINDOW = 8


def _find_repeated_spans(windows: Column) -> Column:
    """The spans of the windows that equal another one. Sorting makes those neighbours."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, at: (entry["words"] == get(ordered, at - 1)["words"])
            | (entry["words"] == get(ordered, at + 1)["words"]),
        )

    placed = transform(
        windows, lambda words, at: struct(words.alias("words"), at.alias("start"))
    )
    return transform(
        bind(sort_array(placed), with_equal_neighbour),
        lambda entry: struct(
            entry["start"].alias("start"), (entry["start"] + REPEAT_WINDOW).alias("end")
        ),
    )


def _repeated_word_count(words: Column) -> Column:
    def count(windows: Column) -> Column:
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(
            count_covered_positions(_find_repeated_spans(windows))
        )

    # A lookahead reads the overlapping windows in compiled code, which is much faster than a lambda per word.
    window = " ".join([r"\S++"] * REPEAT_WINDOW)
    spaced = concat(lit(" "), array_join(words, " "))
    return bind(regexp_extract_all(spaced, lit(rf" (?=({window}))\S++"), 1), count)


def text_statistics(docs: DataFrame, *carried: str) -> DataFrame:
    """The ``carried`` columns and these counts of each whole ``text``, all 0 for a null one.

    - ``n_words``, ``n_distinct_words``, ``word_chars``: runs without ASCII white space, and their code points
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters among ``#*$%&|<>``, upper-case letters, 0 to 9
    - ``n_lines``, ``n_dup_lines``: lines that have a word, and those of them that equal an earlier line
    - ``n_repeat_words``: words inside a run of ``REPEAT_WINDOW`` words that the text has more than once
    """
    text = coalesce("text", lit(""))
    parts = docs.select(
        *carried,
        text.alias("text"),
        regexp_extract_all(text, lit(f"{NON_BLANK_PATTERN}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(NON_BLANK_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "n_distinct_words": size(array_distinct("words")),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_word_count(col("words")),
    }
    return parts.select(
        *carried, *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def safe_ratio(part: str, whole: str) -> Column:
    """One count divided by another; 0 where both are."""
    return col(part) / greatest(whole, lit(1))
