"""String and array column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

# In Java regexes, matches any character except space and the ASCII control characters from tab to carriage return.
NON_BLANK_PATTERN = r"\S"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An array expression inlined in a lambda would be re-evaluated for every element the lambda processes.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by an array of span structs (``start``, exclusive ``end``)."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"].cast("long"))
        newly_covered = max_end - greatest(acc["reach"], span["start"].cast("long"))
        return struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    initial_state = struct(
        lit(0).cast("long").alias("total"), lit(0).cast("long").alias("reach")
    )
    return aggregate(
        sort_array(spans), initial_state, merge_span, lambda acc: acc["total"]
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1)
