"""String normalization and matching helpers for joining rows from different systems."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, regexp_replace, rtrim

from wattsettle.functions.columns import Expr, as_column

TAG_SEPARATOR = "|"


def fold(text: Expr) -> Column:
    """Lowercase the text and trim trailing spaces. Two strings *match* if they normalize to the same value."""
    return lower(rtrim(as_column(text)))


def lookup_key(text: Expr) -> Column:
    """Build a normalized, non-null join key. Null becomes a space, which never equals a normalized label.

    With a nullable key, the optimizer adds a null check and so normalizes every string twice.
    """
    return coalesce(fold(text), lit(" "))


def fold_columns(*names: str) -> dict[str, Column]:
    """Map each column name to its normalized expression."""
    return {name: fold(name) for name in names}


def matches_any(text: Expr, *values: str) -> Column:
    """Check whether the text equals any of ``values``, ignoring case and trailing spaces."""
    return fold(text).isin([value.rstrip(" ").lower() for value in values])


def composite_tag(*parts: Expr) -> Column:
    """Concatenate the parts with ``|``. Any null part makes the tag null, so it never matches in a join."""
    separator = lit(TAG_SEPARATOR)
    return concat(
        *[column for part in parts for column in (separator, as_column(part))][1:]
    )


def id_as_text(identifier: Expr) -> Column:
    """Cast a numeric ID to a string, for use in a column that other sources populate with names."""
    return as_column(identifier).cast("string")


def is_blank(text: Expr) -> Column:
    """Check whether the text is empty or only Unicode whitespace. Return null for null input."""
    return ~as_column(text).rlike(r"\P{IsWhite_Space}")


def sanitize_file_name(text: Expr) -> Column:
    """Replace each character that is invalid on common file systems with an underscore."""
    return regexp_replace(as_column(text), r'[/\\:*?"<>|\x00-\x1f]', "_")
