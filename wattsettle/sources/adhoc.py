"""Run ad hoc SQL over the source tables. Values are bound as parameters, never interpolated into the query."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from wattsettle.schemas import TABLES
from wattsettle.sources.tables import Sources

BILLING_BY_GENERATOR = """
SELECT :search_text AS search_text, month, count(*) AS row_count,
    CAST(coalesce(sum(energy), 0) AS decimal(24,4)) AS energy,
    CAST(coalesce(sum(energy_total), 0) AS decimal(24,4)) AS energy_total
FROM {billing_v2}
WHERE lower(rtrim(price_version)) = lower(rtrim(:version)) AND contains(lower(generator_text), lower(:search_text))
GROUP BY month
"""

# Matches a quoted string, a {name} placeholder or a single brace.
_TABLE_PLACEHOLDER_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|\{(\w+)\}|[{}]""", re.DOTALL
)


def run_sql(
    src: Sources, query: str, params: Mapping[str, Any] | Sequence[Any] | None = None
) -> DataFrame:
    """Run Spark SQL that references source tables as ``{invoices}`` and binds parameters to ``:name`` or ``?``.

    All other braces, including any inside quoted strings, are treated as literal characters.
    """
    tables = {
        name: src.table(name)
        for name in _TABLE_PLACEHOLDER_PATTERN.findall(query)
        if name in TABLES
    }
    if tables:
        query = _TABLE_PLACEHOLDER_PATTERN.sub(
            lambda match: (
                match[0] if match[1] in tables else re.sub("([{}])", r"\1\1", match[0])
            ),
            query,
        )
    return src.spark.sql(
        query,
        dict(params) if isinstance(params, Mapping) else list(params or ()),
        **tables
    )
