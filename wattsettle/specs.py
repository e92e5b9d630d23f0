"""Reference SQL specifications of the queries, for validating results outside Spark.

Each ``sql/<name>.sql`` file in a package defines one result in DuckDB's dialect, written for clarity
rather than scale. A ``-- uses: a, b`` line declares dependencies on other statements, and
``-- replaces: table by name`` substitutes another statement for a source table.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in ctes:
                _collect_dependencies(_read_sql(name), ctes)
                ctes[name] = _read_sql(name)


def inline_dependencies(sql: str) -> str:
    """Prepend the statement's dependencies as CTEs, so that it depends only on the source tables."""
    ctes = {
        table: _read_sql(name)
        for table, name in re.findall(
            r"^-- replaces: (\w+) by (\w+)$", sql, re.MULTILINE
        )
    }
    _collect_dependencies(sql, ctes)
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})" if ctes else sql


def has_specification(name: str) -> bool:
    """Return whether a SQL specification exists for the named result."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load the named specification as standalone SQL."""
    return inline_dependencies(_read_sql(name))
