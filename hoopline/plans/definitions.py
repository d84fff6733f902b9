"""Reference SQL definitions of the queries, used to validate results on DuckDB.

Each ``sql/<name>.sql`` is a single SELECT over the tables, written for clarity and independently of
the Spark code. A ``-- uses: a, b`` line declares dependencies on other definitions, which become
available as CTEs of the same name. Definitions that are not queries themselves live in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    file_names = (entry.name for entry in _SQL_FOLDER.iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> None:
    """Recursively add a definition and its dependencies to ``statements``, dependencies first."""
    file = _SQL_FOLDER / f"{name}.sql"
    sql = (file if file.is_file() else _SQL_FOLDER / "shared" / file.name).read_text(
        encoding="utf-8"
    )
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, statements)
    statements.setdefault(name, sql)


def build_reference_sql(name: str) -> str:
    """Build a self-contained DuckDB statement for a query, over views named after the tables."""
    statements: dict[str, str] = {}
    _collect_with_dependencies(name, statements)
    # Materialize the CTEs because inlining them can trigger an internal error in DuckDB 2.0.
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
