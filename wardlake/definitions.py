"""Reference SQL that specifies each job's result and serves as an independent check.

Each package keeps its queries in a ``sql`` directory. They target DuckDB, read the raw tables by name and favour
clarity over performance. A query can reference another by its file name, without the extension.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def get_sql_definition(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies inlined."""
    return inline_sql_dependencies(_load_statements()[name])


def inline_sql_dependencies(statement: str) -> str:
    """Prepend the stored queries that ``statement`` references, directly or transitively, as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
