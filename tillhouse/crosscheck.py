"""Load the DuckDB reference queries that the tests compare Spark results against.

Each package keeps its queries in a `sql` folder, one file per result. They favor readability over scalability and
run in a UTC session against views named after the archived tables. A query declares its dependencies on other
queries with a `-- uses: a, b` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_query(name: str) -> str:
    """Return the named reference query with its dependencies resolved."""
    return resolve_ctes(_text(name))


def resolve_ctes(query: str) -> str:
    """Prepend the query's direct and transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
        ):
            if name not in ctes:
                collect_dependencies(_text(name))
                ctes[name] = _text(name)

    collect_dependencies(query)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")
