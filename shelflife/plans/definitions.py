"""Reference SQL definitions of the query results, in DuckDB's dialect.

Each file contains one SELECT over the input tables. Its `-- needs:` line lists dependencies, which are
included as CTEs named after their files. An alias such as `archived_inventory as inventory` overrides a
dependency, so the same report definition can run against the current pull, the archive or raw exports.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- needs:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return [
        name for name, path in _find_sql_files().items() if path.parent.name != "shared"
    ]


def load_sql_definition(query_name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, cte_name: str) -> None:
        if cte_name in ctes:
            return
        sql = _find_sql_files()[file_stem].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_DEPENDENCY_PREFIX):
                for dependency in line.removeprefix(_DEPENDENCY_PREFIX).split(","):
                    add_cte(dependency.split()[0], dependency.split()[-1])
        ctes[cte_name] = sql

    add_cte(query_name, query_name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nFROM {query_name}"
    )
