"""DuckDB SQL reference implementations of the jobs, used to validate the Spark plans independently.

Each file contains one query over the input tables. A ``-- uses: a, b`` directive on the first line declares
dependencies on other files, whose results can then be referenced by name.
"""

from __future__ import annotations

from importlib import resources

USES_DIRECTIVE = "-- uses:"


def definition(name: str) -> str:
    """Build the full query for ``name``, with all its dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}
    _collect_query_parts(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def list_query_names() -> list[str]:
    """List the names of all job queries and shared intermediate queries."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def _collect_query_parts(name: str, ctes: dict[str, str]) -> None:
    sql = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(USES_DIRECTIVE):
        for dependency in first_line.removeprefix(USES_DIRECTIVE).split(","):
            _collect_query_parts(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
