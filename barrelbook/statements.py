"""Reference DuckDB SQL queries for validating each job's output.

Each query is stored in the ``sql`` folder next to its job and references the input tables by name. A
``-- uses: first, second`` directive includes other files as common table expressions with the same names.
"""

from __future__ import annotations

from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether the job has a reference query. Estimates and fitted models can't be expressed in SQL."""
    return name in _FILES


def build_statement(name: str) -> str:
    """Build a job's self-contained reference query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a file and its transitive dependencies, keyed by name in topological order."""
    sql = _FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    for line in sql.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                dependencies |= _resolve_dependencies(dependency.strip())
    return dependencies | {name: sql}
