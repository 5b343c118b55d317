"""Plain SQL reference queries for validating results with DuckDB on a sample of the data.

Each ``sql`` directory holds one file per result. A leading ``-- uses: a, b`` line declares
dependencies on other SQL files, which the statement references as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, including its transitive dependencies."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies declared in the ``-- uses:`` line as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_PREFIX):
            for name in first_line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                if name not in dependencies:
                    dependency_sql = _SQL_FILES[name].read_text(encoding="utf-8")
                    collect_dependencies(dependency_sql)
                    dependencies[name] = dependency_sql

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
