"""Reference implementations of the named queries in DuckDB SQL, which provide the expected results for tests.

The statements favour simplicity, using windows, recursion and pairwise joins, so they only suit small tables.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_expected_sql(query_name: str) -> str:
    """Load a query's reference SQL as one self-contained statement over a dataset's tables."""
    return prepend_view_definitions((_SQL_FOLDER / f"{query_name}.sql").read_text())


def prepend_view_definitions(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement references, directly or transitively."""
    views = {
        path.stem: path.read_text() for path in sorted(_SQL_FOLDER.glob("views/*.sql"))
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name, definition in views.items():
            if name not in dependencies and re.search(rf"\b{name}\b", sql):
                collect_dependencies(definition)
                dependencies[name] = definition

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
