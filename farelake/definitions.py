"""Reference implementations of the reports in plain DuckDB SQL.

Each definition lives in `sql/<report>.sql` next to the report's code. It is written for clarity,
not for scale, and the tests compare the Spark result against it. A definition may reference the
input tables, other definitions and the shared queries in `relations` directories by name.
"""

import re
from collections.abc import Iterable
from pathlib import Path

LIBRARY_SQL_ROOT = Path(__file__).parent


def load_definitions(*roots: Path) -> dict[str, str]:
    """Load the definitions under `roots`, keyed by name, with dependencies inlined as CTEs."""
    definitions = _read_sql_files(roots, "sql")
    sql_by_name = _read_sql_files(roots, "relations") | definitions
    return {
        name: _inline_dependencies(sql, sql_by_name)
        for name, sql in definitions.items()
    }


def _read_sql_files(roots: Iterable[Path], subdir: str) -> dict[str, str]:
    files = sorted(file for root in roots for file in root.glob(f"*/{subdir}/*.sql"))
    return {file.stem: file.read_text("utf-8") for file in files}


def _inline_dependencies(sql: str, sql_by_name: dict[str, str]) -> str:
    dependencies = {}

    def collect_dependencies(query: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
            if name in sql_by_name and name not in dependencies:
                collect_dependencies(sql_by_name[name])
                dependencies[name] = sql_by_name[name]

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
