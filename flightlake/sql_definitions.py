"""Reference DuckDB queries that define the expected output of each job.

The ``.sql`` files are stored next to the job code. They are written for clarity, not for scale, and the tests compare
each job with its reference query. A file declares its dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    return set(_find_sql_files())


def build_sql_query(name: str, **overrides: str) -> str:
    """Build a self-contained query over the input tables, which must be registered under their own names.

    ``overrides`` maps definition names to SQL statements to use instead of the corresponding files.
    """
    statements: dict[str, str] = {}

    def add_definition(definition_name: str) -> None:
        sql = overrides.get(definition_name) or _find_sql_files()[
            definition_name
        ].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_definition(dependency)
        statements.setdefault(definition_name, sql)

    add_definition(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
