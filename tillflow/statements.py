"""Reference SQL queries that define each job's expected output.

A `.sql` file next to a job defines its result in DuckDB SQL, written for clarity rather than scale. A line
`-- needs: a, b` makes the queries in `a.sql` and `b.sql` available to it as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_NEEDS_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_expected_sql(name: str) -> str:
    """Load the query in `<name>.sql` with its dependencies resolved."""
    return resolve_sql_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def resolve_sql_dependencies(sql: str) -> str:
    """Inline the `.sql` files named on a query's `-- needs:` line as CTEs."""
    needs_match = _NEEDS_PATTERN.search(sql)
    if not needs_match:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{load_expected_sql(name)})"
        for name in needs_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
