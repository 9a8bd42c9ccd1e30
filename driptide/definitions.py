"""Reference implementations of the queries in DuckDB SQL.

Each query is defined in ``sql/<function name>.sql`` within its own package. The definitions favour
clarity over performance, often expanding to one row per minute, and serve as test oracles and
documentation. A ``$name`` placeholder includes another definition as a subquery.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has none (non-deterministic results)."""
    return (
        load_sql_definition(query.__name__)
        if query.__name__ in _find_sql_files()
        else None
    )


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining ``$name`` references as subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]\w*)", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
