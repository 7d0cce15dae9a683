"""Load the reference SQL definitions that specify each job's output.

A definition is a ``.sql`` file named after the job and stored next to its module. It is a DuckDB
query over the raw tables that favours clarity over scalability, so it serves as both a readable
specification and an independent correctness check.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "sources" / "views"


def load_sql_definition(job: Callable) -> str | None:
    """Return the job's SQL and its shared views as one statement, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        prepend_shared_views(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_shared_views(query: str) -> str:
    """Prepend the shared views referenced by the query as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the query's direct and transitive view dependencies in topological order."""
    tokens = set(re.findall(r"\w+", query))
    views: dict[str, str] = {}
    for path in sorted(_SHARED_VIEWS_DIR.glob("*.sql")):
        if path.stem in tokens:
            sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(sql) | {path.stem: sql}
    return views
