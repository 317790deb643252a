"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is named after its query and stored in the ``sql`` directory next to the query's module. The
definitions favour clarity over speed. They document the expected results, and the tests compare the Spark
jobs against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_VIEWS = Path(__file__).parent / "plans" / "sql" / "shared_views.sql"


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to make ``statement`` self-contained."""
    return f"{SHARED_VIEWS.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
