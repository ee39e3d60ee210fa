"""Reference SQL in the DuckDB dialect, for validating query results on small datasets.

A query's SQL is stored next to its module as ``<query>.sql``. For queries with no exact expected result, such as
sketches and models, other files there compute the exact baselines to evaluate against. In all files, ``{{name}}``
expands to the subquery in ``operators/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SUBQUERY_DIR = Path(__file__).parent / "operators"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's reference SQL over the input tables, or None if it has no exact expected result."""
    path = _sibling_sql_path(query, query.__name__)
    return _expand_sql_template(path) if path.exists() else None


def load_sibling_sql(func: Callable, name: str) -> str:
    """Load and expand ``<name>.sql`` from the directory where ``func`` is defined."""
    return _expand_sql_template(_sibling_sql_path(func, name))


def _sibling_sql_path(func: Callable, name: str) -> Path:
    return Path(inspect.getfile(func)).with_name(f"{name}.sql")


def _expand_sql_template(path: Path) -> str:
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_sql_template(_SUBQUERY_DIR / f'{match[1]}.sql')})",
        path.read_text(),
    )
