"""Reference SQL (DuckDB dialect) that defines the expected query results."""

from __future__ import annotations

import re
from pathlib import Path

from lanegauge.period import Period
from lanegauge.plans.settings import AS_OF

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Render ``<name>.sql`` as a statement that runs against views named after the source tables.

    An ``{{other}}`` placeholder includes another file's statement. ``run`` is a single-row CTE with
    the as-of date and window bounds, which a statement can redefine to query a different date.
    """
    window = Period.rolling_window(AS_OF)
    run_cte = f"SELECT DATE '{AS_OF}' AS as_of, {window.first} AS first_day, {window.last} AS last_day"
    return f"WITH run AS ({run_cte})\nSELECT * FROM {_render_subquery(name)}"


def _render_subquery(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return f"(\n{_INCLUDE_PATTERN.sub(lambda match: _render_subquery(match[1]), template)})"
