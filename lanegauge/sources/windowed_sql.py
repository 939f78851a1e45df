"""Run an analyst's SQL query with the reporting window substituted in."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanegauge.period import WINDOW_DAYS, Period
from lanegauge.sources import folders

_TRAILING_SEMICOLON_PATTERN = re.compile(r";[;\s]*(--[^\n'\"]*)?\Z")


def bind_window(sql_text: str, as_of: date, days: int = WINDOW_DAYS) -> str:
    """Strip comment lines and replace the placeholders with the window's first and last date keys.

    The placeholders are ``{start_date}`` and ``{end_date}``. Raises ``ValueError`` if the text
    contains no statement.
    """
    lines = (
        line for line in sql_text.split("\n") if not line.lstrip().startswith("--")
    )
    statement = _TRAILING_SEMICOLON_PATTERN.sub("", "\n".join(lines).strip())
    if not statement:
        raise ValueError("the SQL text is empty or holds only comments")
    window = Period.rolling_window(as_of, days)
    date_keys = {"start": window.first, "end": window.last}
    return re.sub(
        r"\{(start|end)_date\}", lambda match: str(date_keys[match[1]]), statement
    )


def run_windowed_sql(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    as_of: date,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Run the query in the file at ``path``, which may reference any of ``tables``.

    The tables are bound as CTEs, so session views are not replaced and any statement other than
    a query fails to parse.
    """
    query = bind_window(folders.read_text(spark, path), as_of, days)
    if not tables:
        return spark.sql(f"(\n{query}\n)")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **tables)
