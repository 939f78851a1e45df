"""Multiple exact conditional distinct counts over one id column in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, when

_MAX_CONDITIONS = 63


def count_distinct_where(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column],
    *,
    row_counts: Mapping[str, Column] | None = None,
    occurs: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Count the distinct non-null ids that have a row matching each condition, per group.

    Multiple ``count_distinct`` calls make Spark expand every row once per count. Instead, the
    conditions are encoded as a bitmask, which is ORed per group and id and then counted. The main
    shuffle key includes the id, so a skewed group is spread across all tasks, and partial
    aggregation combines duplicate rows before the shuffle.

    ``row_counts`` adds counts of matching rows with a non-null id, including duplicates, weighted
    by the ``weight`` column if given. ``occurs`` adds flags for whether any row in the group
    matches. Groups with only null ids are returned with zero counts.
    """
    row_counts, occurs = row_counts or {}, occurs or {}
    flags = {**conditions, **occurs}
    if not 0 < len(flags) <= _MAX_CONDITIONS:
        raise ValueError(f"between 1 and {_MAX_CONDITIONS} conditions are supported")
    masks = {name: 1 << position for position, name in enumerate(flags)}
    first, *rest = (
        when(predicate, masks[name]).otherwise(0) for name, predicate in flags.items()
    )
    row_weight = expr(f"if({id_col} IS NULL, 0, {weight or 1})")

    per_id = df.groupBy(*keys, id_col).agg(
        bit_or(sum(rest, first)).alias("_flags"),
        *(
            F.sum(when(predicate, row_weight).otherwise(0)).alias(name)
            for name, predicate in row_counts.items()
        ),
    )

    def has_flag_sql(name: str) -> str:
        return f"_flags & {masks[name]} != 0"

    return per_id.groupBy(*keys).agg(
        *(
            expr(f"count_if({id_col} IS NOT NULL AND {has_flag_sql(name)}) AS {name}")
            for name in conditions
        ),
        *(expr(f"sum({name}) AS {name}") for name in row_counts),
        *(expr(f"bool_or({has_flag_sql(name)}) AS {name}") for name in occurs),
    )
