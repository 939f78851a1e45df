"""Data mixing with source weights that change over the course of training.

A source's schedule lists its weights at evenly spaced points from the start of training to the
end, with linear interpolation between them. The area under the schedule sets the source's share of
the word budget. The cumulative area gives the number of words consumed by each point, and inverting
it gives each document its position in the training order.

Each source is read in a seeded random order, for as many epochs as it takes to meet its target.
Only DataFrame functions are used, and neither a source nor the list of sources must fit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    inline,
    isnull,
    least,
    left,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lanegauge.llm.expressions import WORD_PATTERN, let, find_regex_matches, word_count
from lanegauge.operators.running import (
    count_before,
    with_running_aggregates,
    sum_after,
    sum_before,
)
from lanegauge.sources.scratch import materialize

Schedule = Sequence[float]


def compute_document_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source``, ``size`` in words and random sort key ``lot``.

    A null text has size 0, and a null source is treated as a separate source.
    """
    size = word_count("text").alias("size")
    return materialize(
        docs.select("doc_id", "source", size, _shuffle_key(seed).alias("lot"))
    )


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    if not schedules or any(
        len(schedule) < 2 or min(schedule) < 0 for schedule in schedules
    ):
        raise ValueError("a schedule needs two weights or more, and none below zero")
    sources = sizes.select("source", col("source").isNull().alias("unnamed")).distinct()
    numbered = with_running_aggregates(
        sources, ["unnamed", "source"], number=count_before()
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = (col("number") % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_index].alias("schedule"))


def plan_mix(
    sizes: DataFrame, schedules: DataFrame, budget: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Return the sampling plan for each row of ``sizes``, sorted by first training position.

    ``schedules`` has one row per ``source`` with its ``schedule``. The sources share ``budget``
    times the total word count. Each ``target`` is capped at ``max_epochs`` times its
    ``source_size``, and the excess is redistributed to the other sources by weight. A source with
    no schedule, weight or words is not sampled.

    ``draws`` has one entry for each time a document is sampled, with its ``epoch``, ``words`` and
    ``position`` between 0 and 1, and ``taken`` is their total word count. A source's final draw is
    truncated to meet the target exactly. Duplicate rows are counted separately. Unused documents
    sort last.
    """
    targets = _compute_source_targets(
        sizes, schedules, budget, max_epochs
    ).withColumnRenamed("source", "_source")
    # Use one global running sum over balanced ranges so that a large source does not cause skew.
    offsets = with_running_aggregates(
        sizes, ["source", "lot", "doc_id"], words_before=sum_before(col("size"))
    )
    with_targets = offsets.join(targets, col("source").eqNullSafe(col("_source")))
    with_draws = with_targets.withColumn(
        "draws", _document_draws(col("words_before") - col("source_start"))
    )
    sampled_words = aggregate(
        "draws", lit(0).cast("bigint"), lambda acc, draw: acc + draw.words
    )
    plan = with_draws.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        get("draws", 0).position.alias("first_position"),
        "source",
        "lot",
        "draws",
    )
    return materialize(plan).orderBy(asc_nulls_last("first_position"), "lot")


def build_training_order(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per draw of a document, range-partitioned and sorted by ``position``.

    ``seed`` must match the one passed to ``compute_document_sizes``. The result has the columns of
    ``docs`` plus ``epoch``, ``words`` and ``position``, which overwrite columns of the same name.
    """
    keyed = docs.select(struct("*").alias("row"), _key(_shuffle_key(seed)))
    # Duplicate rows each have their own plan row, so deduplicate on the join key to avoid fan-out.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    unique_docs = keyed.withColumn("copy", row_number).filter("copy = 1")
    sampled = plan.filter("taken > 0").select(_key(col("lot")), "size", "draws")
    draws = unique_docs.join(sampled, "key").select(
        "row", "key", "size", inline("draws")
    )

    text, words = col("row.text"), col("words")
    end = element_at(
        find_regex_matches(text, WORD_PATTERN), words.cast("int")
    ).end.cast("int")
    row = col("row").withField(
        "text", when(words < col("size"), left(text, end)).otherwise(text)
    )
    for name in ("epoch", "words", "position"):
        row = row.withField(name, col(name))
    return draws.orderBy("position", "key.lot").select(row.alias("row")).select("row.*")


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", isnull("source"), "source", "text")


def _key(shuffle_key: Column) -> Column:
    return struct(shuffle_key.alias("lot"), "doc_id").alias("key")


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: ``level`` words per unit of weight, up to a cap."""
    size = col("source_size")
    weight = col("weight")
    max_words = size * float(max_epochs)
    source_schedules = schedules.select(col("source").alias("_source"), "schedule")
    area = element_at(_cumulative_areas(col("schedule")), -1) / (F.size("schedule") - 1)
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_schedules, col("source").eqNullSafe(col("_source")), "left")
        .select("source", size, "schedule", coalesce(area, lit(0.0)).alias("weight"))
    )
    word_budget = budget * (sources.agg(F.sum(size)).first()[0] or 0)

    # Compute a candidate level per source, assuming that only the sources that saturate before it
    # are capped. A wrong assumption underestimates the level, so the maximum is the correct one.
    candidates = with_running_aggregates(
        sources.filter(weight > 0).withColumn("full_at", max_words / weight),
        ["full_at", "source"],
        held=sum_before(max_words),
        weight_after=sum_after(weight),
    )
    level = (word_budget - col("held")) / (weight + col("weight_after"))
    level = candidates.agg(F.max(level)).first()[0] or 0.0
    source_offsets = with_running_aggregates(
        sources, ["source"], source_start=sum_before(size)
    )
    return materialize(
        source_offsets.withColumn("target", least(max_words, weight * level))
    )


def _document_draws(offset: Column) -> Column:
    """Return the draws of a document that starts ``offset`` words into each epoch of its source."""
    size = col("size")
    source_size = col("source_size")
    quota = F.round("target").cast("bigint")

    def build_draw(start: Column, epoch: Column) -> Column:
        words = least(size, quota - start)
        position = _schedule_inverse_cdf(col("schedule"), (start + words / 2) / quota)
        return struct(
            epoch.alias("epoch"), words.alias("words"), position.alias("position")
        )

    draws = transform(sequence(offset, quota - 1, source_size), build_draw)
    return when((size > 0) & (offset < quota), draws).otherwise(array())


def _cumulative_areas(schedule: Column) -> Column:
    """Return the cumulative trapezoidal area at each point of a schedule, assuming unit spacing."""
    return aggregate(
        sequence(lit(1), F.size(schedule) - 1),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas, element_at(areas, -1) + (schedule[i - 1] + schedule[i]) / 2
        ),
    )


def _schedule_inverse_cdf(schedule: Column, fraction: Column) -> Column:
    """Return the position, from 0 to 1, at which a schedule has used ``fraction`` of its words."""

    def solve(areas: Column) -> Column:
        target_area = fraction * element_at(areas, -1)

        def solve_in_segment(segment: Column) -> Column:
            remaining = target_area - areas[segment]
            height = schedule[segment]
            slope = schedule[segment + 1] - height
            # Solve height * x + slope * x ** 2 / 2 = remaining, in a form that handles zero slope.
            root = sqrt(greatest(height * height + 2 * slope * remaining, lit(0.0)))
            return (segment + 2 * remaining / (height + root)) / (F.size(schedule) - 1)

        return let(
            F.size(F.filter(areas, lambda area: area < target_area)) - 1,
            solve_in_segment,
        )

    return let(_cumulative_areas(schedule), solve)
