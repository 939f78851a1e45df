"""Root cause analysis: find the segments and periods that explain an increase in breaches.

A segment filters on any subset of seller, city, postal area and payment type. An episode is a
segment over a range of promised dates. Each episode is scored by how unlikely its breaches are
given the segment's baseline rate on all other days (Kulldorff, "A spatial scan statistic", 1997).
This flags segments that degraded rather than those that always perform poorly. Scores are adjusted
for promised lead time, so days on which only short lead times were due, as at the start of the
data, do not cause false positives.

One incident affects many overlapping segments, so selection is greedy: report the top episode,
exclude its parcels, and rescore the overlapping segments.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    rint,
    struct,
    substring,
    when,
)

from lanegauge.functions import delivery
from lanegauge.functions.dates import date_literal, key_date
from lanegauge.functions.logic import all_of
from lanegauge.functions.rates import safe_divide, table_pct
from lanegauge.functions.totals import sums
from lanegauge.metrics.scope import filter_reportable_shipments, reporting_cities
from lanegauge.rules import DEFAULT_RULES, Rules
from lanegauge.sources.literals import literal_frame
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import Sources

DIMENSIONS = ("seller_type", "destination_city", "postal_area", "payment_type")
UNKNOWN = "(unknown)"

_POSTAL_AREA_DIGITS = 3
_MAX_PROMISE_DAYS = 14
_LENGTH_GRID_STEPS = 5
# Store exposure as integer thousandths of a promise so that equivalent segments tie exactly.
_EXPOSURE_UNIT = 1000
_COUNTS = ("promises", "breaches")
_TOTALS = (*_COUNTS, "exposure")
_CAUSE_SCHEMA = (
    "cause_rank int, seller_type string, destination_city string, postal_area string, "
    "payment_type string, first_day date, last_day date, promises bigint, breaches bigint, "
    "other_promises bigint, other_breaches bigint, evidence double"
)


def breach_root_causes(
    sources: Sources,
    rules: Rules = DEFAULT_RULES,
    *,
    as_of: date | None = None,
    causes: int = 8,
    screening_days: int = 14,
) -> DataFrame:
    """Return the top distinct episodes of excess breaches, strongest first.

    A null dimension matches any value. ``evidence`` is the log-likelihood ratio. Across n episodes
    it rarely exceeds ln(n) by chance, so lower scores are not reported. ``main_bucket`` is the leg
    with the most attributed breaches, and ``unattempted_pct`` is the share of breached parcels with
    no delivery attempt. ``more_causes`` indicates that the result was truncated at ``causes``.

    Segments are screened on date ranges of up to ``screening_days`` plus a geometric grid of longer
    ones. The top segment is then scored on all ranges, so long incidents are reported in full.

    Pass the extract date as ``as_of``. Promises due on or after it only have an outcome if they
    were met early, which would bias the baseline and make every earlier day look elevated.
    """
    due_cells = _aggregate_cells(sources, rules)
    if as_of is not None:
        due_cells = due_cells.filter(col("day") < date_literal(as_of))
    cells = materialize(_with_exposure(materialize(due_cells)))
    min_evidence = math.log(
        max(cells.count(), 1) * 2 ** len(DIMENSIONS) * screening_days
    )
    members = _segment_members(cells, min_evidence)
    root_causes: list[Row] = []

    def get_unexplained_cells(member_subset: DataFrame) -> DataFrame:
        return cells.filter(_cause_rank(root_causes).isNull()).join(
            member_subset, list(DIMENSIONS)
        )

    def score_segments(member_subset: DataFrame) -> DataFrame:
        episodes = _score_episodes(get_unexplained_cells(member_subset), screening_days)
        scores = episodes.groupBy("segment_id", *DIMENSIONS).agg(
            F.max("evidence").alias("evidence")
        )
        return scores.filter(col("evidence") >= min_evidence)

    candidates = materialize(score_segments(members))
    while (top_segment := _order_by_evidence(candidates).first()) and len(
        root_causes
    ) < causes:
        top_cells = get_unexplained_cells(
            members.filter(col("segment_id") == top_segment.segment_id)
        )
        cause = _order_by_evidence(
            _score_episodes(top_cells), "first_day", "last_day"
        ).first()
        root_causes.append(cause)
        overlapping = candidates.join(
            members.filter(_in_segment(cause)), "segment_id", "left_semi"
        )
        candidates = materialize(
            candidates.join(overlapping, "segment_id", "left_anti").unionByName(
                score_segments(members.join(overlapping, "segment_id", "left_semi"))
            )
        )
    return _summarize_causes(root_causes, cells).withColumn(
        "more_causes", lit(top_segment is not None)
    )


def _aggregate_cells(sources: Sources, rules: Rules) -> DataFrame:
    """Count promises with a known outcome by all dimensions, day, lead time and breach bucket."""
    areas = reporting_cities(sources.geo, rules).select(
        col("geo_key").alias("dest_geo_key"),
        "destination_city",
        substring("pincode", 1, _POSTAL_AREA_DIGITS).alias("postal_area"),
    )
    bucket = when(delivery.is_breached(rules), col("breach_bucket")).alias("bucket")
    promised_days = coalesce(datediff("day", key_date(col("created_date_key"))), lit(0))
    lead_time = least(greatest(promised_days, lit(0)), lit(_MAX_PROMISE_DAYS)).alias(
        "length"
    )
    # Deduplicate to one row per parcel, preferring a breached row when rows conflict.
    parcels = (
        filter_reportable_shipments(sources.shipments, rules)
        .filter(col("tracking_id").isNotNull() & col("promised_ts").isNotNull())
        .filter(col("breach_bucket") != rules.not_due_bucket)
        .join(areas.distinct(), "dest_geo_key", "left")
        .fillna(UNKNOWN, subset=list(DIMENSIONS))
        .withColumn("day", col("promised_ts").cast("date"))
        .groupBy("tracking_id")
        .agg(F.max(struct(bucket, "day", *DIMENSIONS, lead_time)).alias("parcel"))
    )
    attempted = (
        sources.tasks.filter(delivery.is_customer_run())
        .select("tracking_id")
        .distinct()
        .withColumn("attempted", lit(True))
    )
    return (
        parcels.join(attempted, "tracking_id", "left")
        .select("parcel.*", "attempted")
        .groupBy(*DIMENSIONS, "day", "length", "bucket")
        .agg(
            F.count("*").alias("promises"),
            F.count("bucket").alias("breaches"),
            count_if(col("attempted").isNull()).alias("unattempted"),
        )
    )


def _with_exposure(cells: DataFrame) -> DataFrame:
    """Aggregate cells across lead times and add ``exposure``, a lead-time-adjusted promise count.

    Each on-time promise is weighted by the breach odds ratio of its lead time versus all promises
    due on the same days. Stratifying by day prevents incidents from biasing the weights.
    """
    breaches = col("breaches")
    promises = col("promises")
    by_day = Window.partitionBy("day")

    def odds(breach_count: Column) -> Column:
        return (breach_count + 1) / (promises - breach_count + 1)

    weight = rint(_EXPOSURE_UNIT * odds(breaches) / odds(col("expected"))).cast(
        "bigint"
    )
    lead_time_weights = (
        cells.groupBy("day", "length")
        .agg(*sums(_COUNTS))
        .withColumn(
            "expected",
            promises * (F.sum(breaches).over(by_day) / F.sum(promises).over(by_day)),
        )
        .groupBy("length")
        .agg(*sums([*_COUNTS, "expected"]))
        .select("length", weight.alias("weight"))
    )
    # Safe to broadcast: there is one row per lead time, and lead times are capped.
    return (
        cells.join(broadcast(lead_time_weights), "length")
        .withColumn(
            "exposure",
            breaches * _EXPOSURE_UNIT + (promises - breaches) * col("weight"),
        )
        .groupBy(*DIMENSIONS, "day", "bucket")
        .agg(*sums([*_TOTALS, "unattempted"]))
    )


def _segment_members(cells: DataFrame, min_evidence: float) -> DataFrame:
    """Map each combination of dimension values to every ``segment`` that contains it.

    A segment's overall likelihood bounds the evidence of any of its episodes. This bound prunes
    the many segments that are too small to reach ``min_evidence``.
    """
    wildcard = lit(None).cast("string")
    choices = ((col(name), wildcard.alias(name)) for name in DIMENSIONS)
    segment = explode(array(*(struct(*choice) for choice in product(*choices))))
    members = (
        cells.groupBy(*DIMENSIONS).agg(*sums(_TOTALS)).withColumn("segment", segment)
    )
    segments = materialize(
        members.groupBy("segment")
        .agg(*sums(_TOTALS))
        .filter(-_log_likelihood(col("breaches"), col("exposure")) >= min_evidence)
        .select("segment", monotonically_increasing_id().alias("segment_id"))
    )
    return materialize(members.drop(*_TOTALS).join(segments, "segment"))


def _log_likelihood(breaches: Column, exposure: Column) -> Column:
    def x_log_x(count: Column) -> Column:
        return coalesce(count * log(count), lit(0.0))

    promises = exposure / _EXPOSURE_UNIT
    return x_log_x(breaches) + x_log_x(promises - breaches) - x_log_x(promises)


def _score_episodes(
    segment_cells: DataFrame, screening_days: int | None = None
) -> DataFrame:
    """Score the date ranges in which a segment's breach rate exceeds its rate on other days.

    If ``screening_days`` is set, longer ranges are limited to a geometric grid with ratio 1.5.
    """
    segment_window = Window.partitionBy("segment_id")
    ordered_window = segment_window.orderBy("day")
    cumulative = (
        segment_cells.groupBy("segment_id", "segment", "day")
        .agg(*sums(_TOTALS))
        .withColumns(
            {f"all_{name}": F.sum(name).over(segment_window) for name in _TOTALS}
        )
        .withColumns(
            {f"{name}_so_far": F.sum(name).over(ordered_window) for name in _TOTALS}
        )
    )
    end_cols = ("day", *(f"{name}_so_far" for name in _TOTALS))
    end = struct(*(col(name).alias(f"last_{name}") for name in end_cols))
    if screening_days:
        grid_offsets = (
            int(screening_days * 1.5**step) - 1
            for step in range(1, _LENGTH_GRID_STEPS + 1)
        )
        offsets = [*range(screening_days), *grid_offsets]
        ends = array(*(lead("end", offset).over(ordered_window) for offset in offsets))
    else:
        ends = collect_list("end").over(segment_window.orderBy(desc("day")))
    episodes = (
        cumulative.withColumn("end", end)
        .withColumn("ends", ends)
        # Prune ranges that start on a day with no breaches; a later start scores higher.
        .filter("breaches > 0")
        .select("*", inline("ends"))
        .filter(isnotnull("last_day"))
        .withColumns({n: expr(f"last_{n}_so_far - {n}_so_far + {n}") for n in _TOTALS})
        .selectExpr(
            "segment_id",
            "segment.*",
            "day AS first_day",
            "last_day",
            *_TOTALS,
            *(f"all_{name} - {name} AS other_{name}" for name in _TOTALS),
        )
    )
    breaches = col("breaches")
    exposure = col("exposure")
    other_breaches = col("other_breaches")
    other_exposure = col("other_exposure")
    evidence = (
        _log_likelihood(breaches, exposure)
        + _log_likelihood(other_breaches, other_exposure)
        - _log_likelihood(breaches + other_breaches, exposure + other_exposure)
    )
    is_elevated = all_of(
        safe_divide(breaches, col(denom))
        > safe_divide(other_breaches, col(f"other_{denom}"))
        for denom in ("promises", "exposure")
    )
    return episodes.filter(is_elevated).withColumn("evidence", evidence)


def _order_by_evidence(episodes: DataFrame, *then_by: str) -> DataFrame:
    """Sort by descending evidence, breaking ties by the fewest constrained dimensions."""
    num_constrained = sum(col(name).isNotNull().cast("int") for name in DIMENSIONS)
    tiebreakers = [num_constrained, *map(asc_nulls_last, DIMENSIONS), *then_by]
    return episodes.orderBy(desc("evidence"), *tiebreakers)


def _in_segment(cause: Row) -> Column:
    return all_of(
        col(name) == cause[name] for name in DIMENSIONS if cause[name] is not None
    )


def _cause_rank(root_causes: list[Row]) -> Column:
    """Return the rank of the first cause that matches a cell, or null if none does."""

    def matches_cause(cause: Row) -> Column:
        in_range = col("day").between(
            date_literal(cause.first_day), date_literal(cause.last_day)
        )
        return _in_segment(cause) & in_range

    ranks = (
        when(matches_cause(cause), rank) for rank, cause in enumerate(root_causes, 1)
    )
    return coalesce(*ranks, lit(None).cast("int"))


def _summarize_causes(root_causes: list[Row], cells: DataFrame) -> DataFrame:
    records = (
        {"cause_rank": rank, **cause.asDict()}
        for rank, cause in enumerate(root_causes, 1)
    )
    ranked_causes = literal_frame(cells.sparkSession, _CAUSE_SCHEMA, records)
    attribution = (
        cells.withColumn("cause_rank", _cause_rank(root_causes))
        .filter("cause_rank IS NOT NULL AND bucket IS NOT NULL")
        .groupBy("cause_rank", "bucket")
        .agg(*sums(["breaches", "unattempted"]))
        .groupBy("cause_rank")
        .agg(
            max_by("bucket", struct("breaches", "bucket")).alias("main_bucket"),
            table_pct(F.sum("unattempted"), F.sum("breaches")).alias("unattempted_pct"),
        )
    )
    return (
        ranked_causes.join(attribution, "cause_rank")
        .select(
            "cause_rank",
            *DIMENSIONS,
            "first_day",
            "last_day",
            *_COUNTS,
            table_pct(col("breaches"), col("promises")).alias("breach_pct"),
            table_pct(col("other_breaches"), col("other_promises")).alias(
                "usual_breach_pct"
            ),
            expr(
                "breaches - promises * (other_breaches / other_promises) AS excess_breaches"
            ),
            "evidence",
            "main_bucket",
            "unattempted_pct",
        )
        .orderBy("cause_rank")
    )
