"""Brute-force checks of the generic operators on both their default and skew-handling paths."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    raise_error,
    when,
)

from lanegauge.operators import running, skew
from lanegauge.operators.compare import (
    count_row_changes,
    snapshot_changed,
    drop_conflicting_keys,
)
from lanegauge.operators.components import connected_components
from lanegauge.operators.distinct_counts import count_distinct_where
from lanegauge.operators.range_sums import sum_over_date_ranges
from lanegauge.operators.sieve import bloom_semi_join, null_safe_anti_join
from lanegauge.operators.skew import (
    SALT,
    fits_broadcast_threshold,
    find_hot_keys,
    add_salt,
    salted_join,
)
from tests.brute_force import components
from tests.support import create_df, rows, settings, sort_rows


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third have the key ``hot`` and a tenth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id div 4) END AS key"
    return spark.range(3000, numPartitions=8).selectExpr(key_expr, "id")


def test_distinct_counts_match_builtin_aggregates(skewed):
    df = skewed.withColumn("group", col("id") % 7)
    is_even = col("id") % 2 == 0
    actual_df = count_distinct_where(
        df,
        ["group"],
        "key",
        {
            "everything": lit(True),
            "even": is_even,
            "unknown": lit(None).cast("boolean"),
        },
        row_counts={"even_rows": is_even},
        occurs={"has_first": col("id") == 1},
    )
    expected_df = df.groupBy("group").agg(
        count_distinct("key"),
        count_distinct(when(is_even, col("key"))),
        lit(0),
        count(when(is_even, col("key"))),
        bool_or(col("id") == 1),
    )
    assert rows(actual_df) == rows(expected_df)


def test_only_input_of_known_small_size_fits_broadcast_threshold(spark):
    assert fits_broadcast_threshold(spark.range(10))
    assert not fits_broadcast_threshold(spark.range(10**9).groupBy().count())
    assert not fits_broadcast_threshold(spark.createDataFrame([(1,)], "id int"))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_detects_hot_keys(spark, skewed, adaptive):
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert set(find_hot_keys(skewed, "key")) == {"hot", None}
        assert find_hot_keys(skewed, "key", with_null=False) == ["hot"]
        assert find_hot_keys(skewed, "id") == []
        assert find_hot_keys(skewed.filter("id < 0"), "key") == []


def test_hot_key_threshold_depends_on_shuffle_partitions(spark):
    keys_df = spark.range(60_000).selectExpr("if(id < 20, -1, id) AS key")
    assert find_hot_keys(keys_df, "key") == []
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        assert find_hot_keys(keys_df, "key") == [-1]


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(skewed):
    keys_df = skewed.filter("id < 40").select("key")
    lookup_keys = {key for (key,) in keys_df.collect()}
    matches = {row for row in rows(skewed) if row[0] in lookup_keys}
    candidates = set(rows(bloom_semi_join(skewed, keys_df, ["key"])))
    assert matches <= candidates and len(candidates - matches) < 10
    assert (
        set(rows(null_safe_anti_join(skewed, keys_df, ["key"])))
        == set(rows(skewed)) - matches
    )


def test_salting_spreads_hot_keys_only(skewed):
    salt_counts = (
        add_salt(skewed, "key", ["hot", None])
        .groupBy("key")
        .agg(count_distinct(SALT).alias("n"))
    )
    assert rows(salt_counts.filter("n > 1")) == [(None, 8), ("hot", 8)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, either_size, skewed, how):
    lookup = create_df(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    assert rows(salted_join(skewed, lookup, "key", how)) == rows(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", "absent"]])
def test_running_aggregates_by_key(spark, hot):
    rng = Random(3)
    # Use sparse values so most blocks are all null and the nearest value is several blocks away.
    data = [
        (rng.choice("aaabcd"), step, rng.choice([step] + [None] * 60))
        for step in range(600)
    ]
    value = col("value")
    actual_df = running.with_running_aggregates_by_key(
        create_df(spark, "key string, step int, value int", data),
        "key",
        ["step"],
        hot,
        total=running.sum_before(value),
        earlier=running.count_before(),
        later=running.count_after(),
        last=running.last_before(value),
        next=running.first_after(value),
    )

    def build_expected_row(key, step, row_value):
        before = [v for k, s, v in data if k == key and s < step]
        after = [v for k, s, v in data if k == key and s > step]
        prev_value, next_value = (
            next((v for v in values if v is not None), None)
            for values in (before[::-1], after)
        )
        return (
            key,
            step,
            row_value,
            sum(filter(None, before)),
            len(before),
            len(after),
            prev_value,
            next_value,
        )

    assert rows(actual_df) == sort_rows(build_expected_row(*row) for row in data)


def test_global_running_total(spark):
    actual_df = running.with_running_aggregates(
        spark.range(500), ["id"], total=running.sum_before(col("id"))
    )
    assert rows(actual_df) == [(n, sum(range(n))) for n in range(500)]


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("merge_blocks", ["true", "false"])
def test_ties_share_a_rank(spark, merge_blocks, dense):
    volumes = [0.0] * 40 + [-0.0, 2.5, 2.5, -1.0] + [float(n) for n in range(30)]
    df = create_df(spark, "volume double", [(volume,) for volume in volumes])
    ranked_values = set(volumes) if dense else volumes
    expected = [
        (volume, 1 + sum(other > volume for other in ranked_values))
        for volume in volumes
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_blocks}
    ):
        actual = rows(running.with_rank(df, -col("volume"), "rank", dense))
    assert actual == sort_rows(expected)


def test_range_sums_across_months_years_and_invalid_dates(spark, either_size):
    rng = Random(5)

    def make_date_key():
        year = rng.randint(2020, 2024)
        month = rng.choice([1, 2, 3, 12, 13])
        return year * 10000 + month * 100 + rng.randint(0, 4)

    daily_amounts = {
        (rng.choice(["a", None]), make_date_key()): float(rng.randint(1, 9))
        for _ in range(150)
    }
    daily_amounts["a", 20190101] = 1e300
    ranges = [
        (rng.choice(["a", "b", None]), *sorted([make_date_key(), make_date_key()]))
        for _ in range(300)
    ]
    actual_df = sum_over_date_ranges(
        create_df(spark, "name string, first_key int, last_key int", ranges * 2),
        create_df(
            spark,
            "name string, day_key int, amount double",
            [(*k, v) for k, v in daily_amounts.items()],
        ),
        ["name"],
        ["amount"],
    )

    def sum_range(name, first, last):
        return sum(
            (
                v
                for (n, day), v in daily_amounts.items()
                if n == name and first <= day <= last
            ),
            0.0,
        )

    assert rows(actual_df) == sort_rows((*row, sum_range(*row)) for row in ranges * 2)


def test_connected_components_of_long_chain_star_and_edge_cases(spark):
    rng = Random(7)
    chain = rng.sample(range(1000, 9000), 400)
    edges = list(zip(chain, chain[1:])) + [(-5, leaf) for leaf in range(100)]
    edges += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    edges += [(2**63 - 1, 500), (500, 2**63 - 1), (600, 600), (700, None)]
    actual_df = connected_components(
        create_df(spark, "x bigint, y bigint", edges), "x", "y"
    )
    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    assert dict(rows(actual_df)) == components(valid_edges)


def test_row_changes_count_duplicates_and_are_null_safe(spark):
    schema = "day int, figure int"
    old_df = create_df(spark, schema, [(1, None), (1, None), (2, 5), (3, None), (4, 1)])
    new_df = create_df(spark, schema, [(1, None), (2, 5), (3, 0), (5, 1)])
    assert rows(count_row_changes(old_df, new_df, ["day"])) == [
        (1, 2, 1, 1, 0, True),
        (2, 1, 1, 0, 0, False),
        (3, 1, 1, 1, 1, True),
        (4, 1, 0, 1, 0, True),
        (5, 0, 1, 0, 1, True),
    ]
    assert snapshot_changed(old_df, old_df.distinct())
    assert not snapshot_changed(old_df, old_df.repartition(3))


def test_drop_conflicting_keys_distinguishes_nulls_in_different_columns(spark):
    data = [
        ("same", None, 1),
        ("same", None, 1),
        ("swapped", None, 1),
        ("swapped", 1, None),
    ]
    df = create_df(spark, "key string, a int, b int", data)
    assert rows(drop_conflicting_keys(df, ["key"])) == [("same", None, 1)]


@pytest.mark.parametrize(("nulls", "heavy"), [(0, []), (200, []), (3000, [None])])
def test_lookup_is_not_scanned_when_only_null_keys_repeat(spark, nulls, heavy):
    facts = spark.range(9000).select(when(col("id") >= nulls, col("id")).alias("key"))
    failing_lookup = spark.range(1).select(
        raise_error("read").cast("bigint").alias("key")
    )
    assert skew.find_fan_out_keys(facts, failing_lookup, "key") == heavy
