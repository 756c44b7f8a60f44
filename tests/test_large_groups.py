"""Tests for skew-handling operators, forcing group splits on small inputs and comparing with brute-force results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.operators import ordering
from patronage.operators.joins import join_group_stats, salted_join
from patronage.operators.ordering import latest_rows, add_running_totals
from patronage.operators.quantiles import exact_quantiles
from patronage.sources.tables import create_literal_table
from tests.comparison import assert_rows_equal, get_physical_plan


def generate_skewed_keys(n, seed):
    return random.Random(seed).choices(
        ["hot", None, "a", "b", "c"], [12, 5, 1, 1, 1], k=n
    )


@pytest.mark.parametrize("largest_group", [None, 200])
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_sequential_sum(spark, by, largest_group):
    rows = [
        (key, position, position % 7 - 2)
        for position, key in enumerate(generate_skewed_keys(200, seed=1))
    ]
    expected = []
    for group_key in {key for key, _, _ in rows} if by else [None]:
        group_rows = [row for row in reversed(rows) if not by or row[0] == group_key]
        *prefix_sums, total = accumulate(
            (weight for _, _, weight in group_rows), initial=0
        )
        expected += [
            (*row, prefix_sum, total)
            for row, prefix_sum in zip(group_rows, prefix_sums, strict=True)
        ]
    df = create_literal_table(spark, rows, "key string, place int, weight int")
    assert_rows_equal(
        add_running_totals(
            df, [F.desc("place")], ["weight"], by, largest_group
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [5, ordering.ROWS_PER_TASK])
def test_exact_quantiles_match_numpy(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    rng = random.Random(2)
    groups = {
        "long tail": [
            rng.lognormvariate(5, 3) * rng.choice([1, 1, -1]) for _ in range(301)
        ],
        "within one band": [1000 + rng.random() / 1000 for _ in range(200)],
        "mostly tied": [0.0] * 60 + [-0.0] * 5 + [float(i) for i in range(30)],
        "extremes": [-1e300, 5e-324, 1e300, 2e300],
        "single": [7.25],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "top": 0.999, "highest": 1}
    quantiles_df = exact_quantiles(
        create_literal_table(spark, rows, "key string, value double"),
        "value",
        ["key"],
        probabilities,
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows_equal(quantiles_df.collect(), expected)


@pytest.mark.parametrize("rows_per_task", [4, 30, 1000])
def test_salted_join_returns_each_matching_pair_once(spark, rows_per_task):
    left_rows = [
        (key, i // 2)
        for i, key in enumerate([*generate_skewed_keys(90, seed=3), "left only"])
    ]
    right_rows = [
        (key, i)
        for i, key in enumerate([*generate_skewed_keys(25, seed=4), "right only"])
    ]
    input_dfs = create_literal_table(
        spark, left_rows, "key string, x int"
    ), create_literal_table(spark, right_rows, "key string, y int")
    expected = [
        (left_key, x, y)
        for left_key, x in left_rows
        for right_key, y in right_rows
        if left_key == right_key
    ]
    assert_rows_equal(
        salted_join(*input_dfs, ["key"], rows_per_task).collect(), expected
    )


@pytest.mark.parametrize(("content", "partitions"), [("id", 1), ("'all alike'", 60)])
def test_salted_join_distributes_hot_key_across_partitions(spark, content, partitions):
    skewed_df = spark.range(0, 600, numPartitions=partitions).selectExpr(
        "if(id >= 0, 'hot', '') AS key", f"{content} AS x"
    )
    lookup_df = create_literal_table(spark, [("hot", 1)], "key string, y int").hint(
        "merge"
    )
    partition_sizes = Counter(
        salted_join(skewed_df, lookup_df, ["key"], rows_per_task=10)
        .select(F.spark_partition_id())
        .collect()
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 360


def test_salted_join_distributes_high_fanout_key_with_small_inputs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    left_df = session.range(200).selectExpr("int(id < 0) AS key", "id AS x")
    right_df = session.range(100_000).selectExpr("int(id < 0) AS key", "id AS y")
    partition_stats_df = (
        salted_join(left_df, right_df, ["key"])
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.expr("sum(x * y)"))
    )
    _, row_counts, checksums = zip(*partition_stats_df.collect(), strict=True)
    assert sum(row_counts) == 20_000_000 > 3 * max(row_counts) and sum(
        checksums
    ) == sum(range(200)) * sum(range(100_000))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_salted_join_splits_all_hot_keys_regardless_of_key_count(
    spark, max_broadcast_bytes
):
    df = spark.range(1200 * 60).selectExpr("id % 1200 AS key", "id AS x")
    joined_df = salted_join(
        df, spark.range(1300).toDF("key"), ["key"], 1, max_broadcast_bytes
    )
    grouped_by_key = joined_df.withColumn("task", F.spark_partition_id()).groupBy("key")
    key_stats_df = grouped_by_key.agg(F.count("*"), F.count_distinct("task") > 1)
    assert sorted(key_stats_df.collect()) == [(key, 60, True) for key in range(1200)]


def test_group_stats_are_broadcast_only_within_size_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_literal_table(
        session, [("a", 1), (None, 2), ("unknown", 3)], "key string, x int"
    )
    stats_df = create_literal_table(
        session, [("a", "A"), (None, "long" * 100)], "key string, fact string"
    )
    for max_bytes, expect_broadcast in (1000, True), (100, False):
        joined_df = join_group_stats(
            df, stats_df, ["key"], max_broadcast_bytes=max_bytes
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast
        assert_rows_equal(joined_df.collect(), [("a", 1, "A"), (None, 2, "long" * 100)])


def test_latest_rows_keeps_entire_row_and_treats_null_version_as_oldest(spark):
    df = create_literal_table(
        spark,
        [(1, None, "old"), (1, 2, None), (1, 1, "mid")],
        "id int, version int, note string",
    )
    assert latest_rows(df, ["id"], ["version"]).collect() == [(1, 2, None)]
