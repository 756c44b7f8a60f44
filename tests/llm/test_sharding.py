from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.llm import sharding
from patronage.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import (
    create_corpus,
    preserves_conflicting_columns,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def assert_balanced_contiguous_shards(rows, num_shards):
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        divmod(n, num_shards)[::-1] for n in range(len(rows))
    )


@pytest.mark.parametrize("largest_population", [10**9, 16])
def test_communication_matrix_follows_hypergeometric_distribution(
    monkeypatch, largest_population
):
    monkeypatch.setattr(sharding, "_MAX_NUMPY_POPULATION", largest_population)
    rng = np.random.default_rng(0)
    histogram = Counter(
        sample_communication_matrix([14, 6, 10], [12, 18], rng)[1, 0]
        for _ in range(4000)
    )
    for count in range(7):
        assert histogram[count] / 4000 == pytest.approx(
            comb(12, count) * comb(18, 6 - count) / comb(30, 6), abs=0.025
        )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    partition_sizes = [10**10, 0, 5, 2 * 10**10 - 5]
    shard_sizes = [10**10] * 3
    matrix = sample_communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(0)
    )
    assert (
        matrix.sum(axis=1).tolist() == partition_sizes
        and matrix.sum(axis=0).tolist() == shard_sizes
    )


def test_shuffle_is_uncorrelated_with_input_order_and_deterministic_per_seed(spark):
    df = spark.range(2000, numPartitions=1).union(
        spark.range(2000, 6001, numPartitions=9)
    )
    rows, same_seed_rows, other_seed_rows = (
        sorted(shuffle_into_shards(df, 6, seed, 300).collect()) for seed in (1, 1, 2)
    )
    assert_balanced_contiguous_shards(rows, 6)
    assert rows == same_seed_rows and rows != other_seed_rows
    _, shard, slot = np.array(rows).T
    for x_bins, y_bins in (np.arange(6001) * 6 // 6001, slot * 6 // 1001), (
        shard[1:],
        shard[:-1],
    ):
        counts = np.bincount(x_bins * 6 + y_bins, minlength=36)
        assert ((counts - counts.mean()) ** 2 / counts.mean()).sum() < 60


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_distributes_edge_case_rows_evenly(spark, shards):
    input_rows = [
        (None, None),
        (1, ""),
        (2, generate_text(1, 200_000)),
        *[(3, "again")] * 50,
    ]
    docs = with_conflicting_columns(create_corpus(spark, input_rows)).withColumn(
        "shard", F.lit("old")
    )
    rows = shuffle_into_shards(docs, shards).collect()
    assert_balanced_contiguous_shards(rows, shards)
    assert Counter(row[:2] for row in rows) == Counter(
        input_rows
    ) and preserves_conflicting_columns(rows)


def test_uses_no_python_udfs_and_writes_shards_in_slot_order(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(100), 3, rows_per_task=10)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "ExistingRDD", "rangepartitioning")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = sorted(
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=0/*.parquet")
    )
    assert len(slots_per_file) > 1 and sum(slots_per_file, []) == list(range(34))
