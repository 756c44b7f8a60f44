"""Uniform random shuffling into evenly sized shards, using only DataFrame operations.

Under a uniform permutation, the row counts sent from each input partition to each shard follow a multivariate
hypergeometric distribution. It is therefore enough to sample this small communication matrix, permute each partition,
split it according to its matrix row, exchange the splits and permute each shard. No global sort is needed. See
Gustedt, "Efficient Sampling of Random Permutations" (2008).
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.staging import kept, unique_column_name
from patronage.sources.folders import publishing

ROWS_PER_TASK = 10_000
# Limits both the communication matrix size and the total number of shard slices, since both tables are broadcast.
MAX_CELLS = 1 << 20

# Number of low bits in which monotonically_increasing_id() stores a row's index within its partition.
_RANK_BITS = 33
_MAX_NUMPY_POPULATION = 10**9


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add a zero-based ``shard`` column and ``slot``, the row's contiguous zero-based index within its shard.

    Shard sizes differ by at most one, with the larger shards first. Assignment does not depend on column values, so
    nulls and duplicates are distributed like any other rows. Empty input produces empty output. The result is
    deterministic for a given seed and input partitioning.

    Rows are materialized once after the local permutation, so executor loss cannot change their positions, and are
    then shuffled once. Each shard is permuted in slices of about ``rows_per_task`` rows rather than in a single task.
    """
    if not 0 < num_shards <= MAX_CELLS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_CELLS}")
    rows = rows.drop("shard", "slot")
    row_id_col, key_col, slice_col, offset_col = (
        unique_column_name(rows, name) for name in ("place", "key", "piece", "before")
    )
    permuted_df = kept(
        rows.coalesce(MAX_CELLS // num_shards)
        .withColumn(
            key_col,
            F.xxhash64(
                F.lit(seed), F.lit("partition"), F.monotonically_increasing_id()
            ),
        )
        .sortWithinPartitions(key_col)
        .withColumn(row_id_col, F.monotonically_increasing_id())
        .drop(key_col),
        "permuted",
    )
    row_counts = dict(
        permuted_df.groupBy(_extract_partition_id(row_id_col)).count().collect()
    )
    partition_sizes = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    total_rows = int(partition_sizes.sum())
    shard_sizes = total_rows // num_shards + (
        np.arange(num_shards) < total_rows % num_shards
    )
    matrix = sample_communication_matrix(
        partition_sizes, shard_sizes, np.random.default_rng(seed)
    )

    # The second permutation orders each shard by a randomly assigned slice, then by a random key within the slice.
    slices_per_shard = min(
        max(math.ceil(total_rows / num_shards / rows_per_task), 1),
        MAX_CELLS // num_shards,
    )
    assigned_df = _assign_shards(permuted_df, row_id_col, matrix).withColumn(
        key_col, F.xxhash64(F.lit(seed), F.lit("shard"), row_id_col)
    )
    assigned_df = assigned_df.withColumn(
        slice_col,
        (
            F.col("shard") * slices_per_shard + F.pmod(key_col, F.lit(slices_per_shard))
        ).cast("int"),
    )
    preceding_slices = (
        Window.partitionBy("shard")
        .orderBy(slice_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        assigned_df.groupBy("shard", slice_col)
        .count()
        .select(slice_col, F.sum("count").over(preceding_slices).alias(offset_col))
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy(slice_col).orderBy(key_col, row_id_col))
        .cast("long")
        - 1
    )
    shuffled_df = assigned_df.repartitionById(
        num_shards * slices_per_shard, slice_col
    ).withColumn("slot", rank)
    sharded_df = shuffled_df.join(F.broadcast(offsets_df), slice_col).withColumn(
        "slot", F.col("slot") + F.zeroifnull(offset_col)
    )
    return sharded_df.drop(row_id_col, key_col, slice_col, offset_col)


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Publish the output of :func:`shuffle_into_shards` as Parquet partitioned by shard, each file sorted by slot."""
    with publishing(sharded_df.sparkSession, output_path) as staging_path:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)


def sample_communication_matrix(
    partition_sizes: np.ndarray, shard_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform permutation."""
    free_slots = np.array(shard_sizes, np.int64)
    matrix = []
    for size in partition_sizes:
        matrix.append(_sample_hypergeometric(free_slots, int(size), rng))
        free_slots -= matrix[-1]
    return np.array(matrix)


def _sample_hypergeometric(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, first subsampling the population if it exceeds NumPy's limit."""
    if size > _MAX_NUMPY_POPULATION // 4:
        first_half = _sample_hypergeometric(population, size // 2, rng)
        return first_half + _sample_hypergeometric(
            population - first_half, size - size // 2, rng
        )
    subset = population
    while not size <= subset.sum() < _MAX_NUMPY_POPULATION:
        subset = rng.binomial(population, _MAX_NUMPY_POPULATION / 2 / population.sum())
    return rng.multivariate_hypergeometric(subset, size)


def _extract_partition_id(row_id_col: str) -> Column:
    return F.shiftright(row_id_col, _RANK_BITS)


def _assign_shards(
    permuted_df: DataFrame, row_id_col: str, matrix: np.ndarray
) -> DataFrame:
    """Split each permuted partition into one contiguous range per shard, sized by the partition's matrix row."""
    partition_col = unique_column_name(permuted_df, "partition")
    ends_col = unique_column_name(permuted_df, "ends")
    range_ends = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    boundaries_df = permuted_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(range_ends).alias(partition_col, ends_col)
    )
    rank = F.col(row_id_col).bitwiseAND((1 << _RANK_BITS) - 1)
    joined_df = permuted_df.join(
        F.broadcast(boundaries_df),
        _extract_partition_id(row_id_col) == F.col(partition_col),
    )
    return joined_df.withColumn(
        "shard", F.size(F.filter(ends_col, lambda end: end <= rank))
    ).drop(partition_col, ends_col)
