"""Joins for skewed keys, such as a country or marketplace account that holds a large share of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.sources.folders import checkpoint_to_shared_storage

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 2_000_000

_BYTES_PER_HOT_KEY = 32
# When there are too many hot keys to broadcast, the lookup of each key is spread over this many tasks.
_LOOKUP_TASKS = 1024


def as_scalar_subqueries(
    single_row_df: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Return columns of a single-row DataFrame as scalar subqueries, avoiding a join. The row is computed once."""
    row = single_row_df.select(F.struct(*columns)).scalar()
    return [row[name] for name in columns]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. Each join key appears once in the result."""
    aliases = {key: f"other_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join, salting each key with more than ``rows_per_task`` input or output rows to spread it across tasks.

    On each side, a hot key's rows are distributed across that side's salts and replicated for every salt of the
    other side. Other keys are not replicated.
    """
    keys = list(keys)
    hot_keys = checkpoint_to_shared_storage(
        _find_hot_keys(left, right, keys, rows_per_task)
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return null_safe_join(left, right, keys)

    def add_salts(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        hashed = df.withColumns(
            {"key_hash": F.xxhash64(*keys), "row_hash": _stable_hash(df)}
        )
        hashed = _attach_salt_counts(
            hashed, hot_keys, hot_key_count * _BYTES_PER_HOT_KEY <= max_broadcast_bytes
        )
        salt_count, other_salt_count = (
            F.coalesce(f"{side}_tasks", F.lit(1)) for side in (this_side, other_side)
        )
        salted = hashed.withColumn(f"{this_side}_salt", F.pmod("row_hash", salt_count))
        replicated = salted.withColumn(
            f"{other_side}_salt", F.explode(F.sequence(F.lit(0), other_salt_count - 1))
        )
        return replicated.drop("row_hash", *hot_keys.columns)

    return _join_on_salted_keys(
        add_salts(left, "left", "right"), add_salts(right, "right", "left"), keys
    )


def _join_on_salted_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on the keys and both salts, using a fixed number of partitions.

    Otherwise AQE would coalesce partitions or broadcast a side based on input size, which ignores join fan-out.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_columns = "left_salt", "right_salt"
    # Struct equality treats null fields as equal, which makes the join null-safe.
    left, right = (
        side.withColumn("cell", F.struct(*keys, *salt_columns)).drop(*salt_columns)
        for side in (left, right)
    )
    joined = left.repartition(num_partitions, "cell").join(
        right.drop(*keys).repartition(num_partitions, "cell"), "cell"
    )
    return joined.drop("cell")


def _stable_hash(df: DataFrame) -> Column:
    # Salts must be deterministic across task retries. That rules out random numbers and double columns,
    # whose sums can vary in the last digit. The partition ID spreads out identical rows.
    return F.hash(
        F.spark_partition_id(),
        *(name for name, data_type in df.dtypes if "double" not in data_type),
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return the ``key_hash`` of every key that needs multiple tasks, with the number of salts for each side."""
    key_hash = F.xxhash64(*keys).alias("key_hash")
    tagged = left.select(key_hash, F.lit(0).alias("side")).union(
        right.select(key_hash, F.lit(1))
    )
    row_counts = [
        F.greatest(F.count_if(F.col("side") == side), F.lit(1)) for side in range(2)
    ]

    def compute_salt_count(row_count: Column, other_row_count: Column) -> Column:
        other_rows_per_task = F.least(other_row_count, F.lit(math.isqrt(rows_per_task)))
        return F.ceil(row_count / F.floor(rows_per_task / other_rows_per_task)).cast(
            "int"
        )

    salt_counts = compute_salt_count(*row_counts).alias(
        "left_tasks"
    ), compute_salt_count(*reversed(row_counts)).alias("right_tasks")
    return (
        tagged.groupBy("key_hash")
        .agg(*salt_counts)
        .filter("left_tasks > 1 OR right_tasks > 1")
    )


def _attach_salt_counts(
    df: DataFrame, hot_keys: DataFrame, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return df.join(F.broadcast(hot_keys), "key_hash", "left")
    replicated = hot_keys.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(_LOOKUP_TASKS - 1)))
    )
    salted = df.withColumn("copy", F.pmod("row_hash", F.lit(_LOOKUP_TASKS)))
    return salted.join(replicated, ["key_hash", "copy"], "left").drop("copy")


def join_group_stats(
    df: DataFrame,
    group_stats: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join each row to its group's columns in ``group_stats``, dropping unmatched rows.

    Countries and segments are free text, so group cardinality is unbounded. If ``group_stats`` is small it is
    broadcast to avoid shuffling ``df``; otherwise the join is salted. Estimating its size triggers a scan, so
    pass a stored or checkpointed DataFrame.
    """
    size_bytes = (
        group_stats.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= max_broadcast_bytes:
        return null_safe_join(df, F.broadcast(group_stats), keys)
    return salted_join(df, group_stats, keys)
