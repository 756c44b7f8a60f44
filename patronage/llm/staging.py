"""Staging tables on shared storage, and Bloom-filtered joins that avoid shuffling most of the corpus."""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.folders import new_run_folder, scratch_folder, write_table

Stage = Callable[[DataFrame], DataFrame]

# Parquet settings: hashes gain nothing from dictionary encoding, and text compresses even at the fastest zstd level.
FOR_HASHES = {"parquet.enable.dictionary": "false"}
FOR_TEXT = FOR_HASHES | {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of 64-bit words in a Bloom filter, which caps its broadcast size at about 40 MB.
_FILTER_WORDS = 1 << 20


def _materialize(
    rows: DataFrame, path: str, storage: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a table and have Spark clean up its shuffle files immediately, without waiting for garbage collection."""
    conf = rows.sparkSession.conf
    overrides = {_RELEASE_SHUFFLES: "true", **(storage or {})}
    original_values = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        return write_table(rows, path)
    finally:
        for key, value in original_values.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


@contextmanager
def staging(
    spark: SparkSession, name: str, storage: Mapping[str, str] | None = None
) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames. Staged tables survive executor loss and are deleted on exit."""
    with scratch_folder(spark, name) as scratch_dir:
        table_ids = count()
        yield lambda rows: _materialize(
            rows, posixpath.join(scratch_dir, str(next(table_ids))), storage
        )


def kept(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and retain it so that lazily evaluated results can read it later."""
    return _materialize(rows, new_run_folder(rows.sparkSession, name))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def version() -> Column:
    """Return a hash of ``text`` that distinguishes different texts with the same ``doc_id``."""
    return F.hash("text")


class KeyBloomFilter:
    """A Bloom filter over the keys of a materialized table, with a fixed size regardless of the key count.

    It only prefilters the input to a later join. More keys raise the false positive rate, but there are no false
    negatives.
    """

    def __init__(self, table: DataFrame, *keys: Column | str):
        word_index, bit_mask = self._place(keys)
        self._words = table.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )

    @staticmethod
    def _place(keys: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*keys)
        one = F.lit(1).cast("long")
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft", one, F.shiftrightunsigned(key_hash, shift).cast("int")
            )
            for shift in (40, 46, 52)
        )
        return key_hash.bitwiseAND(_FILTER_WORDS - 1), first_bit.bitwiseOR(
            second_bit
        ).bitwiseOR(third_bit)

    def _joined(
        self, rows: DataFrame, keys: Sequence[Column | str], how: str
    ) -> DataFrame:
        word_index, bit_mask = self._place(keys)
        filter_cols = unique_column_name(rows, "filter_word"), unique_column_name(
            rows, "filter_bits"
        )
        might_contain = (word_index == F.col(filter_cols[0])) & (
            bit_mask.bitwiseAND(F.col(filter_cols[1])) == bit_mask
        )
        return rows.join(
            F.broadcast(self._words.toDF(*filter_cols)), might_contain, how
        )

    def possible(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose key may be in the table."""
        return self._joined(rows, keys, "left_semi")

    def impossible(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the table."""
        return self._joined(rows, keys, "left_anti")


def bloom_filtered_join(small_df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Join a materialized DataFrame to a much larger table, prefiltered so that few unmatched rows are shuffled.

    Both sides use plain shuffles, so adaptive query execution can split join keys that are skewed in ``small_df``.
    """
    return small_df.join(
        KeyBloomFilter(small_df, *keys).possible(table, *keys).hint("merge"), list(keys)
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join materialized results to the documents on ``doc_id`` and ``version``, as a single struct column.

    Return the joined DataFrame and the struct column's name. The struct is null for documents without a result, and
    most of those documents bypass the shuffle.
    """
    result_col, doc_id_col, version_col = (
        unique_column_name(docs, f"found_{suffix}")
        for suffix in ("facts", "id", "version")
    )
    result_struct = F.struct(*results_df.drop("doc_id", "version").columns)
    nested_df = results_df.select("doc_id", "version", result_struct).toDF(
        doc_id_col, version_col, result_col
    )
    bloom_filter = KeyBloomFilter(results_df, "doc_id")
    join_key = F.col("doc_id").cast("long")
    join_condition = join_key.eqNullSafe(F.col(doc_id_col)) & (
        version() == F.col(version_col)
    )
    joined_df = (
        bloom_filter.possible(docs, join_key)
        .join(nested_df, join_condition, "left")
        .drop(doc_id_col, version_col)
    )
    unmatched_df = bloom_filter.impossible(docs, join_key).withColumn(
        result_col, F.lit(None).cast(nested_df.schema[result_col].dataType)
    )
    return joined_df.union(unmatched_df), result_col
