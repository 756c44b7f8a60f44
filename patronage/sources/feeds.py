"""Streaming sources for the input tables, reading newly arriving files or replaying stored data."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from patronage.sources.folders import new_run_folder, get_size_bytes
from patronage.sources.tables import SCHEMAS, read_table, table_path

BATCH_BYTES = 256 * 1024**3

_PIECES_PER_BATCH = 4


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int
) -> DataStreamReader:
    """Create a file stream reader that reads up to ``batch_bytes`` per micro-batch, but always at least one file.

    ``maxFileAge`` is raised because by default Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """The Parquet files that arrive in an input table's folder."""
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def estimate_batch_bytes(spark: SparkSession, folder: str, batches: int) -> int:
    """Estimate the bytes per trigger needed to read a folder in ``batches`` micro-batches, capped at ``BATCH_BYTES``.

    The estimate includes 25% headroom because file sizes vary.
    """
    return min(
        max(1, math.ceil(1.25 * get_size_bytes(spark, folder) / batches)), BATCH_BYTES
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Replay a stored input table in several micro-batches, to run a streaming job over historical data.

    A table with enough files is read in place. Otherwise it is first rewritten as smaller files in the shared folder.
    """
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < max(batches, 2):
        data_dir = new_run_folder(spark, "feed")
        records_per_file = max(1, math.ceil(df.count() / batches / _PIECES_PER_BATCH))
        df.write.option("maxRecordsPerFile", records_per_file).parquet(
            table_path(data_dir, name)
        )
    return read_table_stream(
        spark,
        data_dir,
        name,
        estimate_batch_bytes(spark, table_path(data_dir, name), batches),
    )
