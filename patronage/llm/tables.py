"""Readers for the corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels for a subset of documents: doc_id and toxic (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: item_id and text."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def held_out() -> Column:
    """Return whether a row is in the 25% of documents held out from training for classifier evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
