"""Fit a text classifier on a size-limited, class-balanced sample."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.staging import staging, version
from patronage.llm.tasks import map_batches
from patronage.sources.tables import create_literal_table

Model = TypeVar("Model")

MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size in bytes of a training sample. Texts are never truncated."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class TrainingSample:
    """Sampled texts, labels and weights. A weight is the number of rows in its class that the text represents."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def select_text_sizes(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the id, version and byte size of each non-empty text, so sampling does not need the text itself."""
    key_cols = F.col("doc_id").cast("long"), version().alias("version")
    return docs.select(
        *key_cols, F.octet_length("text").alias("size"), *extra_cols
    ).filter(F.col("size") > 0)


def fit_on_sample(
    docs: DataFrame,
    labelled_df: DataFrame,
    fit_fn: Callable[[TrainingSample], Model],
    limits: SampleLimits,
) -> Model | None:
    """Fit a model with ``fit_fn`` on a sample of ``labelled_df``, or return None if the sample is empty.

    ``labelled_df`` is :func:`select_text_sizes` of a subset of the documents, plus a ``label`` column. Sampling is
    hash-based and balanced across classes, so rare classes are included in full and input partitioning has no effect.
    Only the sampled ids and the model are collected to the driver; a single executor receives the texts and trains.
    """
    spark = docs.sparkSession
    with staging(spark, "sample") as stage:
        is_eligible = F.col("label").isNotNull() & (F.col("size") <= limits.text_bytes)
        sampled_rows = _draw_sample(
            stage(labelled_df.filter(is_eligible).distinct()), limits
        )
    if not sampled_rows:
        return None
    label_type = labelled_df.schema["label"].dataType.simpleString()
    sample_keys_df = create_literal_table(
        spark,
        sampled_rows,
        f"id bigint, version int, label {label_type}, population bigint, turn int",
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        version() == F.col("version")
    )
    training_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample_keys_df), join_condition)
        .select("turn", "text", "label", "population")
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).sort_by("turn")
        labels = table["label"].to_numpy()
        _, class_indices, sample_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        weights = table["population"].to_numpy() / sample_counts[class_indices]
        yield [
            [
                pickle.dumps(
                    fit_fn(
                        TrainingSample(table["text"].combine_chunks(), labels, weights)
                    )
                )
            ]
        ]

    return pickle.loads(
        map_batches(
            training_df.distinct().repartition(1), fit_partition, "model binary"
        )
        .collect()[0]
        .model
    )


def _draw_sample(labelled_df: DataFrame, limits: SampleLimits) -> list[tuple]:
    class_counts_df = labelled_df.groupBy("label").agg(F.count("*").alias("population"))
    if class_counts_df.limit(MAX_CLASSES + 1).count() > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "version"), 1).cast(
        "double"
    ) * F.col("population")
    ordered_df = labelled_df.join(F.broadcast(class_counts_df), "label").orderBy(
        sort_key, "doc_id", "version", "label"
    )
    sampled_rows = []
    remaining_bytes = limits.text_bytes
    for row in ordered_df.take(limits.rows):
        if row.size <= remaining_bytes:
            remaining_bytes -= row.size
            sampled_rows.append(
                (row.doc_id, row.version, row.label, row.population, len(sampled_rows))
            )
    return sampled_rows
