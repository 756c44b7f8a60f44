"""Learn the source system's segmentation in order to impute missing segments.

The source system ranks each measure by thresholds and then assigns a segment to each combination of ranks. The model
recovers both steps from frequency counts, so it needs no iterations and supports any number of segments:

* ``ranks``: the most frequent rank in each narrow band of a measure, used to impute a missing rank;
* ``segments``: the most frequent segment overall (``depth`` 0), per recency and frequency rank pair
  (``depth`` 2), and per full rank combination that clearly differs from its pair (``depth`` 3).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.aggregates import most_frequent, sum_or_zero
from patronage.functions.labels import first_match
from patronage.functions.scales import signed_log
from patronage.operators.cleaning import cast_measures, drop_incomplete, has_segment
from patronage.operators.joins import join_group_stats, null_safe_join
from patronage.rules import DASHBOARD, RANKS
from patronage.sources.folders import checkpoint_to_shared_storage

TRAIN = "train"
HOLDOUT = "holdout"
MISSING = "missing"

_RANKED_MEASURES = {"rank_r": "recency", "rank_f": "frequency", "rank_m": "monetary"}
_RF_RANK_COLUMNS = ("rank_r", "rank_f")

# Each band is 1/8 of a natural log unit wide, so the full range of doubles fits in fewer than 12,000 bands.
_BANDS_PER_LOG = 8

# A rank combination overrides its RF pair's segment only if its top segment leads that one by this many customers.
_MIN_VOTE_MARGIN = 2


class SegmentModel(NamedTuple):
    ranks: DataFrame
    segments: DataFrame


def with_split_roles(export: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Return the rows that have all three measures, with a ``role`` of train, holdout or missing.

    The split is by customer id, so duplicate rows for a customer never land in both train and holdout.
    """
    is_holdout = F.col("customer_id") % holdout_every == 0
    role = first_match(
        [(~has_segment(DASHBOARD), MISSING), (is_holdout, HOLDOUT)], TRAIN
    )
    return drop_incomplete(cast_measures(export)).withColumn("role", role)


def _measure_band(rank: str) -> Column:
    return F.floor(signed_log(_RANKED_MEASURES[rank]) * _BANDS_PER_LOG)


def _fit_rank_lookup(labelled: DataFrame) -> DataFrame:
    observations = (
        F.struct(
            F.lit(rank).alias("name"),
            _measure_band(rank).alias("band"),
            F.col(rank).alias("rank"),
        )
        for rank in RANKS
    )
    counts = (
        labelled.select(F.inline(F.array(*observations)))
        .dropna()
        .groupBy("name", "band", "rank")
        .count()
    )
    return counts.groupBy("name", "band").agg(
        most_frequent(F.col("rank"), F.col("count")).alias("rank")
    )


def _fit_segment_lookup(labelled: DataFrame) -> DataFrame:
    segment = F.col("customer_segment")
    count = F.col("count")
    counts = checkpoint_to_shared_storage(labelled.groupBy(*RANKS, segment).count())

    def most_frequent_segment(*keys: str) -> DataFrame:
        segment_counts = counts.groupBy(*keys, segment).agg(F.sum(count).alias("count"))
        return segment_counts.groupBy(*keys).agg(
            most_frequent(segment, count).alias("segment")
        )

    rf_segments = most_frequent_segment(*_RF_RANK_COLUMNS)
    vote_margin = F.max(count) - sum_or_zero(F.when(segment == F.col("segment"), count))
    lookup = (
        null_safe_join(counts, rf_segments, _RF_RANK_COLUMNS)
        .groupBy(*RANKS)
        .agg(most_frequent(segment, count).alias("segment"), vote_margin.alias("lead"))
        .filter(F.col("lead") >= _MIN_VOTE_MARGIN)
        .select(F.lit(3).alias("depth"), *RANKS, "segment")
    )
    for depth, fallback in (2, rf_segments), (0, most_frequent_segment()):
        lookup = lookup.unionByName(
            fallback.withColumn("depth", F.lit(depth)), allowMissingColumns=True
        )
    return lookup


def fit_segments(labelled: DataFrame) -> SegmentModel:
    """Fit the rank and segment lookups on rows that have a segment and all three measures."""
    return SegmentModel(_fit_rank_lookup(labelled), _fit_segment_lookup(labelled))


def predict_segments(customers: DataFrame, model: SegmentModel) -> DataFrame:
    """Impute missing ranks and add ``predicted_segment``, which is null only if the training set was empty."""
    for rank in RANKS:
        bands = model.ranks.filter(F.col("name") == rank)
        rank_by_band = bands.agg(
            F.map_from_entries(F.collect_list(F.struct("band", "rank")))
        ).scalar()
        customers = customers.withColumn(
            rank, F.coalesce(rank, F.try_element_at(rank_by_band, _measure_band(rank)))
        )
    return predict_segments_from_ranks(customers, model.segments)


def predict_segments_from_ranks(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``predicted_segment`` from the most specific row of the ``segments`` lookup that matches the ranks."""

    def lookup_by(*keys: str) -> DataFrame:
        depth = len(keys)
        return segments.filter(F.col("depth") == depth).select(
            *keys, F.col("segment").alias(f"by_{depth}")
        )

    combinations = customers.select(*RANKS).distinct()
    for keys in RANKS, _RF_RANK_COLUMNS:
        combinations = null_safe_join(combinations, lookup_by(*keys), keys, "left")
    predicted = F.coalesce("by_3", "by_2", lookup_by().scalar()).alias(
        "predicted_segment"
    )
    return join_group_stats(
        customers,
        checkpoint_to_shared_storage(combinations.select(*RANKS, predicted)),
        RANKS,
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of ``held_out`` rows and the ``accuracy`` on them."""
    is_correct = F.equal_null("predicted_segment", "customer_segment").cast("int")
    holdout = predictions.filter(F.col("role") == HOLDOUT)
    return holdout.agg(
        F.count("*").alias("held_out"), F.avg(is_correct).alias("accuracy")
    )
