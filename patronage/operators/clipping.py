"""Outlier-robust anomaly thresholds computed by sigma clipping.

The customers are scanned once to count each distinct value. The retained values always form a contiguous range,
so each clipping iteration is a filtered aggregation over those counts that returns one row per measure.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.functions.labels import first_match
from patronage.operators.distributions import unpivot_measures
from patronage.rules import DEFAULT_RULES, AnomalyRules
from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

_RESULT_SCHEMA = "measure string, rounds int, kept bigint, dropped bigint, mean double, sd double, threshold double"

# Centering the sum of squares this many standard deviations from the mean loses about three digits of precision.
_MAX_CENTERING_ERROR = 30


@dataclass(frozen=True)
class _Kept:
    """Range, count, mean and sample standard deviation of a measure's retained values."""

    low: float = -math.inf
    high: float = math.inf
    n: int = 0
    mean: float | None = None
    sd: float | None = None

    @classmethod
    def from_sums(cls, sums: Row) -> "_Kept":
        if sums.low == sums.high:
            mean, sum_squares = sums.low, 0.0
        else:
            shift = sums.offsets / sums.n
            mean = sums.centre + shift
            sum_squares = max(sums.squares - sums.offsets * shift, 0.0)
        return cls(
            sums.low,
            sums.high,
            sums.n,
            mean,
            math.sqrt(sum_squares / (sums.n - 1)) if sums.n > 1 else None,
        )

    def narrowed(self, sigmas: float) -> "_Kept":
        """Return these statistics with the range clipped to ``sigmas`` standard deviations around the mean."""
        if self.sd is None:
            return self
        margin = sigmas * self.sd
        return replace(
            self,
            low=max(self.low, self.mean - margin),
            high=min(self.high, self.mean + margin),
        )


def _compute_centered_sums(
    value_counts: DataFrame, ranges: Mapping[str, _Kept]
) -> list[Row]:
    """Compute each measure's sums within its range in a single pass, centered on its previous mean."""
    clip_params = first_match(
        (F.col("measure") == name, F.lit([stats.low, stats.high, stats.mean or 0.0]))
        for name, stats in ranges.items()
    )
    in_range = value_counts.withColumn("own", clip_params).filter(
        "value BETWEEN own[0] AND own[1]"
    )
    sums = in_range.groupBy("measure").agg(
        F.expr("max(own[2]) AS centre"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr("sum(count) AS n"),
        F.expr("sum(count * (value - own[2])) AS offsets"),
        F.expr("sum(count * (value - own[2]) * (value - own[2])) AS squares"),
    )
    return sums.collect()


def _compute_clipped_stats(
    value_counts: DataFrame, ranges: Mapping[str, _Kept]
) -> dict[str, _Kept]:
    """Compute each measure's statistics within its range, recentering and recomputing if the mean shifted too far."""
    stats_by_measure = dict.fromkeys(ranges, _Kept())
    for sums in _compute_centered_sums(value_counts, ranges):
        stats = stats_by_measure[sums.measure] = _Kept.from_sums(sums)
        if (
            stats.low < stats.high
            and abs(stats.mean - sums.centre) > _MAX_CENTERING_ERROR * stats.sd
        ):
            stats_by_measure |= _compute_clipped_stats(
                value_counts, {sums.measure: stats}
            )
    return stats_by_measure


def clipped_thresholds(
    customers: DataFrame,
    clip_sigmas: float = 3,
    max_rounds: int = 50,
    limits: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the frequency and spend thresholds after removing outliers by iterative sigma clipping."""
    threshold_sigmas = {
        "frequency": limits.freq_sigmas,
        "monetary": -limits.spend_sigmas,
    }
    values = unpivot_measures(customers, list(threshold_sigmas))
    value_counts = checkpoint_to_shared_storage(
        values.groupBy("measure", "value").count()
    )

    initial_stats = _compute_clipped_stats(
        value_counts, dict.fromkeys(threshold_sigmas, _Kept())
    )
    current_stats, rounds = dict(initial_stats), Counter()
    for _ in range(max_rounds):
        new_ranges = {
            name: clipped
            for name, stats in current_stats.items()
            if (clipped := stats.narrowed(clip_sigmas)) != stats
        }
        if not new_ranges:
            break
        current_stats |= _compute_clipped_stats(value_counts, new_ranges)
        rounds.update(new_ranges.keys())

    rows = []
    for name, final in current_stats.items():
        threshold = (
            None if final.sd is None else final.mean + threshold_sigmas[name] * final.sd
        )
        rows.append(
            (
                name,
                rounds[name],
                final.n,
                initial_stats[name].n - final.n,
                final.mean,
                final.sd,
                threshold,
            )
        )
    return create_literal_table(customers.sparkSession, rows, _RESULT_SCHEMA)
