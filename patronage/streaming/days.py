"""Date filters for looking up stored rows by the days present in a micro-batch."""

from collections.abc import Iterable
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclude only this many of the widest date gaps, so the filter stays cheap to plan and evaluate.
_MAX_EXCLUDED_GAPS = 16


def collect_days_where(condition: Column, date_column: str) -> Column:
    """Aggregate the distinct dates of matching rows as epoch days. The date range bounds the size of the set."""
    return F.collect_set(F.when(condition, F.unix_date(date_column)))


def day_range_filter(
    date_column: str, epoch_days: Iterable[int], before: int = 0, after: int = 0
) -> Column:
    """Build a filter that keeps at least the dates in ``[day - before, day + after]`` for each of ``epoch_days``.

    Parquet skips the pages in the excluded gaps, so one outlier date does not force a scan of the whole range.
    """
    epoch_days = sorted(epoch_days)
    if not epoch_days:
        return F.lit(False)

    def lower_bound(day: int) -> Column:
        return F.col(date_column) >= F.date_from_unix_date(F.lit(day - before))

    def upper_bound(day: int) -> Column:
        return F.col(date_column) <= F.date_from_unix_date(F.lit(day + after))

    predicate = lower_bound(epoch_days[0]) & upper_bound(epoch_days[-1])
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if prev_day + after + 1 < next_day - before
    ]
    for prev_day, next_day in nlargest(
        _MAX_EXCLUDED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    ):
        predicate &= upper_bound(prev_day) | lower_bound(next_day)
    return predicate
