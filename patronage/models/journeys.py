"""Mine frequent sequences of customer segments with PrefixSpan."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.sources.folders import checkpoint_to_shared_storage
from patronage.sources.tables import create_literal_table

_PATTERNS_SCHEMA = (
    "pattern array<string>, customers bigint, support double, confidence double"
)


def mine_frequent_journeys(
    periods: DataFrame, min_customers: int = 5, min_support: float = 0.01
) -> DataFrame:
    """Return each frequent sequential ``pattern`` of two or more segments in the customers' segment periods.

    A pattern's steps need not be consecutive. ``support`` is the fraction of all customers that match the pattern,
    and ``confidence`` is the fraction among those that match its prefix (all steps except the last).
    """
    # A customer has at most one period per calendar day, so the sort order is unambiguous.
    ordered_segments = F.sort_array(
        F.collect_list(
            F.struct("valid_from", F.array("customer_segment").alias("step"))
        )
    )["step"]
    journeys_df = checkpoint_to_shared_storage(
        periods.groupBy("customer_id")
        .agg(ordered_segments.alias("sequence"))
        .drop("customer_id")
    )
    total_customers, max_length = journeys_df.agg(
        F.count("*"), F.max(F.size("sequence"))
    ).first()
    min_count = max(
        min_customers, math.ceil(total_customers * Fraction(str(min_support))), 1
    )
    if total_customers < min_count:
        return create_literal_table(periods.sparkSession, [], _PATTERNS_SCHEMA)

    # PrefixSpan rounds minSupport up to a count. Subtract 0.5 so floating-point error cannot change that count.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / total_customers, maxPatternLength=max_length
    )
    frequent_sequences_df = prefix_span.findFrequentSequentialPatterns(journeys_df)
    patterns_df = checkpoint_to_shared_storage(
        frequent_sequences_df.select(
            F.flatten("sequence").alias("pattern"), F.col("freq").alias("customers")
        )
    )
    with_prefix_df = patterns_df.withColumn(
        "start", F.slice("pattern", 1, F.size("pattern") - 1)
    )
    return with_prefix_df.join(
        patterns_df.toDF("start", "started"), "start"
    ).selectExpr(
        "pattern",
        "customers",
        f"customers / {total_customers} AS support",
        "customers / started AS confidence",
    )
