"""Deduplication of redelivered records, which are identical rows with the same ID."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Remove redelivered duplicates from a batch or streaming DataFrame.

    Streaming deduplication keeps only the IDs in state. It has no map-side combine, so all duplicates of an ID
    would go to one task. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """
    if not df.isStreaming:
        return df.distinct()

    @F.pandas_udf("boolean")
    def is_first_in_batch(ids: pd.Series) -> pd.Series:
        return ~ids.duplicated()

    return df.filter(is_first_in_batch.asNondeterministic()(id_column)).dropDuplicates(
        [id_column]
    )
