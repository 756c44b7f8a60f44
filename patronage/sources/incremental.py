"""Incrementally updated Parquet tables with idempotent batch writes and merge-on-read."""

import posixpath
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from patronage.sources.folders import list_child_names, publishing

MergeFn = Callable[[DataFrame], DataFrame]

_BATCH_NO_COLUMN = "batch_no"
_FULL = "full"
_CHANGES = "changes"
# Maximum number of keys to push down as a Parquet filter. With more keys, few pages could be skipped.
_MAX_PUSHDOWN_KEYS = 256


class _Batch(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def from_name(cls, name: str) -> "_Batch":
        number, kind, label = name.split("-", 2)
        return cls(int(number), kind, label)

    @property
    def name(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.label}"


def merge_by_latest_batch(*key_columns: str) -> MergeFn:
    """Return an upsert merge function that keeps, for each key, only the rows from the latest batch containing it."""

    def merge(df: DataFrame) -> DataFrame:
        batch_rank = F.rank().over(
            Window.partitionBy(*key_columns).orderBy(F.desc(_BATCH_NO_COLUMN))
        )
        return df.withColumn("age", batch_rank).filter("age = 1").drop("age")

    return merge


class IncrementalTable:
    """A single-writer table stored as one Parquet folder per batch.

    Each batch writes only its own rows and is committed atomically. Batches are labeled, and adding an
    existing label is a no-op, which makes restarts safe. Reads combine the latest snapshot with subsequent
    batches, using ``merge`` if provided and appending otherwise. A table with a merge function is compacted
    into a new snapshot every ``compact_after`` batches to keep reads cheap.

    Files are sorted by the ``sorted_by`` column, so lookups on it skip most pages. It must be a numeric or date
    column: Spark does not push down filters on ``timestamp_ntz``.
    """

    compact_after = 24

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: MergeFn | None = None,
        sorted_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._merge = merge
        self._sorted_by = sorted_by
        self._known: list[_Batch] = []

    def labels(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {batch.label for batch in self._batches()}

    def add(self, df: DataFrame, label: str) -> DataFrame:
        """Write the rows as a new batch unless the label already exists, and return the stored batch."""
        batch = next((batch for batch in self._batches() if batch.label == label), None)
        if batch is None:
            if self._merge and len(self._current()) > self.compact_after:
                self.compact()
            batch = self._write(df, _CHANGES, label)
        return self._scan([batch]).drop(_BATCH_NO_COLUMN)

    def replace(self, df: DataFrame, label: str = "replaced") -> None:
        """Replace the table's contents with a new snapshot."""
        self._write(df, _FULL, label)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot, so reads need no merge."""
        if any(batch.kind == _CHANGES for batch in self._current()):
            df = self.read()
            self.replace(
                df.repartitionByRange(self._sorted_by) if self._sorted_by else df,
                "compacted",
            )

    def read(
        self,
        keys: DataFrame | None = None,
        where: Column | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Read the current table, or its state just before the batch labeled ``before``.

        ``keys`` (a single integer column) and ``where`` filter the stored rows before the merge, which keeps
        lookups cheap. If they match a row, they must also match all rows that supersede it.
        """
        batches = self._current(before)
        df = self._scan(batches)
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = _filter_by_keys(df, keys)
        if self._merge and any(batch.kind == _CHANGES for batch in batches):
            df = self._merge(df)
        return df.select(*self._schema.names)

    def _batches(self) -> list[_Batch]:
        """List all batches. They are immutable and numbered consecutively, so only uncached ones are looked up."""
        batches = self._known
        while True:
            pattern = (
                _Batch(batches[-1].number + 1, "*", "*").name
                if batches
                else "[0-9]*-*-*"
            )
            names = list_child_names(self._spark, self._folder, pattern)
            if not names:
                self._known = batches
                return batches
            batches = [*batches, *map(_Batch.from_name, names)]

    def _current(self, before: str | None = None) -> list[_Batch]:
        """Return the latest snapshot and the batches after it."""
        batches = list(takewhile(lambda batch: batch.label != before, self._batches()))
        snapshot_index = max(
            (i for i, batch in enumerate(batches) if batch.kind == _FULL), default=0
        )
        return batches[snapshot_index:]

    def _write(self, df: DataFrame, kind: str, label: str) -> _Batch:
        batch = _Batch(
            max((batch.number for batch in self._batches()), default=0) + 1, kind, label
        )
        if self._sorted_by:
            df = df.sortWithinPartitions(self._sorted_by)
        with publishing(
            self._spark, posixpath.join(self._folder, batch.name)
        ) as staging_path:
            df.to(self._schema).withColumn(
                _BATCH_NO_COLUMN, F.lit(batch.number)
            ).write.parquet(staging_path)
        return batch

    def _scan(self, batches: list[_Batch]) -> DataFrame:
        schema = StructType(
            [*self._schema, StructField(_BATCH_NO_COLUMN, IntegerType())]
        )
        paths = [posixpath.join(self._folder, batch.name) for batch in batches]
        return self._spark.read.schema(schema).parquet(*paths)


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    (key_column,) = keys.columns
    key_values = [key for (key,) in keys.dropna().take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return df.join(keys, key_column, "left_semi")
    return df.filter(
        _build_binary_search_predicate(key_column, sorted(set(key_values)))
    )


def _build_binary_search_predicate(column: str, keys: Sequence[int]) -> str:
    """Build a binary search predicate over sorted keys. For a long IN list, Parquet would use only the min and max."""
    if len(keys) <= 8:
        return f"{column} IN ({', '.join(map(str, keys))})" if keys else "false"
    mid = len(keys) // 2
    left = _build_binary_search_predicate(column, keys[:mid])
    right = _build_binary_search_predicate(column, keys[mid:])
    return f"({column} < {keys[mid]} AND {left} OR {column} >= {keys[mid]} AND {right})"
