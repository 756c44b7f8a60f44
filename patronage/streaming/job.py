"""Base class and helpers for streaming jobs: one folder per job, disk-backed state and safe restarts."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.sources.folders import exists
from patronage.sources.incremental import IncrementalTable, MergeFn

# Late rows are never dropped, so there is no watermark and deduplication state is retained indefinitely.
# Use RocksDB to keep state of that size on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the ``with`` block, so writing it to several tables computes it only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder.

    Writes are idempotent: each micro-batch is labeled with its batch ID, and tables skip IDs they already have.
    When Spark replays a batch after a restart, no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[IncrementalTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformations: filters, deduplication and running aggregates."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the job's tables with one micro-batch of the output of :meth:`prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        With ``every`` set to a trigger interval such as ``"5 minutes"``, the query keeps running. Otherwise it
        processes all available data and stops.
        """
        checkpoint_path = f"{self.folder}/progress"
        if not exists(self.spark, checkpoint_path) and any(
            table.labels() for table in self._tables
        ):
            # Batch IDs would restart from 0, and the tables would skip new batches as already committed.
            raise RuntimeError(
                f"{self.folder} has tables but no progress: start the job in a new folder"
            )
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch, batch_id: self.apply(batch, str(batch_id)))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with _with_default_conf(self.spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: str,
        merge: MergeFn | None = None,
        sorted_by: str | None = None,
    ) -> IncrementalTable:
        """Register and return an incremental table in the job's folder."""
        table = IncrementalTable(
            self.spark, f"{self.folder}/{name}", schema, merge, sorted_by
        )
        self._tables.append(table)
        return table

    @staticmethod
    def land(table: IncrementalTable, batch: DataFrame, label: str) -> DataFrame:
        """Write a micro-batch to a table and return the stored rows.

        Spark commits streaming state as the batch is consumed, so a batch the table already has is still
        written to the ``noop`` sink.
        """
        if label in table.labels():
            batch.write.format("noop").mode("append").save()
        return table.add(batch, label)
