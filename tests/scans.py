"""Measure how many rows Spark scans, which the query plan text does not show."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_scanned(spark: SparkSession, *markers: str) -> Iterator[Counter]:
    """Count, per marker, the rows output by file scans whose description contains that marker.

    The yielded counter is only populated once the `with` block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    counts = Counter()
    previous_execution_id = get_last_execution_id()
    yield counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_values = {
            entry._1(): entry._2()
            for entry in converters.asJava(
                status_store.executionMetrics(execution_id).toSeq()
            )
        }
        scans = (
            node
            for node in converters.asJava(
                status_store.planGraph(execution_id).allNodes()
            )
            if "Scan " in node.name()
        )
        for scan in scans:
            accumulator_ids = {
                metric.name(): metric.accumulatorId()
                for metric in converters.asJava(scan.metrics())
            }
            row_count = int(
                metric_values.get(
                    accumulator_ids.get("number of output rows"), "0"
                ).replace(",", "")
            )
            counts.update(
                {marker: row_count for marker in markers if marker in scan.desc()}
            )
