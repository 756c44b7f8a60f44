"""Streaming ingestion of delivered customer files."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import clean_customers, drop_index_column, has_segment
from patronage.operators.labelling import label_customers
from patronage.rules import CUSTOMER_COLUMNS
from patronage.sources.deliveries import parse_scanned_lines
from patronage.sources.folders import scratch_folder
from patronage.sources.headers import bind_headers
from patronage.sources.tables import CUSTOMER_SCHEMA
from patronage.streaming.job import StreamJob


class DeliveryIngest(StreamJob):
    """Cleans, labels and appends each delivered file exactly once. Records without a segment are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        label_schema = (
            "activity_window string, value_tier string, loyalty_pattern string"
        )
        raw_schema = ", ".join(f"{name} string" for name in CUSTOMER_COLUMNS)
        self.customers = self.table(
            "customers", f"file_id bigint, {CUSTOMER_SCHEMA}, {label_schema}"
        )
        self.quarantine = self.table("quarantine", f"file_id bigint, {raw_schema}")

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with scratch_folder(self.spark, "arrivals") as scratch_path:
            records_df = parse_scanned_lines(batch_df, scratch_path, drop_index_column)
            self.customers.add(label_customers(clean_customers(records_df)), label)
            self.quarantine.add(records_df.filter(~has_segment()), label)

    def result(self) -> DataFrame:
        return self.customers.read()


class HeaderImport(StreamJob):
    """Cleans and appends each incoming file exactly once, mapping its columns by header name.

    Files with missing or duplicate columns are recorded in ``refused`` and do not fail the job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.customers = self.table("customers", CUSTOMER_SCHEMA)
        self.refused = self.table(
            "refused", "file_path string, lacks array<string>, repeats array<string>"
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with scratch_folder(self.spark, "arrivals") as scratch_path:
            parsed = bind_headers(batch_df, scratch_path)
            self.customers.add(clean_customers(parsed.records), label)
            self.refused.add(parsed.refused, label)

    def result(self) -> DataFrame:
        return self.customers.read()
