"""Validation of raw delivered lines before downstream processing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.quality import validate_lines
from patronage.rules import CUSTOMER_COLUMNS
from patronage.sources.deliveries import is_record
from patronage.sources.folders import make_folder, publishing

VALIDATION_FOLDER = "validation"


def validate_deliveries(lines: DataFrame, output_dir: str) -> DataFrame:
    """Split lines into two tables under ``output_dir/validation`` in one pass, and return the quarantine table.

    ``table=quarantine`` holds each invalid line, unchanged, with its rejection reason. ``table=accepted`` holds
    the parsed fields of all other records. Malformed lines never fail the job.
    """
    spark = lines.sparkSession
    target_dir = f"{output_dir}/{VALIDATION_FOLDER}"
    is_invalid = F.isnotnull("reason")
    # Route with explode, because filtering on the reason would evaluate the validation twice per line.
    route = F.when(is_invalid, F.lit(["quarantine"])).when(
        is_record(), F.lit(["accepted"])
    )
    routed = validate_lines(lines).select(
        "file_id",
        "line_no",
        "reason",
        F.when(is_invalid, F.col("line_text")).alias("line_text"),
        *CUSTOMER_COLUMNS,
        F.explode(route).alias("table"),
    )
    with publishing(spark, target_dir) as staging_dir:
        routed.write.partitionBy("table").parquet(staging_dir)
        for table in "quarantine", "accepted":
            make_folder(spark, f"{staging_dir}/table={table}")
    quarantine_schema = routed.select(
        "file_id", "line_no", "reason", "line_text"
    ).schema
    return spark.read.schema(quarantine_schema).parquet(
        f"{target_dir}/table=quarantine"
    )
