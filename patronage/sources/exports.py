"""Spreadsheet-compatible CSV exports whose values round-trip unchanged."""

from pyspark.sql import DataFrame

from patronage.sources.dialect import CSV_DIALECT
from patronage.sources.folders import publishing


def export_csv(df: DataFrame, output_path: str) -> DataFrame:
    """Publish a DataFrame as a CSV folder, overwriting any previous export, and read it back.

    Every part file has a header. Sort order is preserved when the parts are read in file name order. Values with
    line breaks are quoted. CSV does not distinguish empty strings from nulls, so empty strings read back as null.
    """
    spark = df.sparkSession
    with publishing(spark, output_path) as staging_path:
        df.write.options(**CSV_DIALECT).csv(staging_path, header=True, lineSep="\n")
    return (
        spark.read.schema(df.schema)
        .options(**CSV_DIALECT)
        .csv(output_path, header=True, multiLine=True, lineSep="\n")
    )
