"""Helpers for running this package's Python code on Spark executors."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.llm.words import iter_text_chunks
from patronage.sources.folders import new_run_folder, write_bytes

Columns = Sequence[Sequence]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship the package to the executors, unless it was loaded from an archive, which Spark has already distributed."""
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    spark = SparkSession.active()
    path = posixpath.join(
        new_run_folder(spark, "code"), f"{_PACKAGE_DIR.name}-tasks.zip"
    )
    context.addPyFile(write_bytes(spark, path, zip_buffer.getvalue()))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of each output batch."""
    _ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[list[str]], Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column to a struct.

    ``func`` receives chunks of complete texts, with nulls replaced by empty strings.
    """
    _ship_package(spark.sparkContext)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _to_record_batch(func(chunk), arrow_schema).to_struct_array()
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()

    return text_udf


def with_text_columns(
    docs: DataFrame, func: Callable[[list[str]], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each document's text, without a shuffle."""
    result = make_text_udf(docs.sparkSession, func, schema)("text")
    return docs.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )
