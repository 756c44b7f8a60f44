"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py <tables> <output>``.

Each stage takes the Spark session, the previous stage's output and the input table directory. Its result is
materialized as Parquet and read back, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.decontamination import drop_contaminated
from patronage.llm.jaccard_join import drop_near_duplicates
from patronage.llm.line_dedup import drop_repeated_lines
from patronage.llm.packing import pack_examples
from patronage.llm.staging import kept, staging
from patronage.llm.tables import held_out, read_benchmark, read_documents, read_labels
from patronage.llm.toxicity import drop_toxic, train_toxicity_model
from patronage.sources.folders import publish_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the training labels and drop the documents it flags. Keeps null and empty texts."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_labels(spark, sf_dir).filter(~held_out()))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines after their first occurrence, and drop documents that lose all their words.

    ``n_chars`` is recomputed from the remaining text. Null and empty texts and rows without an id are kept.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into sequences. Null or empty text is one EOS token."""
    return pack_examples(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the packed chunks of the documents that pass every filter."""
    *filter_stages, (final_stage_name, final_stage_fn) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging(spark, "pipeline") as stage:
        for _, filter_fn in filter_stages:
            docs = stage(filter_fn(spark, docs, sf_dir))
        return kept(final_stage_fn(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder for the packed pieces")
    options = parser.parse_args()
    publish_parquet(
        run(
            SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
            options.tables,
        ),
        options.output,
    )
