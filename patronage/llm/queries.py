"""Entry points that run each corpus operator with default settings, given a Spark session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.decontamination import mark_contaminated
from patronage.llm.jaccard_join import jaccard_join
from patronage.llm.language import identify_languages, train_language_model
from patronage.llm.line_dedup import dedup_lines
from patronage.llm.packing import pack_examples
from patronage.llm.pii import DETECTORS, find_pii
from patronage.llm.sharding import shuffle_into_shards
from patronage.llm.substring_dedup import dedup_passages
from patronage.llm.tables import held_out, read_benchmark, read_documents, read_labels
from patronage.llm.toxicity import score_toxicity, train_toxicity_model

SHARDS = 24


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it directly matches."""
    return jaccard_join(read_documents(spark, data_dir))


NGRAM_JACCARD_JOIN_SQL = r"""WITH RECURSIVE
worded AS (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        CASE WHEN len(words) > 0 THEN array_to_string(words[i:i + 4], ' ') ELSE coalesce(text, '') END AS shingle
    FROM (SELECT doc_id, text, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS i FROM worded)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    FROM links UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) - 1 FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    count(*) AS class_size
FROM reached GROUP BY doc_id"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document, and report their offsets and sources."""
    return dedup_passages(read_documents(spark, data_dir).select("doc_id", "text"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item IDs and the maximum score and overlap metrics."""
    flagged_df = mark_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    metrics = "score", "question_overlap", "answer_overlap"
    max_metrics = (
        F.coalesce(F.array_max(f"leaks.{name}"), F.lit(0.0)).alias(name)
        for name in metrics
    )
    return flagged_df.select(
        "doc_id", "contaminated", F.col("leaks.item_id").alias("item_ids"), *max_metrics
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and token ID checksum."""
    packed_df = pack_examples(read_documents(spark, data_dir)).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of unobfuscated matches, plus the spans of all matches."""

    def format_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_pii(read_documents(spark, data_dir))
    return pii_df.withColumn(
        "plain", F.filter("pii", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_matches, DETECTORS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
        (F.size("pii") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle. Shard row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
