"""Remove passages that are exact or near-duplicates of a passage in an earlier document.

1. For each of several hash functions, split every text's shingles into compact windows (see ``windows``).
2. Join each window to the earliest document with the same min-hash. Even a passage shared by a third of the corpus
   then costs only one row per copy, with no pairwise comparisons among the copies.
3. Where windows from enough hash functions overlap and have the same source, fetch both text ranges and compare them.
4. The earliest document with a min-hash may contain only part of a passage that later documents share. So wherever a
   window of the first hash function is unresolved, check all documents with its min-hash for exact matches.
5. The earliest document may also contain a variant below the similarity threshold, while a later one meets it. So
   search for each window that still has uncovered text in all earlier documents with its min-hash, using one
   representative per distinct window text, in tiles of bounded size (see ``passage_search``).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    iter_bounded_slices,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    run_offsets,
    mix64,
    rebatch_by_group,
)
from patronage.llm.passage_search import PassageSearch
from patronage.llm.staging import (
    FOR_TEXT,
    KeyBloomFilter,
    Stage,
    bloom_filtered_join,
    kept,
    staging,
    version,
    join_document_results,
)
from patronage.llm.tasks import map_batches
from patronage.llm.windows import (
    build_compact_windows,
    group_overlapping_intervals,
    find_shared_passages,
)
from patronage.llm.words import (
    CHUNK_BYTES,
    SHINGLE_WORDS,
    Words,
    byte_sizes,
    decode_texts,
    iter_text_chunks,
)

_DOCUMENT_KEYS = ("doc_id", "version")
# Character offsets: passages with this min-hash begin between ``start`` and ``last``, and never extend past ``end``.
_WINDOWS_SCHEMA = "doc_id bigint, version int, hash_number int, signature bigint, start int, last int, end int"
_PIECES_SCHEMA = "signature bigint, doc_id bigint, version int, start int, cuts array<struct<start:int,end:int>>, piece string"
_CANDIDATE_RANGES_SCHEMA = "doc_id bigint, version int, source_id bigint, start int, source_start int, end int, source_end int"
_SPANS_SCHEMA = "doc_id bigint, version int, source_id bigint, start int, end int, similarity double"
# Window texts with the same min-hash are hash-partitioned into blocks of about this size. A tile is a pair of blocks.
_BLOCK_BYTES = 4 << 20
# Amount of text hashed at a time, small enough for its arrays to stay in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class PassageDedupConfig:
    """Length and similarity thresholds for duplicate passages, and min-hash settings for candidate generation.

    A candidate must match on ``min_hashes`` of the ``hashes`` hash functions. Every exact duplicate of at least
    ``min_words`` words is found. With the defaults, a minimum-length passage exactly at the similarity threshold
    shares enough min-hashes with probability 0.998.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 6
    min_hashes: int = 2

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and min_hashes must be from 1 to hashes"
            )

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def dedup_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also appear in a document with a smaller ``doc_id``.

    Adds ``chars_removed`` and ``passages``. Each passage has ``start`` and ``end`` offsets in code points of the
    original text, a ``source_id`` and its Jaccard ``similarity`` to the source. Passages may overlap.

    Matching ignores case and punctuation. Duplicates within a document are retained, so rows with the same ID are
    never deduplicated against each other. Null and short texts, and rows without a ``doc_id``, pass through unchanged.
    """
    joined_df, result_col = join_document_results(
        docs, _find_passages_by_document(docs, config)
    )
    cuts = F.col(result_col)["cuts"]
    retained_segments = F.transform(
        cuts, lambda cut: _slice_text(cut["kept_from"], cut["start"])
    )
    cleaned_text = F.concat(
        F.array_join(retained_segments, ""),
        _slice_text(F.array_max(cuts["end"]), F.length("text")),
    )
    cut_lengths = F.transform(
        cuts, lambda cut: cut["end"] - F.greatest(cut["start"], cut["kept_from"])
    )
    chars_removed = F.aggregate(
        cut_lengths, F.lit(0), lambda acc, length: acc + F.greatest(length, F.lit(0))
    )
    return joined_df.withColumns(
        {
            "text": F.coalesce(cleaned_text, "text"),
            "chars_removed": F.zeroifnull(chars_removed),
            "passages": F.coalesce(
                F.transform(cuts, lambda cut: cut.dropFields("kept_from")), F.array()
            ),
        }
    ).drop(result_col)


def _slice_text(start: Column, end: Column) -> Column:
    return F.substring("text", start + 1, F.greatest(end - start, F.lit(0)))


def _find_passages_by_document(
    docs: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Materialize each document's sorted ``cuts``, the spans to remove.

    Each cut's ``kept_from`` is the start offset of the retained text that precedes it.
    """
    spark = docs.sparkSession
    valid_docs = docs.select(
        F.col("doc_id").cast("long"), version().alias("version"), "text"
    ).dropna()
    with staging(spark, "passages") as stage, staging(
        spark, "stretches", FOR_TEXT
    ) as stage_text:
        # The staged windows and texts together exceed the corpus size, so delete them before shuffling window texts.
        with staging(spark, "candidates") as stage_temp:
            shared_windows = _find_shared_windows(
                _build_windows(valid_docs, config), stage_temp
            )
            texts = stage_temp(
                KeyBloomFilter(shared_windows, "doc_id")
                .possible(valid_docs, "doc_id")
                .distinct()
            )
            spans = _find_initial_spans(shared_windows, texts, config, stage)
            window_texts = _extract_window_texts(
                shared_windows, spans, texts, config, stage_text
            )
        tiles = _assign_tiles(
            _select_representatives(window_texts, stage_text), stage_text
        )
        spans = spans.union(stage(_drop_nested_spans(_search_tiles(tiles, config))))

        sort_cols = "start", "end", "source_id", "similarity"
        preceding_spans = (
            Window.partitionBy(*_DOCUMENT_KEYS)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cuts_df = spans.withColumn(
            "cut",
            F.struct(
                *sort_cols,
                F.zeroifnull(F.max("end").over(preceding_spans)).alias("kept_from"),
            ),
        )
        return kept(
            cuts_df.groupBy(*_DOCUMENT_KEYS).agg(
                F.sort_array(F.collect_list("cut")).alias("cuts")
            ),
            "passages",
        )


def _find_initial_spans(
    shared_windows: DataFrame,
    texts: DataFrame,
    config: PassageDedupConfig,
    stage: Stage,
) -> DataFrame:
    """Stage the passages that nearly match the earliest document with a min-hash, or exactly match any that has it."""
    with staging(shared_windows.sparkSession, "matches") as stage_temp:
        near_matches = stage_temp(
            _verified(
                stage_temp(
                    _find_candidate_ranges(
                        shared_windows, config.min_hashes, stage_temp
                    )
                ),
                texts,
                config,
            )
        )
        ngram_windows = _explode_ngram_windows(
            stage_temp(
                _find_unresolved_windows(shared_windows, near_matches, stage_temp)
            ),
            texts,
            config.min_words,
        )
        exact_matches = _find_candidate_ranges(
            _find_shared_windows(ngram_windows, stage_temp), 1, stage_temp
        ).withColumn("similarity", F.lit(1.0))
        return stage(near_matches.union(exact_matches.select(near_matches.columns)))


def _build_windows(docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    def generate_windows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            # A document's windows are later shuffled to one task, so drop duplicate rows here to limit skew.
            batch = batch.filter(
                ~batch.select(_DOCUMENT_KEYS).to_pandas().duplicated().to_numpy()
            )
            for chunk, texts in iter_text_chunks(batch["text"]):
                words = Words.of(texts)
                shingles, offsets = words.shingles(config.shingle_words)
                for hash_number in range(config.hashes):
                    hashes = mix64(shingles + np.uint64(hash_number))
                    row_indices, signatures, first_indices, last_indices = (
                        build_compact_windows(hashes, offsets, config.min_shingles)
                    )
                    start, _ = words.span(
                        row_indices,
                        first_indices - offsets[row_indices],
                        config.min_words,
                    )
                    last, end = words.span(
                        row_indices,
                        last_indices - offsets[row_indices],
                        config.min_words,
                    )
                    key_arrays = (
                        batch[name][chunk].take(row_indices) for name in _DOCUMENT_KEYS
                    )
                    yield [
                        *key_arrays,
                        np.full(len(row_indices), hash_number),
                        signatures.view(np.int64),
                        start,
                        last,
                        end,
                    ]

    return map_batches(docs, generate_windows, _WINDOWS_SCHEMA)


def _find_shared_windows(windows: DataFrame, stage: Stage) -> DataFrame:
    """Stage the windows whose signature occurs in multiple documents, with the earliest document as ``source_id``."""
    with staging(windows.sparkSession, "windows") as stage_temp:
        windows = stage_temp(windows)
        doc_id_bounds = windows.groupBy("signature").agg(
            F.min("doc_id").alias("source_id"), F.max("doc_id").alias("latest")
        )
        shared_signatures = stage_temp(
            doc_id_bounds.filter(F.col("source_id") < F.col("latest")).drop("latest")
        )
        return stage(bloom_filtered_join(shared_signatures, windows, "signature"))


def _find_candidate_ranges(
    shared_windows: DataFrame, min_hashes: int, stage: Stage
) -> DataFrame:
    """Run the interval join, merging a document's overlapping windows that have the same source.

    A merged range is a candidate if at least ``min_hashes`` hashes match at some position within it.
    """
    is_source = F.col("doc_id") == F.col("source_id")
    first_occurrence = F.min("start").alias("source_start"), F.min("end").alias(
        "source_end"
    )
    sources = stage(
        shared_windows.filter(is_source).groupBy("signature").agg(*first_occurrence)
    )
    matches = shared_windows.filter(~is_source).join(sources, "signature")
    pair_keys = (*_DOCUMENT_KEYS, "source_id")

    def merge_windows(batches: Iterator[pa.RecordBatch]):
        for batch in rebatch_by_group(batches, *pair_keys):
            columns = {name: batch[name].to_numpy() for name in batch.column_names}
            # Shift each document pair into a disjoint range so that a single sweep handles all pairs.
            shift = (
                sizes_to_group_ids(
                    np.diff(run_offsets(*(columns[name] for name in pair_keys)))
                )
                << 32
            )
            starts, lasts, ends = (
                shift + columns[name] for name in ("start", "last", "end")
            )
            overlap_counts = np.arange(1, len(starts) + 1) - np.searchsorted(
                np.sort(lasts), starts
            )
            group_offsets = group_overlapping_intervals(starts, ends)
            group_mins = [
                reduce_groups(np.minimum, columns[name], group_offsets)
                for name in (*pair_keys, "start", "source_start")
            ]
            group_maxes = [
                reduce_groups(np.maximum, columns[name], group_offsets)
                for name in ("end", "source_end")
            ]
            is_candidate = (
                reduce_groups(np.maximum, overlap_counts, group_offsets) >= min_hashes
            )
            yield [values[is_candidate] for values in group_mins + group_maxes]

    partitioned_df = matches.drop("signature", "hash_number").repartition(
        *_DOCUMENT_KEYS
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*pair_keys, "start"),
        merge_windows,
        _CANDIDATE_RANGES_SCHEMA,
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Compare each candidate range with its source text and return the matching passages."""
    sources = texts.select(F.col("doc_id").alias("source_id"), "text")
    doc_text = _slice_text(F.col("start"), F.col("end"))
    source_text = _slice_text(F.col("source_start"), F.col("source_end"))
    with_source_text = (
        bloom_filtered_join(candidates, sources, "source_id")
        .withColumn("other", source_text)
        .drop("text")
    )
    with_both_texts = with_source_text.join(
        KeyBloomFilter(candidates, "doc_id").possible(texts, "doc_id"),
        list(_DOCUMENT_KEYS),
    )
    text_pairs = with_both_texts.select(
        *_DOCUMENT_KEYS, "source_id", "start", "other", doc_text.alias("own")
    )

    def compare_texts(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk in iter_bounded_slices(
                byte_sizes(batch["own"]) + byte_sizes(batch["other"]), CHUNK_BYTES
            ):
                rows = batch[chunk]
                doc_words = Words.of(decode_texts(rows["own"]))
                source_words = Words.of(decode_texts(rows["other"]))
                doc_shingles = doc_words.shingles(config.shingle_words)
                source_shingles = source_words.shingles(config.shingle_words)
                row_indices, starts, ends, similarity = find_shared_passages(
                    doc_shingles, source_shingles, config.min_shingles, config.threshold
                )
                span = doc_words.span(
                    row_indices,
                    starts - doc_shingles[1][row_indices],
                    ends - starts + config.shingle_words - 1,
                )
                key_arrays = (
                    rows[name].take(row_indices)
                    for name in (*_DOCUMENT_KEYS, "source_id")
                )
                yield [
                    *key_arrays,
                    *(rows["start"].to_numpy()[row_indices] + bound for bound in span),
                    similarity,
                ]

    return map_batches(text_pairs, compare_texts, _SPANS_SCHEMA)


def _find_unresolved_windows(
    shared_windows: DataFrame, spans: DataFrame, stage: Stage
) -> DataFrame:
    """Return all windows of the first hash function whose signature is unresolved.

    A signature is unresolved if a non-source document has a window with it that no verified passage contains.
    """
    windows = shared_windows.filter(F.col("hash_number") == 0)
    non_source_windows = windows.filter(F.col("doc_id") > F.col("source_id")).alias(
        "window"
    )
    spans = spans.alias("span")
    is_contained = [
        F.col(f"window.{name}") == F.col(f"span.{name}") for name in _DOCUMENT_KEYS
    ]
    is_contained += [
        F.col("window.start") >= F.col("span.start"),
        F.col("window.end") <= F.col("span.end"),
    ]
    return bloom_filtered_join(
        stage(
            non_source_windows.join(spans, is_contained, "left_anti")
            .select("signature")
            .distinct()
        ),
        windows,
        "signature",
    )


def _interleave_texts_and_windows(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Partition staged windows by document, with each document's ``text`` row sorted before its windows.

    This avoids Spark's ``substring``, which rescans the text from the start for every window and so would take time
    quadratic in the text length.
    """
    combined_df = (
        KeyBloomFilter(windows, "doc_id")
        .possible(texts, "doc_id")
        .unionByName(windows, allowMissingColumns=True)
    )
    return combined_df.repartition(*_DOCUMENT_KEYS).sortWithinPartitions(
        *_DOCUMENT_KEYS, F.asc_nulls_first("start")
    )


def _iter_window_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield chunks of windows from :func:`_interleave_texts_and_windows`, along with the text each window spans."""
    texts = [""]
    for batch in batches:
        is_text = batch["text"].is_valid().to_numpy(zero_copy_only=False)
        texts = [texts[-1], *decode_texts(batch["text"].drop_null())]
        windows = batch.drop_columns("text").filter(~is_text)
        positions = np.stack(
            [np.cumsum(is_text)[~is_text], windows["start"], windows["end"]]
        )
        for chunk in iter_bounded_slices(
            positions[2] - positions[1], _HASH_CHUNK_BYTES
        ):
            yield windows[chunk], [
                texts[text_index][start:end]
                for text_index, start, end in zip(*positions[:, chunk].tolist())
            ]


def _explode_ngram_windows(
    windows: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Explode the windows into one window per n-gram of ``min_words`` words, using its hash as the signature."""

    def generate_ngrams(batches: Iterator[pa.RecordBatch]):
        for rows, window_texts in _iter_window_texts(batches):
            words = Words.of(window_texts)
            ngram_hashes, offsets = words.shingles(min_words)
            row_indices = sizes_to_group_ids(np.diff(offsets))
            span = words.span(
                row_indices,
                np.arange(len(ngram_hashes)) - offsets[row_indices],
                min_words,
            )
            start, end = (
                rows["start"].to_numpy()[row_indices] + bound for bound in span
            )
            key_arrays = (rows[name].take(row_indices) for name in _DOCUMENT_KEYS)
            yield [
                *key_arrays,
                np.zeros(len(ngram_hashes), np.int32),
                ngram_hashes.view(np.int64),
                start,
                start,
                end,
            ]

    return map_batches(
        _interleave_texts_and_windows(
            windows.select(*_DOCUMENT_KEYS, "start", "end"), texts
        ),
        generate_ngrams,
        _WINDOWS_SCHEMA,
    )


def _find_uncovered_window_groups(
    shared_windows: DataFrame,
    spans: DataFrame,
    config: PassageDedupConfig,
    stage: Stage,
) -> DataFrame:
    """Stage all windows that share a signature with a non-source window not fully covered by ``spans``.

    For the uncovered windows, ``cuts`` lists the spans that overlap them. For all other windows, it is null.
    """
    start = F.col("start")
    end = F.col("end")
    is_non_source = F.col("doc_id") > F.col("source_id")
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "hash_number")
    prev_max_last = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (prev_max_last >= start) | (
        F.lead("start").over(window_spec) <= F.col("last")
    )
    # If enough hash functions match, their windows overlap and at least one is not among the last min_hashes - 1.
    is_needed = (has_overlap | F.lit(config.min_hashes == 1)) & (
        F.col("hash_number") <= config.hashes - config.min_hashes
    )
    candidate_windows = (
        shared_windows.filter(is_non_source)
        .withColumn("needed", is_needed)
        .filter("needed")
    )

    span = F.struct("start", "end")
    widest_span = F.max_by(span, end - start).alias("widest")
    cuts_by_doc = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_set(span)).alias("cuts"), widest_span
    )
    overlapping_cuts = F.coalesce(
        F.filter("cuts", lambda cut: (cut["start"] < end) & (cut["end"] > start)),
        F.array(),
    )
    covered_until = F.aggregate(
        "cuts",
        start,
        lambda acc, cut: F.greatest(acc, F.when(cut["start"] <= acc, cut["end"])),
    )
    window_keys = [*_DOCUMENT_KEYS, "signature", "start", "end"]
    windows_with_cuts = candidate_windows.join(
        cuts_by_doc, list(_DOCUMENT_KEYS), "left"
    ).withColumn("cuts", overlapping_cuts)
    # Short-circuit windows inside the document's widest cut, since Spark runs higher-order functions without codegen.
    is_uncovered = (
        F.when(
            (F.col("widest.start") <= start) & (F.col("widest.end") >= end), end
        ).otherwise(covered_until)
        < end
    )
    uncovered_windows = stage(
        windows_with_cuts.filter(is_uncovered).select(*window_keys, "cuts")
    )
    matching_windows = bloom_filtered_join(
        stage(uncovered_windows.select("signature").distinct()),
        shared_windows.select(window_keys),
        "signature",
    )
    return stage(
        matching_windows.join(uncovered_windows.hint("merge"), window_keys, "left")
    )


def _extract_window_texts(
    shared_windows: DataFrame,
    spans: DataFrame,
    texts: DataFrame,
    config: PassageDedupConfig,
    stage: Stage,
) -> DataFrame:
    """Stage the text (``piece``) of each uncovered window and of every other window with the same signature."""

    def extract_texts(batches: Iterator[pa.RecordBatch]):
        for rows, window_texts in _iter_window_texts(batches):
            yield [
                *(
                    rows[name]
                    for name in ("signature", *_DOCUMENT_KEYS, "start", "cuts")
                ),
                window_texts,
            ]

    with staging(shared_windows.sparkSession, "holders", FOR_TEXT) as stage_temp:
        window_groups = _find_uncovered_window_groups(
            shared_windows, spans, config, stage_temp
        )
        return stage(
            map_batches(
                _interleave_texts_and_windows(window_groups, texts),
                extract_texts,
                _PIECES_SCHEMA,
            )
        )


def _select_representatives(window_texts: DataFrame, stage: Stage) -> DataFrame:
    """Keep all uncovered windows and deduplicate the rest by signature and text, keeping the smallest ``doc_id``."""
    deduplicated_df = (
        window_texts.filter(F.isnull("cuts"))
        .groupBy("signature", "piece")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return window_texts.filter(F.isnotnull("cuts")).unionByName(
        stage(deduplicated_df), allowMissingColumns=True
    )


def _assign_tiles(window_texts: DataFrame, stage: Stage) -> DataFrame:
    """Assign tiles so that any two window texts with the same signature share one, and sort by ``tile`` and ID."""
    block_counts = window_texts.groupBy("signature").agg(
        F.ceil(F.sum(F.octet_length("piece")) / _BLOCK_BYTES).alias("blocks")
    )
    with_block_counts = window_texts.join(
        stage(block_counts.filter(F.col("blocks") > 2)), "signature", "left"
    )
    block_id = F.pmod(F.xxhash64("doc_id", "piece"), F.col("blocks"))
    other_block_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), block_id
    )
    tile_id = F.xxhash64(
        "signature", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    ).alias("tile")
    tiled_df = with_block_counts.withColumn(
        "partner", F.explode_outer(other_block_ids)
    ).select(tile_id, *_DOCUMENT_KEYS, "start", "cuts", "piece")
    return tiled_df.repartition("tile").sortWithinPartitions("tile", "doc_id", "piece")


def _search_tiles(tiles: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Find passages that contain uncovered words and match a window text from an earlier document in the same tile."""

    def tokenize_windows(rows: pa.RecordBatch):
        for chunk, window_texts in iter_text_chunks(rows["piece"], _HASH_CHUNK_BYTES):
            words, cuts = Words.of(window_texts), rows["cuts"][chunk]
            shingles, offsets = words.shingles(config.shingle_words)
            row_indices = sizes_to_group_ids(words.counts)
            shift = (rows["start"][chunk].fill_null(0).to_numpy() - words.origins[:-1])[
                row_indices
            ]
            starts = words.starts + shift
            ends = words.ends + shift
            cut_row_indices = sizes_to_group_ids(
                pc.list_value_length(cuts).fill_null(0).to_numpy()
            )
            cut_bounds = [
                cut_row_indices << 32 | bound.to_numpy()
                for bound in cuts.flatten().flatten()
            ]
            cut_word_starts, cut_word_ends = np.searchsorted(
                row_indices << 32 | starts, cut_bounds
            )
            is_uncovered = cuts.is_valid().to_numpy(zero_copy_only=False)[row_indices]
            is_uncovered[
                concat_ranges(cut_word_starts, cut_word_ends - cut_word_starts)
            ] = False
            yield shingles, np.diff(offsets), is_uncovered, words.counts, starts, ends

    def search_partition(batches: Iterator[pa.RecordBatch]):
        for batch in rebatch_by_group(batches, "tile"):
            offsets = run_offsets(batch["tile"].to_numpy())
            for tile_slice in iter_bounded_slices(
                reduce_groups(np.add, byte_sizes(batch["piece"]), offsets), CHUNK_BYTES
            ):
                rows = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
                shingles, shingle_counts, is_uncovered, word_counts, starts, ends = map(
                    np.concatenate, zip(*tokenize_windows(rows))
                )
                tile_ids = rows["tile"].to_numpy()
                doc_ids = rows["doc_id"].to_numpy()
                index = PassageSearch(
                    shingles,
                    shingle_counts,
                    tile_ids,
                    doc_ids,
                    config.min_shingles,
                    config.threshold,
                )
                for (
                    row_indices,
                    source_indices,
                    first_words,
                    last_words,
                    similarity,
                ) in index.passages(is_uncovered, word_counts):
                    key_arrays = (
                        rows[name].take(row_indices) for name in _DOCUMENT_KEYS
                    )
                    yield [
                        *key_arrays,
                        doc_ids[source_indices],
                        starts[first_words],
                        ends[last_words],
                        similarity,
                    ]

    return map_batches(tiles, search_partition, _SPANS_SCHEMA)


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in another span. Among spans with equal bounds, keep the one with the earliest source."""
    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy(
        "start", F.desc("end"), "source_id", F.desc("similarity")
    )
    prev_max_end = F.zeroifnull(
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        spans.withColumn("reach", prev_max_end)
        .filter(F.col("end") > F.col("reach"))
        .drop("reach")
    )
