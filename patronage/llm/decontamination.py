"""Detect test items in training documents using BM25 retrieval followed by question and answer verification.

Items are stored in an inverted index with BM25 weights. Each passage of each document is used as a query and
retrieves every item whose score, normalised by the item's self-score, reaches a threshold. BM25 ignores word order,
so each candidate is then verified by measuring the word n-gram overlap of its question and its answer.

A partial quote of an item may score below that threshold, so a second index stores short overlapping excerpts. Any
verbatim match long enough to be a leak fully contains one excerpt, which then reaches its full self-score.

The corpus is scanned without a shuffle. The index is split into shards of bounded size, broadcast one at a time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
    run_offsets,
)
from patronage.llm.staging import Stage, kept, staging, version, join_document_results
from patronage.llm.tasks import map_batches
from patronage.llm.wand import BlockMaxIndex
from patronage.llm.words import (
    HASH_BASE,
    Words,
    hash_ranges,
    decode_texts,
    iter_text_chunks,
)
from patronage.sources.tables import create_literal_table

# Standard BM25 parameters: term frequency saturation (K1) and length normalisation (B).
K1, B = 1.2, 0.75

_LEAKS_SCHEMA = "doc_id bigint, version int, item_id bigint, score double, question_overlap double, answer_overlap double"
# An excerpt's full normalised score, with a tolerance for floating-point error.
_FULL_SCORE = 1 - 1e-9


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for deciding whether a document contains a test item.

    Items are indexed in parts of at most ``part_words`` words. Passages are twice as long and overlap by half, so any
    copy of a part fits within one passage. A part is retrieved if it reaches ``min_score`` of its BM25 self-score.

    An item word is *matched* if it belongs to an n-gram of ``run_words`` words that also occurs in or near the
    passage. An item has leaked if at least ``min_overlap`` of its question or answer is matched (with the length
    capped at ``part_words``), and the total match covers ``min_words`` words, or 80% of a shorter item. It has also
    leaked, regardless of score and overlap, if any ``min_words`` consecutive words of it occur in the document.
    Items shorter than ``run_words`` never match.

    ``shard_words`` only affects performance: it sets the number of test item words per broadcast and corpus scan.
    """

    min_score: float = 0.5
    min_overlap: float = 0.7
    min_words: int = 13
    run_words: int = 4
    part_words: int = 64
    shard_words: int = 1_000_000


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked item: doc_id, item_id, score, question_overlap and answer_overlap.

    The score and overlaps range from 0 to 1. ``items`` must have ``item_id`` and either ``question`` and ``answer``
    or ``text``, in which case the last third of the text is used as the answer. Null texts are treated as empty and
    never match. Null IDs are treated like any other ID, and duplicate rows count once. Other columns are ignored.
    """
    return _compute_leaks(docs, items, config).drop("version")


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of each document's :func:`find_leaks` rows, sorted by item."""
    sorted_leaks = F.sort_array(
        F.collect_list(
            F.struct("item_id", "score", "question_overlap", "answer_overlap")
        )
    )
    leaks_by_doc = (
        _compute_leaks(docs, items, config)
        .groupBy("doc_id", "version")
        .agg(sorted_leaks.alias("leaks"))
    )
    joined, result_col = join_document_results(docs, kept(leaks_by_doc, "contaminated"))
    leaks = F.coalesce(F.col(result_col)["leaks"], F.array())
    return joined.withColumns(
        {"contaminated": F.isnotnull(result_col), "leaks": leaks}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`find_leaks` reports no leaks."""
    leak_counts = (
        _compute_leaks(docs, items, config).groupBy("doc_id", "version").count()
    )
    joined, result_col = join_document_results(docs, kept(leak_counts, "contaminated"))
    return joined.filter(F.isnull(result_col)).drop(result_col)


def _compute_leaks(
    docs: DataFrame, items: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    spark = docs.sparkSession
    versioned_docs = docs.select(
        F.col("doc_id").cast("long"), version().alias("version"), "text"
    )
    with staging(spark, "leaks") as stage:
        tokenized_items = stage(
            _tokenize_items(items).filter(F.size("words") >= config.run_words)
        )
        postings = stage(_build_postings(tokenized_items, config, stage))
        num_shards = math.ceil(
            (tokenized_items.agg(F.sum(F.size("words"))).first()[0] or 0)
            / config.shard_words
        )
        leak_dfs = [create_literal_table(spark, [], _LEAKS_SCHEMA)]
        for shard_id in range(num_shards):
            in_shard = F.pmod("item", F.lit(num_shards)) == shard_id
            shard_items = tokenized_items.filter(in_shard).toArrow()
            if shard_items.num_rows:
                shard = _Shard(shard_items, postings.filter(in_shard).toArrow(), config)
                leak_dfs.append(_scan_index_shard(versioned_docs, shard, stage))
        max_metrics = (
            F.max(name).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        )
        return kept(
            reduce(DataFrame.union, leak_dfs)
            .groupBy("doc_id", "version", "item_id")
            .agg(*max_metrics),
            "leaks",
        )


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Deduplicate the items and return each with a surrogate key, its word hashes and its question length in words."""
    has_answers = {"question", "answer"} <= set(items.columns)
    source_cols = ("question", "answer") if has_answers else ("text",)
    text_cols = F.col(source_cols[0]).alias("question"), F.concat_ws(
        " ", *source_cols
    ).alias("text")
    distinct_items = (
        items.select(F.col("item_id").cast("long"), *text_cols)
        .distinct()
        .withColumn("item", F.xxhash64("*"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch["text"]):
                words = Words.of(texts)
                questions = decode_texts(batch["question"][chunk])
                question_lengths = (
                    Words.of(questions).counts
                    if has_answers
                    else words.counts - words.counts // 3
                )
                hashes = pa.ListArray.from_arrays(
                    words.offsets.astype(np.int32), words.hashes.view(np.int64)
                )
                yield [
                    batch["item"][chunk],
                    batch["item_id"][chunk],
                    hashes,
                    question_lengths,
                ]

    return map_batches(
        distinct_items,
        tokenize_batches,
        "item bigint, item_id bigint, words array<bigint>, asked int",
    )


def _build_postings(
    tokenized_items: DataFrame, config: DecontaminationConfig, stage: Stage
) -> DataFrame:
    """Compute the BM25 weight of each term in each part, using statistics over all items.

    The question and answer are split into parts separately if each is long enough to count as a leak on its own.
    """
    size = F.col("size")
    question_length = F.col("asked")
    position = F.col("position")
    tokens = tokenized_items.selectExpr(
        "item", "asked", "size(words) AS size", "posexplode(words) AS (position, term)"
    )
    boundary = F.when(
        F.least(question_length, size - question_length) >= config.min_words,
        question_length,
    ).otherwise(size)
    start = F.when(position < boundary, 0).otherwise(boundary)
    length = F.when(position < boundary, boundary).otherwise(size - boundary)
    part = start + F.floor(
        (position - start) * F.ceil(length / config.part_words) / length
    )
    term_counts = stage(
        tokens.groupBy("item", part.alias("part"), "term").agg(
            F.count("*").alias("frequency")
        )
    )

    part_lengths = term_counts.groupBy("item", "part").agg(
        F.sum("frequency").alias("length")
    )
    num_parts, mean_length = part_lengths.agg(F.count("*"), F.avg("length")).first()
    idf = F.log1p((num_parts - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_idfs = stage(term_counts.groupBy("term").agg(idf.alias("rarity")))
    saturation = F.col("frequency") + K1 * (
        1 - B + B * F.col("length") / F.lit(mean_length)
    )
    weight = F.col("rarity") * F.col("frequency") * (K1 + 1) / saturation
    term_stats = term_counts.join(part_lengths, ["item", "part"]).join(
        term_idfs, "term"
    )
    return term_stats.select("item", "part", "term", "rarity", weight.alias("weight"))


def _scan_index_shard(docs: DataFrame, shard: "_Shard", stage: Stage) -> DataFrame:
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)

    def scan_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch["text"]):
                for text_indices, *leak_columns in broadcast_shard.value.leaks_in(
                    Words.of(texts)
                ):
                    yield [
                        batch["doc_id"][chunk].take(text_indices),
                        batch["version"][chunk].take(text_indices),
                        *leak_columns,
                    ]

    try:
        return stage(map_batches(docs, scan_batches, _LEAKS_SCHEMA))
    finally:
        broadcast_shard.unpersist()


class _Shard:
    """A shard of tokenized items with part and excerpt indexes. Each entry's weights are normalised to sum to 1."""

    def __init__(
        self, items: pa.Table, postings: pa.Table, config: DecontaminationConfig
    ):
        self._rules = config
        self._ids = items["item_id"].combine_chunks()
        self._asked = items["asked"].to_numpy()
        self._sizes = pc.list_value_length(items["words"]).to_numpy()
        self._words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)
        self._offsets = sizes_to_offsets(self._sizes)

        item_indices = pd.Index(items["item"].to_numpy()).get_indexer(
            postings["item"].to_numpy()
        )
        part_keys, entry_ids = np.unique(
            item_indices << 32 | postings["part"].to_numpy(), return_inverse=True
        )
        weights = postings["weight"].to_numpy()
        normalised_weights = weights / np.bincount(entry_ids, weights)[entry_ids]
        self._item_of_part = part_keys >> 32
        terms = postings["term"].to_numpy()
        order = np.argsort(entry_ids)
        self._index = BlockMaxIndex(terms, entry_ids, normalised_weights)

        term_ids = self._index.term_numbers(terms)
        self._parts = entry_ids[order]
        self._terms = term_ids[order]
        self._shares = normalised_weights[order]
        self._posting_offsets = sizes_to_offsets(np.bincount(item_indices))
        idfs = np.zeros(term_ids.max() + 1)
        idfs[term_ids] = postings["rarity"].to_numpy()
        self._item_of_excerpt, self._excerpts = self._indexed_excerpts(idfs)

    def _indexed_excerpts(
        self, idfs: np.ndarray
    ) -> tuple[np.ndarray, BlockMaxIndex | None]:
        """Return the item index of each excerpt and a search index over the excerpts (None if there are none).

        Every span of ``min_words`` consecutive words fully contains an excerpt.
        """
        min_words = self._rules.min_words
        stride = -(-min_words // 3)
        length = min(min_words - stride + 1, self._rules.part_words)
        excerpt_counts = np.where(
            self._sizes >= min_words, (self._sizes - length) // stride + 1, 0
        )
        item_indices = sizes_to_group_ids(excerpt_counts)
        if not len(item_indices):
            return item_indices, None
        starts = self._offsets[item_indices] + stride * concat_ranges(0, excerpt_counts)
        terms = (
            np.sort(self._words[starts[:, None] + np.arange(length)], axis=1)
            .ravel()
            .view(np.int64)
        )
        term_offsets = run_offsets(np.arange(len(terms)) // length, terms)
        entry_ids = term_offsets[:-1] // length
        terms = terms[term_offsets[:-1]]
        frequencies = np.diff(term_offsets)
        weights = (
            idfs[self._index.term_numbers(terms)] * frequencies / (frequencies + K1)
        )
        return item_indices, BlockMaxIndex(
            terms, entry_ids, weights / np.bincount(entry_ids, weights)[entry_ids]
        )

    def leaks_in(self, words: Words) -> Iterator[list]:
        """Yield batches of text index, item ID, score, question overlap and answer overlap for verified passages."""
        stride = self._rules.part_words
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        text_indices = sizes_to_group_ids(passage_counts)
        starts = words.offsets[text_indices] + stride * concat_ranges(0, passage_counts)
        sizes = np.minimum(2 * stride, words.offsets[text_indices + 1] - starts)
        candidate_batches = list(
            self._retrieved(words.hashes.view(np.int64), starts, sizes)
        )
        if not candidate_batches:
            return

        passage_idx, item_idx = np.divmod(
            np.unique(np.concatenate(candidate_batches)), 1 << 32
        )
        text_idx = text_indices[passage_idx]
        context_starts = np.maximum(
            starts[passage_idx] - self._sizes[item_idx], words.offsets[text_idx]
        )
        context_ends = np.minimum(
            starts[passage_idx] + sizes[passage_idx] + self._sizes[item_idx],
            words.offsets[text_idx + 1],
        )
        for chunk in iter_bounded_slices(context_ends - context_starts, 1 << 20):
            context_sizes = context_ends[chunk] - context_starts[chunk]
            is_leaked, overlaps = self._verify(
                item_idx[chunk],
                words.hashes[concat_ranges(context_starts[chunk], context_sizes)],
                context_sizes,
            )
            if is_leaked.any():
                leaked_items = item_idx[chunk][is_leaked]
                leak_passages = passage_idx[chunk][is_leaked]
                scores = self._scores(
                    leaked_items,
                    words.hashes[
                        concat_ranges(starts[leak_passages], sizes[leak_passages])
                    ],
                    sizes[leak_passages],
                )
                yield [
                    text_indices[leak_passages],
                    self._ids.take(leaked_items),
                    scores.round(9),
                    *overlaps[is_leaked].T,
                ]

    def _retrieved(
        self, terms: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidates, packed as ``passage << 32 | item``.

        A passage retrieves an item if it reaches ``min_score`` for one of its parts or the full score for an excerpt.
        """
        query_ids = sizes_to_group_ids(sizes)
        positions = concat_ranges(starts, sizes)
        part_search = self._index, self._item_of_part, self._rules.min_score
        for index, entry_to_item, threshold in (
            part_search,
            (self._excerpts, self._item_of_excerpt, _FULL_SCORE),
        ):
            if index is not None:
                for passage_ids, entry_ids, _ in index.search(
                    query_ids, index.term_numbers(terms)[positions], threshold
                ):
                    yield passage_ids << 32 | entry_to_item[entry_ids]

    def _scores(
        self, item_indices: np.ndarray, words: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each passage's highest normalised BM25 score over the parts of its candidate item."""
        posting_counts = (
            self._posting_offsets[item_indices + 1]
            - self._posting_offsets[item_indices]
        )
        candidate_ids = sizes_to_group_ids(posting_counts)
        postings = concat_ranges(self._posting_offsets[item_indices], posting_counts)
        passage_term_keys = sizes_to_group_ids(sizes) << 32 | self._index.term_numbers(
            words.view(np.int64)
        )
        term_scores = self._shares[postings] * pd.Index(
            candidate_ids << 32 | self._terms[postings]
        ).isin(passage_term_keys)
        part_offsets = run_offsets(candidate_ids, self._parts[postings])
        return reduce_groups(
            np.maximum,
            reduce_groups(np.add, term_scores, part_offsets),
            run_offsets(candidate_ids[part_offsets[:-1]]),
        )

    def _verify(
        self,
        item_indices: np.ndarray,
        context_words: np.ndarray,
        context_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each item is leaked in its context window, along with its question and answer overlaps."""
        config = self._rules
        sizes = self._sizes[item_indices]
        question_lengths = self._asked[item_indices]
        words = self._words[concat_ranges(self._offsets[item_indices], sizes)]
        match_starts = _find_matching_ngrams(
            words, sizes, context_words, context_sizes, config.run_words
        )
        is_matched = np.zeros(sizes.sum(), bool)
        is_matched[match_starts[:, None] + np.arange(config.run_words)] = True

        segment_ids = 2 * sizes_to_group_ids(sizes) + (
            concat_ranges(0, sizes) >= np.repeat(question_lengths, sizes)
        )
        match_counts = np.bincount(
            segment_ids[is_matched], minlength=2 * len(item_indices)
        ).reshape(-1, 2)
        segment_lengths = np.column_stack(
            [question_lengths, sizes - question_lengths]
        ).clip(1)
        meets_min_overlap = (
            match_counts / np.minimum(segment_lengths, config.part_words)
            >= config.min_overlap
        )
        has_enough_words = (match_counts.sum(axis=1) >= config.min_words) | (
            5 * match_counts.sum(axis=1) >= 4 * sizes
        )
        is_leaked = meets_min_overlap.any(axis=1) & has_enough_words
        is_leaked[
            sizes_to_group_ids(sizes)[
                _find_matching_ngrams(
                    words, sizes, context_words, context_sizes, config.min_words
                )
            ]
        ] = True
        return is_leaked, match_counts / segment_lengths


def _find_matching_ngrams(
    words: np.ndarray,
    sizes: np.ndarray,
    context_words: np.ndarray,
    context_sizes: np.ndarray,
    n: int,
) -> np.ndarray:
    """Return the start positions of the n-grams in each word group that also occur in that group's context."""
    starts, ngram_hashes = _hash_ngrams(words, sizes, n)
    return starts[
        pd.Index(ngram_hashes).isin(_hash_ngrams(context_words, context_sizes, n)[1])
    ]


def _hash_ngrams(
    words: np.ndarray, sizes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of each n-gram within a group, and its hash salted with the group ID."""
    ngram_counts = np.maximum(sizes - n + 1, 0)
    starts = concat_ranges(sizes_to_offsets(sizes)[:-1], ngram_counts)
    return starts, hash_ranges(
        words, starts, starts + n
    ) + HASH_BASE * sizes_to_group_ids(ngram_counts).astype(np.uint64)
