"""Self-join documents on the Jaccard similarity of their word shingles, with Bayesian candidate pruning.

1. Documents with the same word sequence are deduplicated into one *content*, which gets a MinHash signature.
2. Contents that match on an LSH band are candidates. Their signatures are compared incrementally, and a pair is
   pruned when its posterior probability of reaching the threshold falls below a tolerance.
3. The remaining pairs group the contents into connected *candidate components*. Each component's texts are
   co-located, and its remaining pairs are verified against their exact shingle sets.

Pairs exist only inside tasks, which emit counts and spanning edges, so no table is quadratic in the group size.
Large buckets and components are split into blocks, and each pair of blocks (a *tile*) is a bounded unit of work.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    encode_binary_rows,
    iter_bounded_slices,
    decode_binary_rows,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from patronage.llm.components import UnionFind, connected_components
from patronage.llm.minhash import (
    NUM_BANDS,
    BayesianPruner,
    ShingleSets,
    compute_minhash_signatures,
)
from patronage.llm.staging import (
    KeyBloomFilter,
    Stage,
    bloom_filtered_join,
    kept,
    staging,
    version,
    join_document_results,
)
from patronage.llm.tasks import map_batches
from patronage.llm.words import SHINGLE_WORDS, Words, hash_ranges, iter_text_chunks

_PAIRS_PER_BATCH = 1 << 16
_TILE_SORT_KEYS = ("group", "tile", "block")


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Similarity threshold, pruning tolerance and block size limits for the join.

    There are no false positives. With the defaults, a pair exactly at the threshold is missed with probability below
    1e-5, and more similar pairs far less often. The LSH bands are tuned for thresholds of 0.7 and above. Block sizes
    only affect performance.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    tolerance: float = 1e-6
    block_signatures: int = 1024
    block_texts: int = 128
    block_shingles: int = 1_000_000

    @property
    def pruner(self) -> BayesianPruner:
        return BayesianPruner(self.threshold, self.tolerance)


def jaccard_join(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``class_size`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets reaches the threshold. A class is a connected
    component of linked rows, identified by its smallest ``doc_id`` (null if all its IDs are null). Exact copies and
    duplicate rows count as links. A text shorter than a shingle is treated as one shingle. A text with no words is
    linked only to identical texts, and null is treated as the empty string. Other columns are ignored.
    """
    return _cluster_documents(docs, config).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep one unchanged row per :func:`jaccard_join` class: the one with the smallest ``doc_id``, nulls last."""
    duplicates = _cluster_documents(docs, config).filter(F.col("class_size") > 1)
    joined, result_col = join_document_results(
        docs,
        kept(duplicates.select("doc_id", "version", "leads").distinct(), "duplicates"),
    )
    singletons = joined.filter(F.isnull(result_col))
    representatives = (
        joined.filter(F.col(result_col)["leads"])
        .withColumn(result_col, version())
        .dropDuplicates(["doc_id", result_col])
    )
    return singletons.drop(result_col).union(representatives.drop(result_col))


def _cluster_documents(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the materialised join result, with each row's ``version`` and a ``leads`` flag for class representatives."""
    versioned_docs = docs.select(
        F.col("doc_id").cast("long"), version().alias("version"), "text"
    )
    with staging(docs.sparkSession, "jaccard") as stage:
        signatures = stage(_compute_signatures(versioned_docs, config.shingle_words))
        min_doc_key = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "version")
        ).alias("first")
        content_aggs = F.count("*").alias("copies"), *(
            F.first(name).alias(name) for name in ("shingles", "signature")
        )
        contents = stage(signatures.groupBy("content").agg(min_doc_key, *content_aggs))
        candidate_components = connected_components(
            stage(_find_candidate_edges(contents, config, stage)), stage
        ).toDF("content", "group")
        links = stage(
            _verify_links(
                _attach_texts(
                    candidate_components, contents, versioned_docs, config, stage
                ),
                config,
            )
        )
        classes = connected_components(
            links.select("content", "root").filter(F.col("content") != F.col("root")),
            stage,
        )

        link_counts = links.groupBy("content").agg(F.sum("links").alias("links"))
        members = stage(
            contents.join(classes.toDF("content", "root"), "content", "left")
            .join(link_counts, "content", "left")
            .select(
                "content",
                "first",
                "copies",
                "links",
                F.coalesce("root", "content").alias("root"),
            )
        )
        class_stats = stage(
            members.groupBy("root").agg(
                F.min("first").alias("leader"), F.sum("copies").alias("class_size")
            )
        )
        result = signatures.join(members.join(class_stats, "root"), "content").select(
            "doc_id",
            "version",
            F.col("leader.doc_id").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            "class_size",
            (
                F.equal_null("doc_id", "leader.doc_id")
                & (F.col("version") == F.col("leader.version"))
            ).alias("leads"),
        )
        return kept(result, "classes")


def _compute_signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for chunk, texts in iter_text_chunks(batch["text"]):
                words = Words.of(texts)
                shingles, offsets = words.shingles(shingle_words)
                sequence_hashes = hash_ranges(
                    words.hashes, words.offsets[:-1], words.offsets[1:]
                ).view(np.int64)
                content_hashes = np.where(
                    words.counts > 0,
                    sequence_hashes,
                    batch["text_hash"][chunk].to_numpy(),
                )
                signatures = encode_binary_rows(
                    compute_minhash_signatures(shingles, offsets)
                )
                yield [
                    batch["doc_id"][chunk],
                    batch["version"][chunk],
                    content_hashes,
                    np.diff(offsets),
                    signatures,
                ]

    hashed_docs = docs.withColumn(
        "text_hash", F.xxhash64(F.coalesce("text", F.lit("")))
    )
    return map_batches(
        hashed_docs,
        minhash_batches,
        "doc_id bigint, version int, content bigint, shingles bigint, signature binary",
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash each ``group``'s contents into ``blocks`` blocks and replicate each row to every tile of its block."""
    with_block = members.withColumn(
        "block", F.pmod(F.xxhash64("content", "group"), "blocks")
    )
    replicated = with_block.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile = F.least("block", "other_block") * F.col("blocks") + F.greatest(
        "block", "other_block"
    )
    # Set the partition count explicitly: AQE would coalesce by size in bytes, a poor proxy for the number of pairs.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        replicated.withColumn("tile", tile)
        .repartition(num_partitions, "group", "tile")
        .sortWithinPartitions(*_TILE_SORT_KEYS)
    )


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield bounded chunks of row index pairs for the batch's tiles, either across two blocks or within one."""
    group, tile, block = (batch[name].to_numpy() for name in _TILE_SORT_KEYS)
    boundaries = run_offsets(group, tile), run_offsets(group, tile, block)
    tile_ends, block_ends = (
        np.repeat(offsets[1:], np.diff(offsets)) for offsets in boundaries
    )
    row_indices = np.arange(batch.num_rows)
    starts = np.where(
        block == batch["other_block"].to_numpy(), row_indices + 1, block_ends
    )
    pair_counts = tile_ends - starts
    for chunk in iter_bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(row_indices[chunk], pair_counts[chunk]),
                concat_ranges(starts[chunk], pair_counts[chunk]),
            ]
        )


def _find_candidate_edges(
    contents: DataFrame, config: JaccardJoinConfig, stage: Stage
) -> DataFrame:
    """Return spanning edges with the same connected components as the candidate pairs that survive pruning."""
    band_keys = F.array(
        *(
            F.xxhash64(F.lit(band), F.substring("signature", 8 * band + 1, 8))
            for band in range(NUM_BANDS)
        )
    )
    banded = contents.filter(F.col("shingles") > 0).select(
        "content", F.posexplode(band_keys).alias("band", "group")
    )
    collisions = banded.groupBy("group").count().filter(F.col("count") > 1)
    buckets = stage(
        collisions.select(
            "group", F.ceil(F.col("count") / config.block_signatures).alias("blocks")
        )
    )
    members = bloom_filtered_join(buckets, banded, "group").join(
        contents.select("content", "signature"), "content"
    )
    pruner = config.pruner

    def build_spanning_edges(batches: Iterator[pa.RecordBatch]):
        for batch in rebatch_by_group(batches, "group", "tile"):
            signatures = decode_binary_rows(batch["signature"], np.uint16)
            band = batch["band"].to_numpy()
            union_find = UnionFind(batch["content"].to_numpy())
            bands = signatures.view(np.uint64).T.copy()
            for pairs in _iter_tile_pairs(batch):
                # Deduplicate pairs that match on several bands by keeping them only in the first matching band.
                for band_idx, band_values in enumerate(bands):
                    pairs = pairs.compress(
                        (band_values[pairs[0]] != band_values[pairs[1]])
                        | (band[pairs[0]] <= band_idx),
                        axis=1,
                    )
                union_find.link(*pruner.survivors(signatures, pairs))
            edges = union_find.stars()
            yield edges[:, edges[0] != edges[1]]

    return map_batches(
        _replicate_to_tiles(members),
        build_spanning_edges,
        "content bigint, root bigint",
    )


def _attach_texts(
    candidate_components: DataFrame,
    contents: DataFrame,
    docs: DataFrame,
    config: JaccardJoinConfig,
    stage: Stage,
) -> DataFrame:
    """Join each content in a candidate component to a representative text and the component's block count."""
    members = stage(
        candidate_components.join(contents, "content")
        .select("*", "first.doc_id", "first.version")
        .drop("first")
    )
    required_blocks = F.greatest(
        F.count("*") / config.block_texts, F.sum("shingles") / config.block_shingles
    )
    block_counts = stage(
        members.groupBy("group").agg(F.ceil(required_blocks).alias("blocks"))
    )
    texts = (
        KeyBloomFilter(members, "doc_id")
        .possible(docs, "doc_id")
        .distinct()
        .toDF("text_id", "text_version", "text")
    )
    join_condition = F.equal_null("doc_id", "text_id") & (
        F.col("version") == F.col("text_version")
    )
    joined = members.join(block_counts, "group").join(texts, join_condition)
    return joined.select("group", "blocks", "content", "copies", "signature", "text")


def _verify_links(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """For each tile and content, return the number of linked rows and the smallest content reachable in that tile."""
    pruner = config.pruner

    def verify_batches(batches: Iterator[pa.RecordBatch]):
        for batch in rebatch_by_group(batches, "group", "tile"):
            content_hashes, copy_counts = (
                batch["content"].to_numpy(),
                batch["copies"].to_numpy(),
            )
            union_find, link_counts = UnionFind(content_hashes), np.zeros(
                batch.num_rows, np.int64
            )
            tile_offsets = run_offsets(
                batch["group"].to_numpy(), batch["tile"].to_numpy()
            )
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                for pairs in _iter_similar_pairs(
                    batch[start:end], pruner, config.shingle_words
                ):
                    np.add.at(
                        link_counts,
                        start + pairs.ravel(),
                        copy_counts[start + pairs[::-1].ravel()],
                    )
                    union_find.link(*(start + pairs))
            yield [
                values[link_counts > 0]
                for values in (content_hashes, union_find.roots(), link_counts)
            ]

    return map_batches(
        _replicate_to_tiles(members),
        verify_batches,
        "content bigint, root bigint, links bigint",
    )


def _iter_similar_pairs(
    tile: pa.RecordBatch, pruner: BayesianPruner, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the tile's pairs that share a band, survive pruning and reach the threshold on exact Jaccard similarity."""
    chunks = [
        Words.of(texts).shingles(shingle_words)
        for _, texts in iter_text_chunks(tile["text"])
    ]
    shingle_sets = ShingleSets(
        *map(
            np.concatenate,
            zip(*((shingles, np.diff(offsets)) for shingles, offsets in chunks)),
        )
    )
    signatures = decode_binary_rows(tile["signature"], np.uint16)
    bands = signatures.view(np.uint64)
    for pairs in _iter_tile_pairs(tile):
        pairs = pruner.survivors(
            signatures, pairs[:, (bands[pairs[0]] == bands[pairs[1]]).any(axis=1)]
        )
        yield pairs[:, shingle_sets.jaccard(pairs) >= pruner.threshold]
