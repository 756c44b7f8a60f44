"""Pack examples into training sequences subject to three capacity limits.

Each sequence has a limit on tokens, segments (one attention block each) and loss tokens (one row of logits each),
which makes this a vector bin packing problem. The dot-product heuristic fills one sequence at a time, always choosing
the piece whose demands best match the remaining capacity, so that all three limits are used up evenly. See Panigrahy
et al., "Heuristics for Vector Bin Packing" (2011).
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    encode_binary_rows,
    sizes_to_offsets,
    sizes_to_group_ids,
    rebatch_by_size,
    concat_ranges,
)
from patronage.llm.staging import unique_column_name
from patronage.llm.tasks import map_batches
from patronage.llm.tokenizing import Encoder, default_tokenizer_file, encoder_for
from patronage.llm.words import decode_texts, iter_text_chunks

PIECES_PER_POOL = 4096

_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary"
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 32
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Tokenize the examples, split those that exceed a limit, and assign each piece to a position in a sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``, then ``end_id``.
    All tokens except the prompt contribute to the loss. Nulls are treated as empty strings, so every row produces at
    least one piece, including duplicate rows and rows with a null id. Other columns are dropped.

    Returns one row per piece, with these columns:

    - ``doc_id``: id of the source example.
    - ``start``: token offset of the piece within the example.
    - ``length``: number of tokens in the piece.
    - ``loss_tokens``: number of trailing tokens that contribute to the loss.
    - ``doc_tokens``: number of tokens in the whole example.
    - ``ids``: token ids as little-endian unsigned 32-bit integers.
    - ``sequence_id``: id of the sequence, unique but not consecutive.
    - ``offset``: token offset within the sequence, starting at 0 with no gaps between pieces.
    """
    return assign_sequences(
        split_examples(examples, limits, prompt, tokenizer_file, end_id),
        limits,
        pool_pieces,
    )


def split_examples(
    examples: DataFrame,
    limits: SequenceLimits,
    prompt: str | None,
    tokenizer_file: str | None,
    end_id: int,
) -> DataFrame:
    """Tokenize and split examples into unassigned pieces for :func:`pack_examples`. Examples that fit are not split."""
    tokenizer_definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        tokenizer_definition
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]):
        encoder = encoder_for(tokenizer_broadcast.value)
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                prompts = decode_texts(batch["prompt"][rows])
                token_ids, prompt_sizes, example_sizes = _encode_examples(
                    encoder, prompts, texts, end_id
                )
                example_indices, starts, lengths = _compute_piece_bounds(
                    prompt_sizes, example_sizes, limits
                )
                loss_tokens = np.clip(
                    starts + lengths - prompt_sizes[example_indices], 0, lengths
                )
                encoded_ids = encode_binary_rows(
                    token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
                )
                yield [
                    batch["doc_id"][rows].take(example_indices),
                    starts,
                    lengths,
                    loss_tokens,
                    example_sizes[example_indices],
                    encoded_ids,
                ]

    prompt_col = F.col(prompt) if prompt else F.lit("")
    return map_batches(
        examples.select(
            F.col("doc_id").cast("long"), "text", prompt_col.alias("prompt")
        ),
        tokenize_and_split,
        _PIECES_SCHEMA,
    )


def assign_sequences(
    pieces: DataFrame, limits: SequenceLimits, pool_pieces: int = PIECES_PER_POOL
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` and ``loss_tokens`` are within the limits.

    Pieces are repartitioned by content hash, which mixes sources and spreads out long examples and duplicates.
    Each task sorts its partition so that retries are deterministic, then packs ``pool_pieces`` rows at a time.
    """
    pieces = pieces.drop("sequence_id", "offset")
    shuffle_key = unique_column_name(pieces, "key")
    # Salt the hash with the partition id to reduce skew from large numbers of identical rows.
    shuffled_df = pieces.withColumn(
        shuffle_key, F.xxhash64(F.spark_partition_id(), "*")
    ).repartition(shuffle_key)

    def pack_partition(batches: Iterator[pa.RecordBatch]):
        base_sequence_id = TaskContext.get().partitionId() << 36
        for pool in rebatch_by_size(batches, pool_pieces):
            demands = np.column_stack(
                [pool["length"], np.ones(pool.num_rows, np.int64), pool["loss_tokens"]]
            )
            sequence_indices, offsets = dot_product_packing(
                demands, np.array(astuple(limits))
            )
            yield [*pool.columns, base_sequence_id + sequence_indices, offsets]
            base_sequence_id += int(sequence_indices.max()) + 1

    schema = f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    return map_batches(
        shuffled_df.sortWithinPartitions(shuffle_key).drop(shuffle_key),
        pack_partition,
        schema,
    )


def assemble_sequences(
    assigned_pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the token limit and ``segments`` ordered by offset."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces"),
        F.sum("length").cast("int").alias("tokens"),
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(4, "little").hex()), limits.tokens - F.col("tokens")
        )
    )
    segments = F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
        "segments"
    )
    return sequences.select(
        "sequence_id", "tokens", F.concat(token_ids, padding).alias("ids"), segments
    )


def dot_product_packing(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin for each row of ``demands`` and its offset in that bin, measured in the first resource.

    Each step picks, among the items that fit, the one whose demands have the largest dot product with the bin's
    remaining capacity, both normalized by total capacity. Ties go to the earlier item.
    """
    if (demands > capacity).any():
        raise ValueError("a piece is larger than a sequence")
    resource_demands = np.ascontiguousarray(demands.T, np.int32)
    scaled_demands = resource_demands / capacity[:, None].astype(np.float64) ** 2
    bins, offsets = np.zeros((2, len(demands)), np.int64)
    unassigned = np.ones(len(demands), bool)
    current_bin = 0
    remaining = capacity.astype(np.int32)
    for _ in range(len(demands)):
        fits = unassigned & (resource_demands <= remaining[:, None]).all(axis=0)
        if not fits.any():
            fits = unassigned
            current_bin = current_bin + 1
            remaining = capacity.astype(np.int32)
        best_item = np.where(fits, remaining @ scaled_demands, -1).argmax()
        bins[best_item], offsets[best_item], unassigned[best_item] = (
            current_bin,
            capacity[0] - remaining[0],
            False,
        )
        remaining -= resource_demands[:, best_item]
    return bins, offsets


def _encode_examples(
    encoder: Encoder, prompts: list[str], texts: list[str], end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all examples, their prompt lengths and their total lengths."""
    token_ids, offsets = encoder.encode(
        [part for example in zip(prompts, texts) for part in example]
    )
    starts = offsets[:-1:2]
    prompt_ends = offsets[1::2]
    ends = offsets[2::2]
    return np.insert(token_ids, ends, end_id), prompt_ends - starts, ends - starts + 1


def _compute_piece_bounds(
    prompt_sizes: np.ndarray, example_sizes: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's example index, start and length, making every piece as long as the limits allow."""
    max_loss_tokens = min(limits.tokens, limits.loss_tokens)
    num_prompt_pieces = prompt_sizes // limits.tokens
    # The boundary piece is where the prompt ends. Earlier pieces have only prompt tokens, later ones only loss tokens.
    boundary_end = np.minimum(
        (num_prompt_pieces + 1) * limits.tokens, prompt_sizes + max_loss_tokens
    )
    piece_counts = (
        num_prompt_pieces
        + 1
        + np.maximum(-((boundary_end - example_sizes) // max_loss_tokens), 0)
    )
    example_indices = sizes_to_group_ids(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)

    def get_start(piece_index: np.ndarray) -> np.ndarray:
        loss_piece_index = piece_index - num_prompt_pieces[example_indices] - 1
        start = np.where(
            loss_piece_index < 0,
            piece_index * limits.tokens,
            boundary_end[example_indices] + loss_piece_index * max_loss_tokens,
        )
        return np.minimum(start, example_sizes[example_indices])

    return (
        example_indices,
        get_start(piece_indices),
        get_start(piece_indices + 1) - get_start(piece_indices),
    )
