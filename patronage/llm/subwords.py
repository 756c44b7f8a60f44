"""Hashed character n-gram features, and the optimizer shared by the classifiers that use them."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from patronage.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    reduce_groups,
)
from patronage.llm.words import Words, hash_ranges


@dataclass(frozen=True)
class SubwordConfig:
    """Subword features for a word: the word itself and its n-grams of the given lengths, including word boundaries."""

    lengths: tuple[int, ...]
    bucket_bits: int

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def of(
        self, words: Words, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected words' subword hash buckets, grouped by word, and the number of subwords per word."""
        starts = words.starts[word_indices] - 1
        padded_lengths = words.ends[word_indices] - words.starts[word_indices] + 2
        ngram_lengths = np.column_stack(
            [
                padded_lengths,
                np.broadcast_to(self.lengths, (len(padded_lengths), len(self.lengths))),
            ]
        )
        ngram_counts = np.maximum(padded_lengths[:, None] - ngram_lengths + 1, 0)
        ngram_starts = concat_ranges(
            np.repeat(starts, ngram_lengths.shape[1]), ngram_counts.ravel()
        )
        hashes = hash_ranges(
            words.characters + 1,
            ngram_starts,
            ngram_starts + np.repeat(ngram_lengths.ravel(), ngram_counts.ravel()),
        )
        return (hashes >> np.uint64(64 - self.bucket_bits)).astype(
            np.int32
        ), ngram_counts.sum(axis=1)


@dataclass(frozen=True)
class Bags:
    """A sparse bag-of-subwords matrix holding the relative frequency of each subword in each text.

    It is stored as two factors, text-by-word and word-by-subword, so each distinct word is split into subwords once.
    """

    text_offsets: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    word_offsets: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, chunks: Iterable[Sequence[str]], subwords: SubwordConfig) -> "Bags":
        """Build the matrix from one or more chunks of texts."""
        vocabulary = np.empty(0, np.uint64)
        chunk_arrays = []
        for texts in chunks:
            words = Words.of(texts)
            prev_vocab_size = len(vocabulary)
            word_ids, vocabulary = pd.factorize(
                np.concatenate([vocabulary, words.hashes])
            )
            word_ids = word_ids[prev_vocab_size:]
            occurrence_indices = np.empty(len(vocabulary), np.int64)
            occurrence_indices[word_ids] = np.arange(len(word_ids))
            text_word_keys, counts = np.unique(
                sizes_to_group_ids(words.counts) << 32 | word_ids, return_counts=True
            )
            entries_per_text = np.bincount(text_word_keys >> 32, minlength=len(texts))
            new_word_features = subwords.of(words, occurrence_indices[prev_vocab_size:])
            chunk_arrays.append(
                (
                    entries_per_text,
                    text_word_keys.astype(np.int32),
                    counts.astype(np.float32),
                    *new_word_features,
                )
            )
        entries_per_text, word_ids, counts, buckets, subwords_per_word = map(
            np.concatenate, zip(*chunk_arrays)
        )
        text_offsets = sizes_to_offsets(entries_per_text)
        subwords_per_text = reduce_groups(
            np.add,
            counts * subwords_per_word.astype(np.float32)[word_ids],
            text_offsets,
        )
        return cls(
            text_offsets,
            word_ids,
            counts / np.repeat(subwords_per_text, entries_per_text),
            sizes_to_offsets(subwords_per_word),
            buckets,
        )

    @property
    def filled(self) -> np.ndarray:
        """Boolean mask of the texts that contain at least one word."""
        return np.diff(self.text_offsets) > 0

    def means(self, weights: np.ndarray) -> np.ndarray:
        """Mean-pool ``weights``, which holds one scalar or vector per bucket, over each text's subwords."""
        word_sums = reduce_groups(
            np.add, weights.take(self.buckets, axis=0), self.word_offsets
        )
        return reduce_groups(
            np.add,
            (word_sums.take(self.words, axis=0).T * self.shares).T,
            self.text_offsets,
        )

    def spread(self, text_values: np.ndarray, num_buckets: int) -> np.ndarray:
        """Apply the transpose of :meth:`means`, distributing each text's value across its subword buckets."""
        entry_values = (
            np.repeat(text_values.astype(np.float64), np.diff(self.text_offsets))
            * self.shares
        )
        word_values = np.bincount(self.words, entry_values, len(self.word_offsets) - 1)
        return np.bincount(
            self.buckets,
            np.repeat(word_values, np.diff(self.word_offsets)),
            num_buckets,
        ).astype(np.float32)


class Adam:
    """Adam optimizer that updates one array in place, scaling each coordinate by its recent gradient magnitude."""

    def __init__(self, params: np.ndarray, learning_rate: float | np.ndarray):
        self.values = params
        self.rate = learning_rate
        self.steps = 0
        self.mean = np.zeros_like(params)
        self.square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.2 * (gradient - self.mean)
        self.square += 0.01 * (gradient * gradient - self.square)
        bias_correction = (1 - 0.99**self.steps) ** 0.5 / (1 - 0.8**self.steps)
        self.values -= (
            self.rate * bias_correction * self.mean / (np.sqrt(self.square) + 1e-12)
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
