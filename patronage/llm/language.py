"""Language identification with error-correcting output codes.

Each language has a codeword, and one binary classifier on character n-grams predicts each bit. Codewords differ in
half their bits, so decoding tolerates a few misclassified bits. Decoding is loss-weighted: each bit is weighted by
its classifier's training accuracy on that language. See Dietterich and Bakiri, "Solving Multiclass Learning
Problems via Error-Correcting Output Codes" (1995), and Escalera, Pujol and Radeva, "On the Decoding Process in
Ternary Error-Correcting Output Codes" (2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.subwords import Adam, Bags, SubwordConfig, softmax
from patronage.llm.tasks import with_text_columns
from patronage.llm.training import (
    TrainingSample,
    SampleLimits,
    fit_on_sample,
    select_text_sizes,
)
from patronage.llm.words import iter_text_chunks

UNDETERMINED = "und"
DEFAULT_SUBWORDS = SubwordConfig(lengths=(1, 2, 3, 4), bucket_bits=17)
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=2_000, text_bytes=16 << 20)

_MAX_CODEWORD_BITS = 63


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: languages, their -1/+1 codewords, and each bit's classifier weights and per-language reliability."""

    subwords: SubwordConfig
    languages: np.ndarray
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities that decrease with the weighted codeword loss."""
        losses = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        # Two codewords differ in half their bits, so twice the difference in mean loss is one bit's log-odds.
        return softmax(-2 * losses)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        return self.decode(Bags.of([texts], self.subwords).means(self.weights))


def codewords(num_languages: int) -> np.ndarray:
    """Return one Hadamard codeword of at least 7 bits per language. Above 64 languages, 63 columns are sampled."""
    size = max(8, 1 << (num_languages - 1).bit_length())
    columns = np.random.default_rng(0).permutation(np.arange(1, size))[
        :_MAX_CODEWORD_BITS
    ]
    # Rows whose indices have few bits set are the most independent, so few columns end up duplicated or constant.
    rows = np.array(sorted(range(size), key=int.bit_count)[:num_languages])
    return 1 - 2 * (np.bitwise_count(rows[:, None] & columns) % 2).astype(np.int8)


def train_language_model(
    docs: DataFrame,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    subwords: SubwordConfig = DEFAULT_SUBWORDS,
    epochs: int = 15,
) -> LanguageModel | None:
    """Train on texts with a ``lang`` label, within the ``sample`` limits, weighting all languages equally.

    Empty texts are ignored and duplicate rows count once. Return None if no labelled text remains.
    """
    labelled = select_text_sizes(docs, "lang").withColumnRenamed("lang", "label")
    return fit_on_sample(
        docs, labelled, partial(_fit_model, subwords=subwords, epochs=epochs), sample
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, min_score_gap: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, the ``runner_up`` language and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``. It depends only on the full
    text, and ties go to the language that sorts first. Null texts, texts with no letters, and all texts when ``model``
    is None are labelled ``und`` with score 0 and flagged as ambiguous. No shuffle is required.
    """
    if model is None:
        default_cols = {
            "lang_pred": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "runner_up": F.lit(None).cast("string"),
        }
        return docs.withColumns(default_cols | {"ambiguous": F.lit(True)})
    # The model size is fixed by its bucket and bit counts: at most 33 MB with the defaults.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[str]):
        # Append a null language with probability 0 to serve as the runner-up for single-language models.
        labels = np.append(broadcast_model.value.languages, None)
        probabilities = np.pad(
            broadcast_model.value.probabilities(texts), ((0, 0), (0, 1))
        )
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :2]
        best_scores, runner_up_scores = np.take_along_axis(
            probabilities, top_indices, axis=1
        ).T
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        return [
            np.where(has_letter, labels[top_indices[:, 0]], UNDETERMINED),
            best_scores * has_letter,
            np.where(has_letter, labels[top_indices[:, 1]], None),
            ~has_letter | (best_scores - runner_up_scores < min_score_gap),
        ]

    return with_text_columns(
        docs,
        predict_batch,
        "lang_pred string, score double, runner_up string, ambiguous boolean",
    )


def _fit_model(
    sample: TrainingSample, subwords: SubwordConfig, epochs: int
) -> LanguageModel:
    bags = Bags.of((texts for _, texts in iter_text_chunks(sample.texts)), subwords)
    languages, class_ids, class_sizes = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    codebook = codewords(len(languages))
    weights = np.column_stack(
        [
            _fit_bit_classifier(
                bags, targets, 1 / class_sizes[class_ids], subwords, epochs
            )
            for targets in codebook[class_ids].T
        ]
    )
    correct_counts = np.zeros(codebook.shape)
    np.add.at(correct_counts, class_ids, bags.means(weights) * codebook[class_ids] > 0)
    accuracy = (correct_counts + 1) / (class_sizes[:, None] + 2)
    return LanguageModel(
        subwords,
        languages,
        codebook,
        weights,
        accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def _fit_bit_classifier(
    bags: Bags,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    subwords: SubwordConfig,
    epochs: int,
) -> np.ndarray:
    """Fit a logistic regression for one bit. The end-of-word marker occurs in every text and acts as the intercept."""
    weights = np.zeros(subwords.buckets, np.float32)
    optimiser = Adam(weights, 1.5)
    for _ in range(epochs):
        margin_gradients = -targets * np.exp(
            -np.logaddexp(0, targets * bags.means(weights))
        )
        optimiser.step(bags.spread(margin_gradients * sample_weights, subwords.buckets))
    return weights
