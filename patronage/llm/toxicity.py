"""Toxicity classification with subword embeddings.

Each text is represented by the mean embedding of its words and their character n-grams, which a linear softmax layer
maps to a probability. An unseen misspelling shares most n-grams with the original word, so it gets a similar
vector. See Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017), and Joulin et
al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.subwords import Adam, Bags, SubwordConfig, softmax
from patronage.llm.tasks import make_text_udf
from patronage.llm.training import (
    TrainingSample,
    SampleLimits,
    fit_on_sample,
    select_text_sizes,
)
from patronage.llm.words import iter_text_chunks

DEFAULT_THRESHOLD = 0.3
DEFAULT_SUBWORDS = SubwordConfig(lengths=(3, 4, 5), bucket_bits=20)
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=8_000, text_bytes=32 << 20)

# Signs of the clean and toxic classes in the logit difference (toxic minus clean).
_CLASS_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """Binary classifier that stores one logit difference (toxic minus clean) per subword bucket in ``evidence``.

    The output layer is linear, so projecting the mean embedding is equivalent to averaging the projected embeddings.
    With two classes only the logit difference matters, so a single scalar per bucket is sufficient.
    """

    subwords: SubwordConfig
    evidence: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's probability of being toxic, or 0 if it contains no words."""
        bags = Bags.of([texts], self.subwords)
        return (
            _predict_probabilities(bags, self.evidence.astype(np.float32), self.bias)
            * bags.filled
        )


def _predict_probabilities(
    bags: Bags, bucket_logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    return softmax(np.outer(bags.means(bucket_logits) / 2, _CLASS_SIGNS) + bias)[:, 1]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    subwords: SubwordConfig = DEFAULT_SUBWORDS,
    dimensions: int = 8,
    epochs: int = 30,
) -> ToxicityModel | None:
    """Train on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic), within the ``sample`` limits.

    Null labels, labels with no matching document and empty texts are ignored, and rows are deduplicated. A document
    with conflicting labels counts once per class. Returns None if there are no usable labels.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    ).distinct()
    fit_fn = partial(
        _fit_model, subwords=subwords, dimensions=dimensions, epochs=epochs
    )
    return fit_on_sample(
        docs, select_text_sizes(docs).join(binary_labels, "doc_id"), fit_fn, sample
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least the threshold), without a shuffle.

    Each text is scored as a whole. Null texts and texts with no words score 0, as do all rows if ``model`` is None.
    """
    scored_df = docs.withColumn("score", _toxicity_score(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, without adding columns."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel | None) -> Column:
    if model is None:
        return F.lit(0.0)
    # Safe to broadcast: the model size depends only on the bucket count (2 MB by default).
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession,
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
    )("text")["score"]


def _fit_model(
    sample: TrainingSample, subwords: SubwordConfig, dimensions: int, epochs: int
) -> ToxicityModel:
    """Jointly train the embeddings and softmax layer by minimising cross-entropy with full-batch gradient steps."""
    bags = Bags.of((texts for _, texts in iter_text_chunks(sample.texts)), subwords)
    is_toxic = sample.labels == 1
    sample_weights = sample.weights / sample.weights.sum()
    embeddings = np.zeros((subwords.buckets, dimensions), np.float32)
    weights = (
        np.random.default_rng(0).normal(size=(dimensions, 2)) / dimensions
    ).astype(np.float32)
    bias = np.log(
        [sample_weights[~is_toxic].sum() + 1e-6, sample_weights[is_toxic].sum() + 1e-6]
    )
    learning_rates = (
        100 * _compute_bucket_step_sizes(bags, is_toxic, subwords.buckets)[:, None]
    )
    optimisers = (
        Adam(embeddings, learning_rates),
        Adam(weights, 0.02 / dimensions),
        Adam(bias, 0.15),
    )

    for _ in range(epochs):
        projection = weights @ _CLASS_SIGNS
        errors = (
            _predict_probabilities(bags, embeddings @ projection, bias) - is_toxic
        ) * sample_weights
        bucket_errors = bags.spread(errors, subwords.buckets)
        gradients = (
            np.outer(bucket_errors, projection),
            np.outer(bucket_errors @ embeddings, _CLASS_SIGNS),
            errors.sum() * _CLASS_SIGNS,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return ToxicityModel(
        subwords, (embeddings @ (weights @ _CLASS_SIGNS)).astype(np.float16), bias
    )


def _compute_bucket_step_sizes(
    bags: Bags, is_toxic: np.ndarray, num_buckets: int, prior_count: float = 20
) -> np.ndarray:
    """Return each bucket's relative step size, which is largest for buckets overrepresented in toxic texts.

    Toxic content is often just a few words in a long text. With uniform step sizes, the model would overfit on the
    many harmless subwords before learning the toxic ones.
    """
    unweighted_bags = replace(bags, shares=np.ones_like(bags.shares))
    toxic_counts = unweighted_bags.spread(is_toxic, num_buckets)
    clean_counts = unweighted_bags.spread(~is_toxic, num_buckets)
    toxic_fraction = (float(toxic_counts.sum()) + 1) / (
        float(toxic_counts.sum()) + float(clean_counts.sum()) + 2
    )
    log_ratio = np.log(toxic_counts / toxic_fraction + prior_count) - np.log(
        clean_counts / (1 - toxic_fraction) + prior_count
    )
    step_sizes = np.where(log_ratio > 0, log_ratio, -log_ratio / 3) ** 3
    return (step_sizes / max(step_sizes.max(), 1e-9)).astype(np.float32)
