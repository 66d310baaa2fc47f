"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Per-feature learning rates let the
model learn rare insults from few examples, and L1 regularisation keeps nearly all weights at exactly zero.
The resulting sparse model is a few kilobytes and is broadcast to score the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.llm import linear
from tillbook.llm.documents import read_corpus
from tillbook.llm.linear import (
    MAX_EXAMPLES,
    Example,
    Featuriser,
    LinearModel,
    iter_shuffled_epochs,
    sigmoid,
)
from tillbook.llm.words import Words, pair_hashes

THRESHOLD = 0.5

_MAX_SKIP_DISTANCE = 2
_STEM_BYTES = 4

# The low two bits of a feature id encode its type. Word pairs far outnumber words, so they are down-weighted.
_WORD, _STEM, _BIGRAM, _SKIP_GRAM = range(4)
_SCALES = np.array([1, 1, 0.5, 0.25])


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashed feature ids for words, prefix stems, bigrams and skip-grams.

    Stems let inflected forms share a feature. Skip-grams skip up to two words.
    """
    words = Words.bare(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    long_words = np.flatnonzero(words.ends - words.starts >= _STEM_BYTES)
    stems = words.octet_hashes(
        words.starts[long_words], np.full(len(long_words), _STEM_BYTES), 0
    )
    groups = [(_WORD, text_indices, hashes), (_STEM, text_indices[long_words], stems)]
    for distance in range(1, _MAX_SKIP_DISTANCE + 2):
        same_text = text_indices[:-distance] == text_indices[distance:]
        pairs = pair_hashes(hashes[:-distance], hashes[distance:])[same_text]
        groups.append(
            (
                _BIGRAM if distance == 1 else _SKIP_GRAM,
                text_indices[distance:][same_text],
                pairs,
            )
        )
    features = [
        group_hashes.astype(np.uint32) << 2 | feature_type
        for feature_type, _, group_hashes in groups
    ]
    return np.concatenate([indices for _, indices, _ in groups]), np.concatenate(
        features
    )


# Use binary features so that an insult has the same weight regardless of document length.
NGRAM_FEATURISER = Featuriser(
    _extract_ngrams, lambda counts, totals: np.ones(len(counts))
)


def _log_count_ratios(examples: list[Example], num_features: int) -> np.ndarray:
    """Return each feature's absolute log-count ratio between the two classes (Wang and Manning)."""

    def log_frequency(label: int) -> np.ndarray:
        feature_indices = [
            example.places for example in examples if example.label == label
        ]
        counts = np.bincount(
            np.concatenate([np.empty(0, int), *feature_indices]), minlength=num_features
        )
        return np.log(counts / max(len(feature_indices), 1) + 2 / len(examples))

    return np.abs(log_frequency(1) - log_frequency(0))


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-proximal optimiser with per-coordinate learning rate `alpha` / (`beta` + sqrt(sum of squared gradients)).

    Features are scaled by their log-count ratio, so uninformative features are regularised most strongly.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0
    passes: int = 4

    def _weights(self, z: np.ndarray, n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def __call__(self, model: LinearModel, examples: list[Example]) -> LinearModel:
        # The intercept is the last coordinate. It is active in every example and has no L1 penalty.
        # As in the paper, `z` accumulates adjusted gradients and `n` accumulates squared gradients.
        num_features = len(model.features)
        scales = np.append(
            _SCALES[model.features & 3]
            * np.maximum(_log_count_ratios(examples, num_features), 0.1),
            1,
        )
        l1 = np.append(np.full(num_features, self.l1), 0)
        initial_weights = np.append(model.weights, model.intercepts) / scales
        z = (
            -initial_weights * (self.beta / self.alpha + self.l2)
            - np.sign(initial_weights) * l1
        )
        n = np.zeros(num_features + 1)
        for example in iter_shuffled_epochs(examples, self.passes):
            indices = np.append(example.places, num_features)
            values, old_n = scales[indices], n[indices]
            weights = self._weights(z[indices], old_n, l1[indices])
            gradient = (sigmoid(weights @ values) - example.label) * values
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        weights = self._weights(z, n, l1) * scales
        return LinearModel(
            model.features, weights[:num_features], weights[num_features:]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    learner: FtrlLearner = FtrlLearner(),
) -> LinearModel:
    """Train on the full text of up to `max_examples` documents that have a `toxic` label (0 or 1) in `labels`.

    Labels with a null id, a null value or no matching document are ignored, and conflicting labels resolve to
    toxic. With no training examples, the model scores every text at about 0.12 and so rejects nothing.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(col("toxic").cast("int")) > 0).cast("int").alias("label")
    )
    return linear.train(
        linear.sample_labelled_documents(docs, doc_labels, max_examples),
        NGRAM_FEATURISER,
        learner,
        np.array([-2.0]),
    )


def toxicity(spark: SparkSession, model: LinearModel) -> Column:
    """Return the probability that a row's full `text` is toxic. Null or empty text uses only the intercept."""
    return linear.probability(
        linear.weighted_sum(spark, model, NGRAM_FEATURISER) + float(model.intercepts[0])
    )


def score_toxicity(
    docs: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`) for every row, regardless of id."""
    scored = docs.select("doc_id", toxicity(docs.sparkSession, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`, preserving all columns."""
    return docs.filter(toxicity(docs.sparkSession, model) < threshold)


def train_toxicity_from_folder(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train a model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~linear.held_out())
    return train_toxicity(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_corpus(spark, data_dir), train_toxicity_from_folder(spark, data_dir)
    )
    return scored.select(
        "doc_id", linear.held_out().alias("held_out"), "score", "predicted"
    )
