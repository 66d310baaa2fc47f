"""A quality classifier: ordinal cumulative-link regression on graded ratings (McCullagh, 1980).

A single weight vector over hashed text features gives each text a latent score. Ordered thresholds divide that
scale into grades: P(grade >= g) = sigmoid(score - threshold g). All ratings therefore train the same weights,
and a text's tail probabilities are always monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from tillbook.llm import linear
from tillbook.llm.arrays import find_run_offsets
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

HASH_BITS = 18


def _extract_quality_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashed features: raw words, word suffixes, per-text bigram counts and text length."""
    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    bigrams = np.sort(
        (
            text_indices[1:] << 32
            | pair_hashes(hashes[:-1], hashes[1:]).astype(np.uint32)
        )[words.fits(2)[:-1]]
    )
    bigram_counts = np.diff(find_run_offsets(bigrams))

    def hash_log_counts(counts: np.ndarray, salt: int) -> np.ndarray:
        return pair_hashes(np.log2(counts + 1).astype(np.uint64), salt)

    feature_groups = [
        (text_indices, hashes),
        (
            text_indices,
            words.octet_hashes(words.ends - suffix_lengths, suffix_lengths, 1),
        ),
        (bigrams >> 32, np.repeat(hash_log_counts(bigram_counts, 1), bigram_counts)),
        (np.arange(len(texts)), hash_log_counts(words.counts, 2)),
    ]
    features = (
        np.concatenate(
            [group_hashes.astype(np.uint32) for _, group_hashes in feature_groups]
        )
        << 32 - HASH_BITS
    )
    return np.concatenate([indices for indices, _ in feature_groups]), features


# Use square roots of relative frequencies so that every feature vector has unit L2 norm.
QUALITY_FEATURISER = Featuriser(
    _extract_quality_features, lambda counts, totals: np.sqrt(counts / totals)
)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Rebuild the thresholds from the first threshold and the log gaps, an encoding that keeps them ordered."""
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def loss_gradients(
    score: float, threshold_params: np.ndarray, grade: int
) -> tuple[float, np.ndarray]:
    """Return the gradients of -log P(`grade`) for `score` and `threshold_params` (first threshold and log gaps)."""
    lower, upper = np.concatenate(
        ([-np.inf], _decode_thresholds(threshold_params), [np.inf])
    )[grade : grade + 2]
    p_below = sigmoid(lower - score)
    p_above = sigmoid(score - upper)
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    threshold_grads = np.zeros(len(threshold_params) + 2)
    threshold_grads[grade : grade + 2] = p_below + gap_term, -p_above - gap_term
    return p_above - p_below, np.cumsum(threshold_grads[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )


@dataclass(frozen=True)
class OrdinalLearner:
    """Maximises the likelihood of the grades with AdaGrad, training for `passes` epochs."""

    rate: float = 2.0
    threshold_rate: float = 0.2
    passes: int = 4

    def __call__(self, model: LinearModel, examples: list[Example]) -> LinearModel:
        weights = model.weights
        threshold_params = np.append(
            model.intercepts[0], np.log(np.diff(model.intercepts) + 1e-9)
        )
        weight_sq_grads = np.full(len(weights), 0.01)
        param_sq_grads = np.ones(len(threshold_params))
        for indices, values, grade in iter_shuffled_epochs(examples, self.passes):
            score_grad, param_grads = loss_gradients(
                weights[indices] @ values, threshold_params, grade
            )
            weight_sq_grads[indices] = sq_grads = (
                weight_sq_grads[indices] + (score_grad * values) ** 2
            )
            weights[indices] -= self.rate * score_grad * values / np.sqrt(sq_grads)
            param_sq_grads += param_grads**2
            threshold_params -= (
                self.threshold_rate * param_grads / np.sqrt(param_sq_grads)
            )
        return LinearModel(
            model.features, weights, _decode_thresholds(threshold_params)
        )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    max_examples: int = MAX_EXAMPLES,
    learner: OrdinalLearner = OrdinalLearner(),
) -> LinearModel:
    """Train on the full text of at most `max_examples` `docs` that have a `grade` in `ratings`.

    Grades range from 0 to `top_grade`. Ratings without an id, a matching document or a grade in that range are
    ignored, and multiple ratings for one id are averaged and rounded. The model's intercepts are the thresholds.
    With no training examples, it predicts a uniform distribution over grades for every text.
    """
    if top_grade < 1:
        raise ValueError("there must be at least two grades")
    valid_ratings = ratings.filter(col("grade").between(0, top_grade))
    grades = valid_ratings.groupBy("doc_id").agg(
        F.round(avg("grade")).cast("int").alias("label")
    )
    num_grades_below = np.arange(1, top_grade + 1)
    initial_thresholds = np.log(num_grades_below / (top_grade + 1 - num_grades_below))
    return linear.train(
        linear.sample_labelled_documents(docs, grades, max_examples),
        QUALITY_FEATURISER,
        learner,
        initial_thresholds,
    )


def score_quality(
    docs: DataFrame,
    model: LinearModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every input row, regardless of its id, and flag those likely to reach `min_grade`.

    Returns `doc_id`, `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep`, which is true
    when that probability is at least `min_probability`. Null text is treated as empty. Other columns are dropped.
    """
    if not 1 <= min_grade <= len(model.intercepts):
        raise ValueError(
            "min_grade must be one of the model's grades, above the lowest"
        )
    scores = docs.select(
        "doc_id",
        linear.weighted_sum(docs.sparkSession, model, QUALITY_FEATURISER).alias(
            "merit"
        ),
    )
    tail_probs = [
        linear.probability(col("merit") - threshold)
        for threshold in model.intercepts.tolist()
    ]
    return scores.select(
        "doc_id",
        sum(tail_probs).alias("expected_grade"),
        tail_probs[min_grade - 1].alias("tail_probability"),
        (tail_probs[min_grade - 1] >= min_probability).alias("keep"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document and set `keep` for those unlikely to be junk.

    The labels map to three grades: 0 for junk, 1 for well-formed but toxic prose, and 2 for well-formed, clean prose.
    """
    grade = col("quality") * (2 - coalesce("toxic", lit(0)))
    ratings = (
        read_corpus(spark, data_dir, "labels")
        .filter(~linear.held_out())
        .select("doc_id", grade.alias("grade"))
    )
    docs = read_corpus(spark, data_dir)
    return score_quality(docs, train_quality(docs, ratings, 2)).withColumn(
        "held_out", linear.held_out()
    )
