"""Linear models over hashed text features: sampling, distributed training and scoring.

Training uses iterative parameter mixing (McDonald et al., 2010). Each shard of examples updates the
broadcast weights with an online learner, and Spark averages the results by feature.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    octet_length,
    pmod,
    tanh,
    xxhash64,
)

from tillbook.llm.arrays import iter_slices, find_run_offsets
from tillbook.llm.documents import select_id_and_text, sanitise_text
from tillbook.operators.joins import semi_join
from tillbook.sources.scratch import short_lived

MAX_EXAMPLES = 20_000
MAX_WEIGHTS = 1 << 19
MIXINGS = 3
TRAINING_SHARD_BYTES = 8 << 20

_PREFILTER_BITS = 20


class Featuriser(NamedTuple):
    """`occurrences` returns the text index and 32-bit feature hash of each occurrence in a column of texts.

    `value` computes a feature's value from its count in a text and that text's total occurrence count.
    """

    occurrences: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]


class LinearModel(NamedTuple):
    """A sparse linear model: sorted `features`, their `weights`, and the `intercepts`."""

    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


class Example(NamedTuple):
    """A sparse training example: indices into the model's features (`places`), their `values`, and a `label`."""

    places: np.ndarray
    values: np.ndarray
    label: int


Learner = Callable[[LinearModel, list[Example]], LinearModel]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def probability(margin: Column) -> Column:
    """Compute `sigmoid` as a column expression."""
    return (1 + tanh(margin / 2)) / 2


def iter_shuffled_epochs(examples: list[Example], epochs: int) -> Iterator[Example]:
    """Iterate over `examples` once per epoch, shuffled with a fixed seed for reproducibility."""
    rng = np.random.default_rng(0)
    return (examples[i] for _ in range(epochs) for i in rng.permutation(len(examples)))


def _count_features(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, feature) pairs and their counts."""
    pairs = np.sort(text_indices << 32 | features)
    run_offsets = find_run_offsets(pairs)
    distinct = pairs[run_offsets[:-1]]
    return distinct >> 32, distinct.astype(np.uint32), np.diff(run_offsets)


class _Vectoriser:
    """Converts texts to sparse (text index, feature index, value) arrays over the vocabulary `features`."""

    def __init__(self, featuriser: Featuriser, features: np.ndarray):
        self.featuriser = featuriser
        self.features = features
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[features >> 32 - _PREFILTER_BITS] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_indices, features = self.featuriser.occurrences(texts)
        totals = np.bincount(text_indices, minlength=len(texts))
        candidates = np.flatnonzero(self.sieve.take(features >> 32 - _PREFILTER_BITS))
        text_indices, features, counts = _count_features(
            text_indices[candidates], features[candidates]
        )
        feature_indices = np.searchsorted(self.features, features, side="right") - 1
        known = self.features[feature_indices] == features
        return (
            text_indices[known],
            feature_indices[known],
            self.featuriser.value(counts, totals[text_indices])[known],
        )


def _select_recurring_features(featuriser: Featuriser, texts: pa.Array) -> np.ndarray:
    """Return features that occur in at least two texts. A feature unique to one text would only overfit it."""
    doc_features = np.concatenate(
        [
            _count_features(*featuriser.occurrences(texts[chunk]))[1]
            for chunk in iter_slices(texts)
        ]
    )
    features, doc_frequencies = np.unique(doc_features, return_counts=True)
    return features[doc_frequencies > 1]


def _train_on_shard(
    model: LinearModel, shard: pa.Table, featuriser: Featuriser, learner: Learner
) -> LinearModel:
    shard = shard.sort_by("doc_id")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    features = np.union1d(model.features, _select_recurring_features(featuriser, texts))
    weights = np.zeros(len(features))
    weights[np.searchsorted(features, model.features)] = model.weights
    vectorise = _Vectoriser(featuriser, features)
    examples = []
    for chunk in iter_slices(texts):
        text_indices, feature_indices, values = vectorise(texts[chunk])
        offsets = np.searchsorted(text_indices, np.arange(1, chunk.stop - chunk.start))
        examples += map(
            Example,
            np.split(feature_indices, offsets),
            np.split(values, offsets),
            labels[chunk],
        )
    return learner(LinearModel(features, weights, model.intercepts.copy()), examples)


def held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set used for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` documents by id hash, returning `doc_id`, `label` and `text`.

    `labels` must have one `label` per `doc_id`. If an id has several texts, the first in byte order is used.
    """
    texts = select_id_and_text(docs)
    valid_labels = semi_join(labels.dropna(), texts, ["doc_id"])
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def train(
    sample: DataFrame,
    featuriser: Featuriser,
    learner: Learner,
    intercepts: np.ndarray,
    shard_bytes: int = TRAINING_SHARD_BYTES,
) -> LinearModel:
    """Fit a model to the output of `sample_labelled_documents`, starting from zero weights and `intercepts`.

    Only the top `MAX_WEIGHTS` weights by magnitude are kept, which bounds the data collected and broadcast.
    The result depends only on the examples, not on their order or the cluster size.
    """
    spark = sample.sparkSession
    model = LinearModel(np.empty(0, np.uint32), np.empty(0), intercepts)
    with short_lived(spark) as checkpoint:
        sample = checkpoint(sample)
        n_examples, total_bytes = sample.agg(
            count("*"), F.sum(octet_length("text") + 1)
        ).first()
        n_shards = math.ceil((total_bytes or 1) / shard_bytes)
        sharded = sample.withColumn(
            "shard", pmod(F.hash("doc_id"), n_shards)
        ).repartitionById(n_shards, "shard")

        def fit_shard(shard: pa.Table) -> pa.Table:
            features, weights, shard_intercepts = _train_on_shard(
                LinearModel(*broadcast_model.value), shard, featuriser, learner
            )
            keys = np.concatenate(
                (np.arange(-len(shard_intercepts), 0), features[weights != 0])
            )
            return pa.table(
                {
                    "key": keys,
                    "part": np.append(shard_intercepts, weights[weights != 0])
                    * len(shard)
                    / n_examples,
                }
            )

        for _ in range(MIXINGS if n_examples else 0):
            broadcast_model = spark.sparkContext.broadcast(tuple(model))
            partial_weights = sharded.groupBy("shard").applyInArrow(
                fit_shard, "key long, part double"
            )
            mean_weights = partial_weights.groupBy("key").agg(
                F.round(F.sum("part"), 6).alias("weight")
            )
            top_weights = mean_weights.orderBy(
                col("key") >= 0, -F.abs("weight"), "key"
            ).limit(MAX_WEIGHTS + len(intercepts))
            keys, weights = (
                column.to_numpy()
                for column in top_weights.toArrow().sort_by("key").columns
            )
            model = LinearModel(
                keys[keys >= 0].astype(np.uint32), weights[keys >= 0], weights[keys < 0]
            )
    return model


def weighted_sum(
    spark: SparkSession, model: LinearModel, featuriser: Featuriser
) -> Column:
    """Return the dot product of the weights and the features of each row's full `text`, without an intercept."""
    broadcast_model = spark.sparkContext.broadcast((model.features, model.weights))

    @arrow_udf("double")
    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        features, weights = broadcast_model.value
        vectorise = _Vectoriser(featuriser, features)
        for texts in batches:
            sums = np.zeros(len(texts))
            for chunk in iter_slices(texts):
                text_indices, feature_indices, values = vectorise(texts[chunk])
                sums[chunk] = np.bincount(
                    text_indices,
                    weights[feature_indices] * values,
                    chunk.stop - chunk.start,
                )
            yield pa.array(sums)

    return sum_weights(sanitise_text())
