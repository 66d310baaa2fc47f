"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the rows that are non-zero in it. The corpus is partitioned into
shards and the queries into blocks, both of bounded size. Each task indexes one shard and runs one query block
against it. Spark then merges the per-shard results, limiting each query to k rows before the shuffle.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillbook.llm.documents import read_corpus

SCALE = 256
QUERY_EVERY = 50
SHARD_VALUES = 1 << 19

# Number of terms traversed between attempts to raise the threshold by fully scoring the top candidates.
_THRESHOLD_UPDATE_INTERVAL = 8
_CANDIDATES_PER_RESULT = 8


class InvertedIndexShard:
    """Posting lists and score bounds for the integer `vectors` identified by `ids`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T)
        self.postings = [
            (np.flatnonzero(weights), weights[weights != 0]) for weights in self.weights
        ]
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)
        self.postings_read = 0

    def _threshold(
        self, query: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int
    ) -> float:
        """Return a lower bound on the k-th best score by fully scoring the `rows` with the best partial `scores`."""
        if len(rows) < k:
            return -math.inf
        num_skipped = max(len(rows) - _CANDIDATES_PER_RESULT * k, 0)
        candidates = rows[np.argpartition(scores[rows], num_skipped)[num_skipped:]]
        return int(np.sort(query @ self.weights[:, candidates])[-k])

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k rows, skipping `excluded_id` and breaking ties by smallest id."""
        upper_bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms])].tolist()
        remaining_bounds = list(accumulate(upper_bounds[terms][::-1].tolist()))[::-1]
        rows = np.flatnonzero(self.ids != excluded_id)
        scores = np.zeros(len(self.ids), np.int64)

        # A term is essential if an unseen row could still reach the threshold from it and the remaining terms.
        num_essential, threshold = 0, -math.inf
        while (
            num_essential < len(terms) and remaining_bounds[num_essential] >= threshold
        ):
            posting_rows, weights = self.postings[terms[num_essential]]
            np.add.at(scores, posting_rows, query[terms[num_essential]] * weights)
            self.postings_read += len(posting_rows)
            if num_essential % _THRESHOLD_UPDATE_INTERVAL == 0:
                threshold = max(threshold, self._threshold(query, rows, scores, k))
            num_essential += 1

        scores = scores[rows]
        for term, remaining_bound in zip(
            terms[num_essential:], remaining_bounds[num_essential:]
        ):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            rows = rows[competitive]
            scores = scores[competitive] + query[term] * self.weights[term][rows]
            self.postings_read += len(rows)

        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors)
    )
    return matrix


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return each `vec_id` with an integer `vector` of floor(scale * x) for each component x of its `embedding`.

    Drops rows with a null id or embedding, or with a null or non-finite component. Also drops vectors whose norm
    exceeds 3 * 10^9 after scaling, since their scores could overflow a long. Other columns are dropped.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # The filter also rejects nulls and NaNs: a null component makes this null, and Spark orders NaN above any number.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(col("vec_id").isNotNull() & (squared_norm <= 9e18))
    return valid_df.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's top `k` matches by inner product as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`. Ties are broken by smallest id. With `exclude_self`,
    rows with the query's own id are skipped. Shorter vectors are zero-padded. Duplicate corpus rows can occupy
    several ranks. Identical queries are deduplicated, and different queries sharing an id are ranked separately.
    If there are fewer than `k` candidates, all are returned, so the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, corpus = queries.select("vec_id", "vector").distinct(), corpus.select(
        "vec_id", "vector"
    )
    shapes = [
        df.agg(F.count("*"), F.max(size("vector"))).first() for df in (queries, corpus)
    ]
    dim = max(max_dim or 1 for _, max_dim in shapes)
    num_blocks, num_shards = (
        max(min(math.ceil(count * dim / shard_values), count), 1) for count, _ in shapes
    )

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), num_partitions).cast("int")

    def explode_partitions(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        index = InvertedIndexShard(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim)
        )
        block_queries = zip(
            block["vec_id"].to_pylist(), _to_matrix(block["vector"], dim)
        )
        results = [
            index.search(query, k, query_id if exclude_self else None)
            for query_id, query in block_queries
        ]
        ids, scores = (
            pa.array([result[i] for result in results], pa.list_(pa.int64()))
            for i in (0, 1)
        )
        query_keys = block.select(["vec_id", "variant"]).take(
            ids.value_parent_indices()
        )
        return pa.table(
            [*query_keys.columns, ids.flatten(), scores.flatten()],
            ["query_id", "variant", "vec_id", "score"],
        )

    variant = xxhash64("vector").alias("variant")
    query_tiles = queries.select(
        "*",
        variant,
        hash_partition(num_blocks).alias("block"),
        explode_partitions(num_shards).alias("shard"),
    )
    corpus_tiles = corpus.select(
        "*",
        explode_partitions(num_blocks).alias("block"),
        hash_partition(num_shards).alias("shard"),
    )
    hits = (
        query_tiles.groupBy("block", "shard")
        .cogroup(corpus_tiles.toDF(*corpus_tiles.columns).groupBy("block", "shard"))
        .applyInArrow(
            search_tile, "query_id long, variant long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = quantise(read_corpus(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors)
