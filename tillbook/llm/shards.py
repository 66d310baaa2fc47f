"""Compute corpus-wide counts of each document's word n-grams without creating a row per occurrence.

The corpus is partitioned into shards of a few megabytes. Each shard pre-aggregates its fingerprints and sends them,
packed, to buckets covering equal hash ranges. Each bucket sums the counts and returns them to each shard in request
order. This limits skew: even an n-gram found in a third of all documents reaches its bucket only once per shard.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tillbook.llm.arrays import pack, find_run_offsets, unpack
from tillbook.llm.documents import document_key, sanitise_text
from tillbook.sources.scratch import materialize

SHARD_BYTES = 4 << 20
_ROW_BYTES = 64
_UINT32_MAX = np.iinfo(np.uint32).max


def occurrences(hashes: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Look up the corpus-wide count of each of a shard's `hashes` in the `totals` returned for that shard."""
    return totals[np.unique(hashes, return_inverse=True)[1]]


def _build_count_requests(
    shard_id: int, hashes: np.ndarray, checksums: np.ndarray, num_buckets: int
) -> pa.Table:
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    unique_indices = order[run_offsets[:-1]]
    bucket_ids = ((hashes[unique_indices] >> 32) * num_buckets >> 32).astype(np.int64)
    bucket_offsets = find_run_offsets(bucket_ids)
    return pa.table(
        {
            "shard": np.full(len(bucket_offsets) - 1, shard_id),
            "bucket": bucket_ids[bucket_offsets[:-1]],
            "checks": pack(checksums[unique_indices], bucket_offsets),
            "counts": pack(np.diff(run_offsets).astype(np.uint32), bucket_offsets),
        }
    )


def _aggregate_count_requests(asked: pa.Table) -> pa.Table:
    counts, offsets = unpack(asked["counts"], np.uint32)
    checksum_bytes, _ = unpack(asked["checks"], np.uint8)
    _, group_ids = np.unique(
        checksum_bytes.view(f"u{len(checksum_bytes) // len(counts)}"),
        return_inverse=True,
    )
    totals = np.minimum(np.bincount(group_ids, counts), _UINT32_MAX).astype(np.uint32)
    return asked.select(["shard", "bucket"]).append_column(
        "totals", pack(totals[group_ids], offsets)
    )


class ShardedCorpus:
    """A corpus partitioned into shards of about `shard_bytes`, each a table of `shard`, document `key` and `text`.

    Documents are hash-partitioned by id and text, so duplicate texts spread evenly and task retries are
    deterministic. All steps of a plan reuse the same shuffle, so each text is shuffled once. Rows with the same id
    and text are indistinguishable. If one row's duplicates would overflow a shard, all rows are assigned unique
    ids, materialised and partitioned by those ids instead.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        texts = docs.select(document_key().alias("key"), sanitise_text().alias("text"))
        row_sizes = texts.select(
            "key.*", (octet_length("text") + _ROW_BYTES).alias("bytes")
        )
        key_counts = row_sizes.groupBy(*row_sizes.columns).count()
        total_bytes, max_duplicate_bytes = key_counts.selectExpr(
            "nvl(sum(bytes * count), 0)", "nvl(max(bytes * (count - 1)), 0)"
        ).first()
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._number = max(math.ceil(total_bytes / shard_bytes), shuffle_partitions)
        partition_key = "key"
        if max_duplicate_bytes > shard_bytes:
            texts = materialize(
                texts.withColumn("number", monotonically_increasing_id())
            )
            partition_key = "number"
        shard_id = pmod(xxhash64(partition_key), self._number).alias("shard")
        self._shards = texts.select("key", "text", shard_id).groupBy("shard")

    def apply(
        self, function: Callable[..., pa.Table], schema: str, *count_dfs: DataFrame
    ) -> DataFrame:
        """Call `function` with each shard, followed by the shard's totals from each `count` result in `count_dfs`."""
        if not count_dfs:
            return self._shards.applyInArrow(lambda shard: function(shard), schema)
        steps = range(len(count_dfs))

        def apply_with_totals(shard: pa.Table, responses: pa.Table) -> pa.Table:
            sorted_responses = responses.sort_by("bucket")
            packed_totals = (
                sorted_responses.filter(pc.equal(sorted_responses["step"], step))[
                    "totals"
                ]
                for step in steps
            )
            return function(
                shard, *(unpack(totals, np.uint32)[0] for totals in packed_totals)
            )

        tagged_dfs = (
            df.withColumn("step", lit(step)) for step, df in enumerate(count_dfs)
        )
        totals_by_shard = reduce(DataFrame.unionByName, tagged_dfs).groupBy("shard")
        return self._shards.cogroup(totals_by_shard).applyInArrow(
            apply_with_totals, schema
        )

    def count(
        self,
        fingerprint_fn: Callable[..., tuple[np.ndarray, np.ndarray]],
        *count_dfs: DataFrame,
    ) -> DataFrame:
        """Count fingerprints across all shards, calling `fingerprint_fn` on each shard as `apply` would.

        `fingerprint_fn` returns a 64-bit hash and an unsigned checksum of any width for each occurrence. Within a
        shard, occurrences are matched by hash. Across shards, they are matched by hash bucket and checksum. A bucket
        holds about a million fingerprints at any corpus size, so collisions inflate one count in 4,000 with 32-bit
        checksums, and one in 10^13 with 64-bit checksums. Nothing is undercounted.
        """
        num_buckets = self._number

        def build_requests(shard: pa.Table, *totals: np.ndarray) -> pa.Table:
            return _build_count_requests(
                shard["shard"][0].as_py(), *fingerprint_fn(shard, *totals), num_buckets
            )

        requests = self.apply(
            build_requests,
            "shard long, bucket long, checks binary, counts binary",
            *count_dfs,
        )
        return requests.groupBy("bucket").applyInArrow(
            _aggregate_count_requests, "shard long, bucket long, totals binary"
        )
