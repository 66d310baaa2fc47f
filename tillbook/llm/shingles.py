"""Build each document's set of word shingles, ordered by ascending document frequency."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets, find_run_offsets
from tillbook.llm.shards import ShardedCorpus, occurrences
from tillbook.llm.words import Words, pair_hashes, sequence_hashes

_SHINGLE_SET_SCHEMA = "key struct<doc_id:long,text_hash:long>, size long, node binary, prefix array<long>, tokens binary"


def _shingle_sets(shard: pa.Table, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words(pc.ascii_lower(shard["text"]))
    hashes = words.hashes()
    offsets = words.bounds.tolist()
    shingles = sequence_hashes(hashes, width)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return pair_hashes(
                sequence_hashes(hashes[start:end], end - start), end - start
            )
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[find_run_offsets(sorted_shingles)[:-1]]

    return list(map(get_text_shingles, offsets, offsets[1:]))


def _order_shard_sets(
    shard: pa.Table, totals: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    sets = _shingle_sets(shard, width)
    sizes = [len(shingles) for shingles in sets]
    frequencies = np.split(
        occurrences(np.concatenate(sets), totals), lengths_to_offsets(sizes)[1:-1]
    )

    def encode_set(shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        is_shared = doc_freqs > 1
        prefix_length = (
            np.count_nonzero(is_shared)
            - max(math.ceil(threshold * len(shingles)), 1)
            + 1
        )
        if prefix_length <= 0:
            return None, None, None
        freq_buckets = (2 * np.log2(doc_freqs[is_shared])).astype(np.int64)
        tokens = np.sort(
            freq_buckets << 57 | (shingles[is_shared] >> 7).astype(np.int64)
        )
        return (
            xxhash.xxh3_128_digest(shingles),
            tokens[:prefix_length],
            tokens.tobytes(),
        )

    columns = zip(*map(encode_set, sets, frequencies))
    node, prefix, tokens = map(
        pa.array, columns, (pa.binary(), pa.list_(pa.int64()), pa.binary())
    )
    key = shard["key"].cast(pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}))
    return pa.table(
        {"key": key, "size": sizes, "node": node, "prefix": prefix, "tokens": tokens}
    )


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `key` of each row of `docs` and the `size` of its set of `width`-word shingles.

    Most sets share too few shingles with the corpus to reach `threshold` with any other set, and their remaining
    columns are null. The rest also get a `node` id, which is the same for identical sets, their packed shared
    `tokens`, and the `prefix` of those tokens that any similar set must overlap. A token is a shingle's
    document frequency bucket, floor(2 * log2(frequency)), followed by 57 bits of its hash.
    """

    def compute_fingerprints(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = np.concatenate(_shingle_sets(shard, width))
        return shingles, shingles.astype(np.uint32)

    shards = ShardedCorpus(docs)
    frequencies = shards.count(compute_fingerprints)
    return shards.apply(
        lambda shard, totals: _order_shard_sets(shard, totals, width, threshold),
        _SHINGLE_SET_SCHEMA,
        frequencies,
    )
