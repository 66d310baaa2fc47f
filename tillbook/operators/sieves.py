"""Bloom filters that avoid shuffling rows whose keys cannot match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillbook.operators.joins import lookup

# Maximum rows in a Bloom filter, about 40 MB when broadcast. More keys only raise the false positive rate.
SIEVE_WORDS = 1 << 20


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at `bit_index` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), bit_index.bitwiseAND(63).cast("int")
    )


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    mask1, mask2, mask3 = (
        bit_mask(shiftright(key_hash, shift)) for shift in (46, 52, 58)
    )
    return pmod(key_hash, lit(SIEVE_WORDS)), mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def _build_bloom_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    word_index, mask = _bloom_word_and_mask(key_hash)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))


def build_duplicate_key_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of the duplicate keys in `rows`. Only key hashes are shuffled."""
    counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).count()
    return _build_bloom_filter(counts.filter(col("count") > 1), col("key_hash"))


def split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches. Rows with equal keys stay together."""
    word_index, mask = _bloom_word_and_mask(xxhash64(*keys))
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def sparse_lookup(rows: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run `lookup` with a Bloom filter so that definite non-matches skip the shuffle.

    Intended for joins with a low match rate. `rows` is scanned twice, so it should be materialized.
    """
    if any(rows.schema[key].dataType != values.schema[key].dataType for key in keys):
        # Skip the Bloom filter: equal keys of different types hash differently.
        return lookup(rows, values, keys)
    candidates, unmatched = split_by_bloom_filter(
        rows, _build_bloom_filter(values, xxhash64(*keys)), keys
    )
    return lookup(candidates, values, keys).unionByName(
        unmatched, allowMissingColumns=True
    )
