"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillbook.sources.scratch import materialize

ROWS_PER_BLOCK = 256


def lookup(
    rows: DataFrame, values: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `values` to `rows` on `keys` using null-safe equality.

    There is no broadcast hint, so Spark broadcasts only a side it measures to be small. Otherwise
    adaptive query execution splits skewed partitions across tasks, but only if both sides come directly
    from a shuffle. A plain join on the keys that `values` was just grouped by reuses that aggregation's
    partitioning and is never split. Null-safe keys force a new shuffle on both sides.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(values.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` whose `keys` occur in `other`. Handles skew on either side."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def with_category(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's product category, or null if the product code is not in the catalog."""
    return lookup(rows, products.select("product_code", "category"), ["product_code"])


def salt_bucket_count(group_size: Column) -> Column:
    """Return the number of salt buckets for a group, at about `ROWS_PER_BLOCK` rows each."""
    return ceil(group_size / ROWS_PER_BLOCK).cast("int")


def hash_salt(id_column: str) -> Column:
    """Return a row's salt: the hash of its id modulo the bucket count in `blocks`."""
    return pmod(xxhash64(id_column), "blocks").cast("int")


def explode_salts() -> Column:
    """Replicate a row once for each salt from 0 to `blocks` - 1."""
    return explode(sequence(lit(0), col("blocks") - 1))


def repartition_by_keys(rows: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition by `keys` across all cores, for stages that are compute-heavy relative to their input size."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(max(num_partitions, min_tasks), *keys)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str
) -> DataFrame:
    """Join many-to-many on `keys`, salting the left side to spread large groups across tasks.

    Group sizes are counted on the left side. Large groups are split into salt buckets by a hash of
    `left_id`, and the matching right rows are replicated to each bucket.
    """
    bucket_counts = left.groupBy(*keys).agg(
        salt_bucket_count(count("*")).alias("blocks")
    )
    skewed_keys = materialize(bucket_counts.filter(col("blocks") > 1))

    def salt_and_repartition(rows: DataFrame, salt: Column) -> DataFrame:
        with_counts = lookup(rows, skewed_keys, keys).fillna(1, "blocks")
        return repartition_by_keys(
            with_counts.withColumn("block", salt).drop("blocks"), *keys, "block"
        )

    replicated_right = salt_and_repartition(right, explode_salts()).hint("merge")
    return (
        salt_and_repartition(left, hash_salt(left_id))
        .join(replicated_right, [*keys, "block"])
        .drop("block")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Join many-to-many on `keys`, salting both sides to spread large groups across tasks.

    Both sides must have their group's bucket count in `blocks`. Each side is split into salt buckets by a
    hash of its id, and every pair of left and right buckets (a tile) is joined separately.
    """
    tile_keys = [*keys, "blocks", "left_block", "right_block"]
    left_tiles = left.withColumn("left_block", hash_salt(left_id)).withColumn(
        "right_block", explode_salts()
    )
    right_tiles = right.withColumn("right_block", hash_salt(right_id)).withColumn(
        "left_block", explode_salts()
    )
    joined = repartition_by_keys(left_tiles, *tile_keys).join(
        repartition_by_keys(right_tiles, *tile_keys).hint("merge"), tile_keys
    )
    return joined.drop("left_block", "right_block")
