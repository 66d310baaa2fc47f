"""Product centrality in the co-purchase graph.

Edges are weighted by the number of invoices containing both products, but are never materialized. Each
iteration aggregates from products to invoices and back, so the cost scales with the number of sale lines.
Invoices are partitioned once into cached tiles, so an iteration shuffles one value per product and tile
rather than the lines. Invoices too large for a tile use adjacency lists of bounded length instead.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from tillbook.analytics.baskets import Baskets
from tillbook.concurrency import concurrently
from tillbook.operators.joins import (
    salt_bucket_count,
    lookup,
    hash_salt,
    salted_join,
    repartition_by_keys,
)
from tillbook.sources.scratch import make_rolling_materializer, materialize
from tillbook.sources.tables import read_table

# Invoices up to this size are never part of a product's `core`: their bitmaps are cheap to replicate per product.
SMALL_INVOICE = 1_024
# Products on more invoices than this are hot keys, so their bitmaps are merged across many tasks.
HOT_SUPPORT = 20_000
MAX_LINES_PER_TILE = 4_000_000
# Smaller inputs use smaller tiles, down to this size, to keep all CPU cores busy.
MIN_LINES_PER_TILE = 250_000
# Invoices above this size would skew the tiles.
GIANT_INVOICE = 50_000

# Sums product contributions (`amount`) per invoice and returns partial sums of those totals for each product.
RankAggregator = Callable[[DataFrame], DataFrame]


def _build_invoice_bitmaps(items: DataFrame) -> DataFrame:
    """Encode each invoice's products as arrays of `word` indexes and `bits`. Large bitmaps span several rows."""
    indexed_items = items.withColumns(
        {"word": shiftright("product", 6), "blocks": salt_bucket_count(col("size"))}
    )
    bits = expr("bit_or(shiftleft(1L, int(product & 63)))").alias("bits")
    bitmaps = (
        indexed_items.select("invoice", hash_salt("word").alias("block"), "product")
        .repartition("invoice", "block")
        .groupBy("invoice", "block", shiftright("product", 6).alias("word"))
        .agg(bits)
        .groupBy("invoice", "block")
        .agg(collect_list(struct("word", "bits")).alias("words"))
    )
    return materialize(bitmaps.select("invoice", "words.word", "words.bits"))


def _merge_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Merge bitmaps from `_build_invoice_bitmaps` with a bitwise OR, grouped by `keys` and `word`."""
    words = bitmaps.select(*keys, inline(arrays_zip("word", "bits")))
    return words.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return each product's degree: the exact number of other products that share an invoice with it.

    Invoices are encoded as bitmaps with 64 products per word. A product's `core` is its largest invoice and
    those of comparable size, excluding small invoices. Core bitmaps are OR-ed once for all products with the same
    core, so the cost of very large invoices is linear rather than quadratic. Only the remaining invoices are
    merged per product: their bitmaps are shuffled as arrays and exploded in the task that counts them.
    """
    is_small = col("size") <= SMALL_INVOICE
    large_invoice_items = baskets.items.filter(~is_small)
    largest_invoices = large_invoice_items.groupBy("product").agg(
        F.max(struct("size", "invoice")).alias("largest")
    )
    is_core = (col("invoice") == col("largest.invoice")) | (
        F.pow("size", 2) > 64 * col("largest.size")
    )
    with_largest = lookup(large_invoice_items, largest_invoices, ["product"])
    flagged_items = materialize(
        with_largest.select("invoice", "product", is_core.alias("is_core"))
    )
    core_items = flagged_items.filter("is_core")
    core_hash = array(*(bit_xor(xxhash64(lit(seed), "invoice")) for seed in range(2)))
    product_cores = materialize(
        core_items.groupBy("product").agg(core_hash.alias("core"))
    )

    bitmaps = _build_invoice_bitmaps(baskets.items)
    representative_items = core_items.join(
        product_cores.groupBy("core").agg(F.min("product").alias("product")), "product"
    )
    core_bitmaps = materialize(
        _merge_bitmaps(
            salted_join(representative_items, bitmaps, ["invoice"], "product"), "core"
        )
    )
    core_sizes = core_bitmaps.groupBy("core").agg(
        F.sum(bit_count("bits")).alias("found")
    )

    non_core_items = (
        baskets.items.filter(is_small)
        .drop("size")
        .unionByName(flagged_items.filter("NOT is_core").drop("is_core"))
    )
    with_bitmaps = salted_join(
        lookup(non_core_items, product_cores, ["product"]),
        bitmaps,
        ["invoice"],
        "product",
    )
    (min_hot_id,) = (
        baskets.products.filter(col("support") > HOT_SUPPORT)
        .agg(F.min("product"))
        .first()
    )
    is_hot = lit(False) if min_hot_id is None else col("product") >= min_hot_id
    splits = repartition_by_keys(
        with_bitmaps.filter(~is_hot), "product"
    ), with_bitmaps.filter(is_hot)
    non_core_bitmaps = reduce(
        DataFrame.union, (_merge_bitmaps(split, "product", "core") for split in splits)
    )
    with_core_bits = lookup(
        non_core_bitmaps.dropna(subset="core"),
        core_bitmaps.withColumnRenamed("bits", "known"),
        ["core", "word"],
    )
    partial_counts = (
        non_core_bitmaps.filter(isnull("core"))
        .select("product", bit_count("bits").alias("found"))
        .unionByName(
            with_core_bits.selectExpr(
                "product", "bit_count(bits & ~coalesce(known, 0)) AS found"
            )
        )
        .unionByName(
            lookup(product_cores, core_sizes, ["core"]).select("product", "found")
        )
    )
    return partial_counts.groupBy("product").agg(
        (F.sum("found") - 1).alias("neighbours")
    )


def _build_adjacency_lists(items: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Collect the `dst_col` values for each `src_col`, splitting long lists across several rows."""
    bucket_counts = items.groupBy(src_col).agg(
        salt_bucket_count(count("*")).alias("blocks")
    )
    adjacency_lists = (
        lookup(items, bucket_counts, [src_col])
        .groupBy(src_col, hash_salt(dst_col))
        .agg(collect_list(dst_col).alias(dst_col))
    )
    return materialize(adjacency_lists.select(src_col, dst_col))


def _propagate_amounts(amounts: DataFrame, adjacency_lists: DataFrame) -> DataFrame:
    """Sum the source nodes' `amount` per destination node, using lists from `_build_adjacency_lists`."""
    src_col, dst_col = adjacency_lists.columns
    contributions = lookup(
        adjacency_lists, amounts.select(src_col, "amount"), [src_col]
    ).select(explode(dst_col).alias(dst_col), "amount")
    return contributions.groupBy(dst_col).agg(F.sum("amount").alias("amount"))


def _aggregate_via_lists(
    by_product: DataFrame, by_invoice: DataFrame, offers: DataFrame
) -> DataFrame:
    return _propagate_amounts(_propagate_amounts(offers, by_product), by_invoice)


def _choose_tile_count(items: DataFrame) -> int:
    line_count = items.count()
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    # Use at least two tiles, because Spark would reshuffle a single partition for every join.
    return max(
        2,
        1 + line_count // MAX_LINES_PER_TILE,
        min(parallelism, 1 + line_count // MIN_LINES_PER_TILE),
    )


@contextmanager
def _partition_by_tile(items: DataFrame, tiles: int) -> Iterator[DataFrame]:
    """Yield the lines with a `tile` assigned by invoice hash, cached with one partition per tile."""
    tile = pmod(xxhash64("invoice"), lit(tiles)).cast("int")
    lines = (
        items.select(tile.alias("tile"), "invoice", "product")
        .repartitionById(tiles, "tile")
        .cache()
    )
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        lines.count()
        yield lines
    finally:
        lines.unpersist()


def _aggregate_via_tiles(lines: DataFrame, tiles: int, offers: DataFrame) -> DataFrame:
    """Replicate each product's contribution to its `tiles` and return invoice totals using co-partitioned joins."""
    tile_contributions = offers.select(
        explode("tiles").alias("tile"), "product", "amount"
    ).repartitionById(tiles, "tile")
    line_contributions = lines.join(
        tile_contributions.hint("shuffle_hash"), ["tile", "product"]
    )
    invoice_totals = line_contributions.groupBy("tile", "invoice").agg(
        F.sum("amount").alias("amount")
    )
    return lines.join(invoice_totals.hint("shuffle_hash"), ["tile", "invoice"]).select(
        "product", "amount"
    )


def _page_rank_step(
    ranks: DataFrame, aggregators: Sequence[RankAggregator], damping: float
) -> DataFrame:
    """Run one PageRank iteration and store the result in `next_rank`.

    Each product contributes rank / weight to its invoices and receives their totals minus its own contributions.
    """
    contributions = ranks.withColumn("offer", try_divide("rank", "weight"))
    partial_sums = (
        aggregate(contributions.withColumnRenamed("offer", "amount"))
        for aggregate in aggregators
    )
    product_totals = (
        reduce(DataFrame.unionByName, partial_sums)
        .groupBy("product")
        .agg(F.sum("amount").alias("amount"))
    )
    incoming_rank = coalesce(col("amount") - col("shares") * col("offer"), lit(0.0))
    return contributions.join(product_totals, "product", "left").withColumn(
        "next_rank", 1 + damping * incoming_rank
    )


def page_rank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 0.0005
) -> DataFrame:
    """Compute each product's weighted PageRank `score` to within a relative `tolerance` of the exact solution.

    Solves rank = 1 + damping * (incoming rank), which is proportional to the score even when some products
    have no neighbours. On this scale, if an iteration changes no rank by more than t, the relative error of
    every rank is at most t.

    Plain iteration converges quickly on well-mixed graphs but slowly on stars and chains. When convergence is
    slow, momentum is added using the second-order Richardson method, whose convergence rate holds on any graph.
    """
    is_multi_item = col("size") > 1
    is_oversized = col("size") > GIANT_INVOICE
    weight_aggs = F.sum(col("size") - 1).alias("weight"), count_if(is_multi_item).alias(
        "shares"
    )
    regular_items = baskets.items.filter(is_multi_item & ~is_oversized)
    oversized_items = baskets.items.filter(is_oversized)
    tile_count = _choose_tile_count(regular_items)
    with _partition_by_tile(regular_items, tile_count) as lines:
        aggregators = [partial(_aggregate_via_tiles, lines, tile_count)]
        if not oversized_items.isEmpty():
            adjacency_lists = _build_adjacency_lists(
                oversized_items, "product", "invoice"
            ), _build_adjacency_lists(oversized_items, "invoice", "product")
            aggregators.append(partial(_aggregate_via_lists, *adjacency_lists))
        product_tiles = lines.groupBy("product").agg(
            sort_array(collect_set("tile")).alias("tiles")
        )
        weights = materialize(
            baskets.items.groupBy("product")
            .agg(*weight_aggs)
            .join(product_tiles, "product", "left")
        )
        return _iterate_until_converged(weights, aggregators, damping, tolerance)


def _iterate_until_converged(
    weights: DataFrame,
    aggregators: Sequence[RankAggregator],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until no rank changes by more than `tolerance`, then return each product's `score`."""
    graph_stats = weights.agg(count("*"), count_if(col("weight") > 0), F.sum("weight"))
    product_count, connected_count, total_weight = graph_stats.first()
    propagated_rank = connected_count * damping / (1 - damping)
    initial_rank = 1 + col("weight") * (propagated_rank / (total_weight or 1))
    ranks = weights.withColumns(
        dict.fromkeys(["last_rank", "rank", "next_rank"], initial_rank)
    )

    optimal_momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    momentum = 0.0
    residual = math.inf if connected_count else 0.0
    last_rank = col("last_rank")
    rank = col("rank")
    next_rank = col("next_rank")
    materialize_latest = make_rolling_materializer()
    while residual > tolerance:
        updated_ranks = _page_rank_step(ranks, aggregators, damping).withColumns(
            {"last_rank": rank, "rank": next_rank + momentum * (next_rank - last_rank)}
        )
        ranks = materialize_latest(updated_ranks.select(*ranks.columns))
        previous_residual, (residual,) = (
            residual,
            ranks.agg(F.max(F.abs(next_rank - last_rank))).first(),
        )
        if residual > previous_residual * math.sqrt(optimal_momentum):
            momentum = optimal_momentum
    return ranks.select(
        "product",
        try_divide(next_rank, lit(product_count + propagated_rank)).alias("score"),
    )


def compute_product_centrality(sales: DataFrame) -> DataFrame:
    """Compute the degree (`neighbours`) and PageRank `score` of each product code sold. Scores sum to 1."""
    baskets = Baskets.of(sales)
    neighbour_counts, scores = concurrently(
        sales.sparkSession,
        [lambda: materialize(count_neighbours(baskets)), lambda: page_rank(baskets)],
    )
    product_metrics = baskets.products.join(neighbour_counts, "product").join(
        scores, "product"
    )
    return product_metrics.select("product_code", "neighbours", "score")


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return compute_product_centrality(read_table(spark, data_dir, "dw_sales"))
