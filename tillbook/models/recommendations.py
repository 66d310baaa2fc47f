"""Recommend products using segment-based collaborative filtering.

Matrix factorisation learns latent factors for each customer, and k-means clusters them into segments. A
product's score for a customer is the share of their segment that bought it. Each segment therefore needs only
one ranking, and each customer's exact top candidates are found without scoring every customer-product pair.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    transform,
    when,
)

from tillbook.concurrency import concurrently
from tillbook.models.clustering import with_clusters
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.dedup import top_n_per_key
from tillbook.operators.joins import (
    ROWS_PER_BLOCK,
    salt_bucket_count,
    explode_salts,
    lookup,
    repartition_by_keys,
)
from tillbook.operators.ordered import cut_into_slices, running_by_key, running_sums
from tillbook.schemas import TIME
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

PURCHASES_PER_BLOCK = 500_000
# About 40 MB packed. Each iteration shuffles a customer's factors to every block containing one of their products.
PURCHASES_PER_PRODUCT_BLOCK = 5_000_000
# Cluster id of the global popularity ranking, the fallback for customers who exhaust their segment's ranking.
_GLOBAL_CLUSTER = -1


@dataclass(frozen=True)
class RecommenderConfig:
    """Recommender hyperparameters, all independent of data volume.

    ALS fits `dimensions` latent factors in `passes` iterations. K-means groups customers into `segments`
    clusters, stopping once no centroid moves by `tolerance` or after `max_steps` iterations. More segments
    give more personalised recommendations, as long as each still has a few dozen customers.
    """

    dimensions: int = 16
    passes: int = 10
    segments: int = 32
    tolerance: float = 0.01
    max_steps: int = 100


def _build_als(model: RecommenderConfig, purchase_count: int) -> ALS:
    """Build an ALS estimator with bounded block sizes.

    Factor initialisation depends on the user blocks, so their count must not depend on the Spark cluster.
    Item blocks only affect how often factors are shuffled, so a few large blocks are used.
    """
    als = ALS(
        rank=model.dimensions,
        maxIter=model.passes,
        implicitPrefs=True,
        alpha=5.0,
        seed=0,
    )
    als.setNumUserBlocks(1 + purchase_count // PURCHASES_PER_BLOCK)
    return als.setNumItemBlocks(1 + purchase_count // PURCHASES_PER_PRODUCT_BLOCK)


def _cluster_user_factors(
    purchases: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    model: RecommenderConfig,
) -> DataFrame:
    """Add a `cluster` column to `customers` by running k-means on their L2-normalised ALS factors."""
    if purchases.isEmpty():
        return customers.withColumn("cluster", lit(0))
    spark = purchases.sparkSession
    users, items = concurrently(
        spark,
        [
            lambda: running_sums(customers, ["customer_id"], {"user": lit(1)}),
            lambda: running_sums(products, ["product_code"], {"item": lit(1)}),
        ],
    )
    indexed = lookup(lookup(purchases, users, ["customer_id"]), items, ["product_code"])
    ratings = materialize(
        indexed.select("user", "item", log1p("lines").alias("rating"))
    )
    user_factors = _build_als(model, ratings.count()).fit(ratings).userFactors
    norm = sqrt(aggregate("features", lit(1e-12), lambda acc, x: acc + x * x))
    unit_vector = transform("features", lambda x: x / col("length")).alias("taste")
    normalised = materialize(
        user_factors.withColumn("length", norm).select(
            col("id").alias("user"), unit_vector
        )
    )
    clustered = with_clusters(
        normalised,
        "user",
        col("taste"),
        model.segments,
        1,
        model.max_steps,
        model.tolerance,
    )
    return users.join(clustered, "user").select(*customers.columns, "cluster")


def _rank_products_by_segment(
    purchases: DataFrame,
    customer_segments: DataFrame,
    products: DataFrame,
    customer_count: int,
) -> DataFrame:
    """Rank each segment's products (`place`) by `votes`: buyer count plus global popularity as a tie-breaker."""
    segment_counts = (
        lookup(purchases, customer_segments, ["customer_id"])
        .groupBy("cluster", "product_code")
        .count()
    )
    fallback = products.select(
        lit(_GLOBAL_CLUSTER).alias("cluster"), "product_code", lit(0).alias("count")
    )
    scored = lookup(
        segment_counts.unionByName(fallback), products, ["product_code"]
    ).select(
        "cluster",
        "product_code",
        (col("count") + col("buyers") / (customer_count + 1)).alias("votes"),
    )
    order_by = [desc("votes"), asc("product_code")]
    sliced = cut_into_slices(scored, ["cluster"], order_by)
    return running_by_key(sliced, ["cluster"], order_by, {"place": (F.sum, lit(1))})


def _generate_candidates(
    customer_segments: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return the `cluster` and `place` of every ranked product that could be in each customer's `top_n`."""
    segment_sizes = customer_segments.groupBy("cluster").agg(
        count("*").alias("segment_size")
    )
    ranking_lengths = rankings.groupBy("cluster").agg(F.max("place").alias("ranked"))
    # Ranks up to this cutoff always include the customer's best `top_n` unpurchased products.
    max_rank = col("bought") + top_n
    segment_only = array("cluster")
    with_fallback = array("cluster", lit(_GLOBAL_CLUSTER))
    # Generate ranks in salted blocks to spread large customers across tasks and avoid skew.
    blocks = (
        lookup(
            customer_segments,
            segment_sizes.join(ranking_lengths, "cluster"),
            ["cluster"],
        )
        .withColumn(
            "cluster",
            explode(
                when(max_rank > col("ranked"), with_fallback).otherwise(segment_only)
            ),
        )
        .withColumn("blocks", salt_bucket_count(max_rank))
        .withColumn("block", explode_salts())
    )
    block_offset = col("block").cast("bigint") * ROWS_PER_BLOCK
    ranks = sequence(block_offset + 1, least(block_offset + ROWS_PER_BLOCK, max_rank))
    return repartition_by_keys(blocks, "customer_id", "block").withColumn(
        "place", explode(ranks)
    )


def recommend(
    sales: DataFrame, top_n: int = 10, model: RecommenderConfig = RecommenderConfig()
) -> DataFrame:
    """Return the `top_n` highest-scoring unpurchased products for each known customer in `sales`."""
    by_customer_product = filter_known_customers(sales).groupBy(
        "customer_id", "product_code"
    )
    purchases = materialize(by_customer_product.agg(count("*").alias("lines")))
    customers = purchases.groupBy("customer_id").agg(count("*").alias("bought"))
    products = purchases.groupBy("product_code").agg(count("*").alias("buyers"))
    customer_count = customers.count()
    customer_segments = materialize(
        _cluster_user_factors(purchases, customers, products, model)
    )
    rankings = materialize(
        _rank_products_by_segment(
            purchases, customer_segments, products, customer_count
        )
    )
    candidates = (
        lookup(
            _generate_candidates(customer_segments, rankings, top_n),
            rankings,
            ["cluster", "place"],
            "inner",
        )
        .join(purchases, ["customer_id", "product_code"], "left_anti")
        .groupBy("customer_id", "product_code")
        .agg(F.max(col("votes") / (col("segment_size") + 1)).alias("score"))
    )
    recommendations = top_n_per_key(
        candidates, ["customer_id"], [desc("score"), "product_code"], top_n
    )
    return recommendations.select("customer_id", "rank_no", "product_code", "score")


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2023, 10, 1),
    model: RecommenderConfig = RecommenderConfig(),
) -> DataFrame:
    """Recommend ten unpurchased products to each known customer, using only sales prior to `before`."""
    sales = read_table(spark, data_dir, "dw_sales")
    return recommend(
        sales.filter(col("invoice_date_utc") < lit(before).cast(TIME)), model=model
    )
