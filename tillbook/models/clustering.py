"""Group customers into segments with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

from tillbook.analytics.customers import compute_customer_metrics
from tillbook.concurrency import concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

POINTS_PER_TASK = 250_000

_RFM_COLUMNS = ("recency_days", "invoice_count", "gross_revenue")


def with_clusters(
    df: DataFrame,
    key: str,
    features: Column,
    num_clusters: int,
    starts: int,
    max_steps: int,
    tolerance: float,
) -> DataFrame:
    """Add a `cluster` column from the best of `starts` k-means runs on the numeric array `features`.

    Initial centroids depend on row order, so rows are partitioned and sorted by their unique `key` to make
    the result deterministic.
    """
    row_count = df.count()
    if not row_count:
        return df.withColumn("cluster", lit(0))
    sorted_df = df.repartition(
        1 + row_count // POINTS_PER_TASK, key
    ).sortWithinPartitions(key)
    points = sorted_df.withColumn("features", array_to_vector(features))
    # Use the row solver: the block solver fails when there are fewer distinct points than clusters.
    fit_tasks = [
        partial(
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=max_steps,
                tol=tolerance,
                solver="row",
            ).fit,
            points,
        )
        for seed in range(starts)
    ]
    best_model = min(
        concurrently(df.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.setPredictionCol("cluster").transform(points).drop("features")


def segment_by_behaviour(sales: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster known customers on log-transformed, standardised recency, frequency and monetary (RFM) features."""
    customers = materialize(compute_customer_metrics(sales))
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    stats = customers.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled = [
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return with_clusters(
        customers,
        "customer_id",
        array(*scaled),
        num_clusters,
        starts=3,
        max_steps=100,
        tolerance=0.005,
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group known customers into five behavioural segments."""
    return segment_by_behaviour(read_table(spark, data_dir, "dw_sales"))
