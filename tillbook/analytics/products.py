"""Product revenue and pricing analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tillbook.functions.dates import day_of
from tillbook.operators.dedup import first_per_key
from tillbook.operators.joins import with_category
from tillbook.operators.ordered import running_sums
from tillbook.schemas import TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, read_tables


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by gross revenue and classify each by the cumulative share of higher-ranked products."""
    revenue = materialize(
        sales.groupBy("product_code").agg(F.sum("gross_revenue").alias("gross_revenue"))
    )
    ranked = running_sums(
        revenue,
        [desc("gross_revenue"), asc("product_code")],
        {"rank_no": lit(1), "cumulative_revenue": col("gross_revenue")},
    )
    total = revenue.agg(F.sum("gross_revenue")).scalar()
    cumulative = col("cumulative_revenue")
    preceding = (cumulative - col("gross_revenue")) * 100
    abc_class = (
        when(preceding < total * a_percent, "A")
        .when(preceding < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumns(
        {"cumulative_revenue": cumulative.cast(TOTAL), "abc_class": abc_class}
    )


def compute_price_periods(sales: DataFrame) -> DataFrame:
    """Group each product's consecutive selling days with the same modal price into periods.

    Sales are first aggregated to one row per product and day, so the number of days bounds each window partition.
    """
    counts = sales.groupBy("product_code", day_of().alias("day"), "unit_price").count()
    product_window = Window.partitionBy("product_code").orderBy("day")
    price_changed = ~col("unit_price").eqNullSafe(col("price_before"))
    return (
        first_per_key(counts, ["product_code", "day"], [desc("count"), "unit_price"])
        .withColumn("price_before", lag("unit_price").over(product_window))
        .withColumn(
            "first_day", F.max(when(price_changed, col("day"))).over(product_window)
        )
        .groupBy("product_code", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            F.min("unit_price").alias("unit_price"),
            count("*").alias("selling_days"),
            F.max(when(price_changed, col("price_before"))).alias("previous_price"),
        )
    )


def estimate_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit the least-squares slope of log quantity on log price per category, mean-centring both per product.

    The centred sums equal a product's variance and covariance times its row count, so a single pass is enough.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    has_price_variation = col("varied")
    product_stats = (
        sales.filter((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_code")
        .agg(
            count("*").alias("lines"),
            (F.min("unit_price") < F.max("unit_price")).alias("varied"),
            regr_sxy(log_quantity, log_price).alias("xy"),
            regr_sxx(log_quantity, log_price).alias("xx"),
        )
    )
    sum_xy, sum_xx = (
        F.sum(when(has_price_variation, col(name))) for name in ("xy", "xx")
    )
    return (
        with_category(product_stats, products)
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            count_if(has_price_variation).alias("varied_products"),
            try_divide(sum_xy, sum_xx).alias("elasticity"),
        )
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return assign_abc_classes(read_table(spark, data_dir, "dw_sales"))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price history from its sales."""
    return compute_price_periods(read_table(spark, data_dir, "dw_sales"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of sale line quantity per category."""
    return estimate_elasticities(
        *read_tables(spark, data_dir, "dw_sales", "dw_products")
    )
