"""The eight standard business reports, and the job that writes them all.

Column names and labels are in Spanish because report consumers expect them. Descending sorts put
nulls first, and ties are broken by ascending group key.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    lit,
    row_number,
    when,
)

from tillbook.concurrency import concurrently
from tillbook.functions.dates import month_of
from tillbook.functions.numbers import rounded_ratio
from tillbook.plans.transform import storable_sales
from tillbook.reports.return_rates import (
    fanout_amounts,
    rates_by_category,
    rates_by_product,
    sales_by_product,
    with_return_totals,
)
from tillbook.schemas import AMOUNT, TIME, UNKNOWN
from tillbook.sources.scratch import new_scratch_path, short_lived, write_dataset
from tillbook.sources.tables import read_table, read_tables, unify_feeds

TOP_N = 10


def _descending_order(measure: str, key: str) -> list[Column]:
    return [desc_nulls_first(measure), asc_nulls_last(key)]


def _ticket_stats_by(sales: DataFrame, group_key: Column | str) -> DataFrame:
    mean_revenue = rounded_ratio(F.sum("gross_revenue"), count("*"), 2).cast(AMOUNT)
    return sales.groupBy(group_key).agg(
        count("*").alias("num_transacciones"),
        mean_revenue.alias("ticket_promedio"),
        F.sum("gross_revenue").alias("revenue_total"),
    )


def net_revenue_by_month(sales: DataFrame) -> DataFrame:
    """Sum net revenue per UTC month, in chronological order."""
    month = month_of().cast(TIME).alias("mes")
    return (
        sales.groupBy(month)
        .agg(F.sum("net_revenue").alias("ventas_netas"))
        .orderBy("mes")
    )


def ticket_stats_by_country(sales: DataFrame) -> DataFrame:
    """Compute the count and mean value of sale lines (not invoices) per country, by descending count."""
    ticket_stats = _ticket_stats_by(sales, "country").drop("revenue_total")
    return ticket_stats.orderBy(_descending_order("num_transacciones", "country"))


def ticket_stats_by_segment(sales: DataFrame) -> DataFrame:
    """Compute sale line statistics for guests and identified customers. Only the exact id 'UNKNOWN' is a guest."""
    segment = when(col("customer_id") == UNKNOWN, "sin_identificar").otherwise(
        "identificado"
    )
    return _ticket_stats_by(sales, segment.alias("segmento"))


def count_distinct_products(df: DataFrame) -> DataFrame:
    """Return the exact count of distinct product codes."""
    return df.agg(count_distinct("product_code").alias("total_codigos_unicos"))


def top_by_net_revenue(product_sales: DataFrame) -> DataFrame:
    """Return the `TOP_N` products by net revenue."""
    revenue = product_sales.select("product_code", col("net").alias("revenue_neto"))
    return revenue.orderBy(_descending_order("revenue_neto", "product_code")).limit(
        TOP_N
    )


def top_by_return_rate(amounts: DataFrame) -> DataFrame:
    """Return the `TOP_N` products by rounded ratio of returned value to gross revenue."""
    return (
        rates_by_product(amounts)
        .orderBy(_descending_order("tasa_devolucion", "product_code"))
        .limit(TOP_N)
    )


def sort_by_revenue(category_rates: DataFrame) -> DataFrame:
    """Sort category rates by descending gross revenue."""
    return category_rates.orderBy(_descending_order("revenue_bruto", "category"))


def rank_by_return_rate(category_rates: DataFrame) -> DataFrame:
    """Rank categories by descending return percentage. There are few, so an unpartitioned window is safe."""
    rank_no = row_number().over(
        Window.orderBy(_descending_order("pct_devolucion", "category"))
    )
    return category_rates.select(rank_no.alias("rank_no"), "*").orderBy("rank_no")


def write_reports(
    sales: DataFrame, returns: DataFrame, products: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite each report at `output_dir/<name>`, and return the reports read back, keyed by name.

    Five of the eight reuse a single per-product aggregation of sales and returns.
    """
    with short_lived(sales.sparkSession) as materialize_temp:
        product_totals = materialize_temp(
            with_return_totals(sales_by_product(sales), returns)
        )
        amounts = fanout_amounts(product_totals)
        category_rates = rates_by_category(amounts, products)
        builders = {
            "monthly_net_revenue": lambda: net_revenue_by_month(sales),
            "category_revenue_returns": lambda: sort_by_revenue(category_rates),
            "top_products_net": lambda: top_by_net_revenue(product_totals),
            "top_products_return_rate": lambda: top_by_return_rate(amounts),
            "country_ticket": lambda: ticket_stats_by_country(sales),
            "customer_segments": lambda: ticket_stats_by_segment(sales),
            "distinct_products": lambda: count_distinct_products(product_totals),
            "worst_categories": lambda: rank_by_return_rate(category_rates),
        }

        def write_report(name: str) -> DataFrame:
            return write_dataset(builders[name](), f"{output_dir}/{name}")

        reports = concurrently(
            sales.sparkSession, [partial(write_report, name) for name in builders]
        )
    return dict(zip(builders, reports))


def _fanout_product_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    sales, returns = read_tables(spark, data_dir, "dw_sales", "dw_returns")
    return fanout_amounts(with_return_totals(sales_by_product(sales), returns))


def _fanout_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_by_category(
        _fanout_product_amounts(spark, data_dir),
        read_table(spark, data_dir, "dw_products"),
    )


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored net revenue per month."""
    return net_revenue_by_month(read_table(spark, data_dir, "dw_sales"))


def feeds_to_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report net revenue per month directly from the raw feeds, as if loaded into an empty warehouse."""
    return net_revenue_by_month(storable_sales(unify_feeds(spark, data_dir)))


def category_revenue_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross revenue, returned value and return percentage per category, with sale-return join fan-out."""
    return sort_by_revenue(_fanout_category_rates(spark, data_dir))


def worst_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by return percentage, with sale-return join fan-out."""
    return rank_by_return_rate(_fanout_category_rates(spark, data_dir))


def top_products_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by net revenue."""
    return top_by_net_revenue(sales_by_product(read_table(spark, data_dir, "dw_sales")))


def top_products_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by return rate, with sale-return join fan-out."""
    return top_by_return_rate(_fanout_product_amounts(spark, data_dir))


def country_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and mean value of sale lines per country."""
    return ticket_stats_by_country(read_table(spark, data_dir, "dw_sales"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the purchases of identified customers and guests."""
    return ticket_stats_by_segment(read_table(spark, data_dir, "dw_sales"))


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct product codes sold."""
    return count_distinct_products(read_table(spark, data_dir, "dw_sales"))


def run_validation_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all eight reports under `output_dir`, then read them back and return their row counts."""
    tables = read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_products")
    reports = write_reports(*tables, output_dir or new_scratch_path(spark, "reports"))
    row_counts = (
        df.select(lit(name).alias("report"), count("*").alias("row_count"))
        for name, df in reports.items()
    )
    return reduce(DataFrame.unionByName, row_counts)
