"""RFM scores and cohort retention for identified customers. Guests share one id and are excluded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr, months_between

from tillbook.concurrency import concurrently
from tillbook.functions.dates import day_of, month_of
from tillbook.functions.numbers import share, total
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import rows_ahead
from tillbook.schemas import INVOICE_KEY
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

# Each entry is (score column, metric column, whether higher values are worse).
_RFM_SCORE_SPECS = (
    ("r_score", "recency_days", True),
    ("f_score", "invoice_count", False),
    ("m_score", "gross_revenue", False),
)


def compute_customer_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's invoice count, spend, and recency in days relative to the latest sale overall."""
    recency = datediff(sales.agg(F.max(day_of())).scalar(), "last_day")
    return (
        filter_known_customers(sales)
        .groupBy("customer_id", *INVOICE_KEY)
        .agg(F.sum("gross_revenue").alias("ticket"))
        .groupBy("customer_id")
        .agg(
            F.max(day_of()).alias("last_day"),
            count("*").alias("invoice_count"),
            total("ticket").alias("gross_revenue"),
        )
        .select(
            "customer_id",
            recency.alias("recency_days"),
            "invoice_count",
            "gross_revenue",
        )
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score recency, frequency and spend by quintile (1 to 5), based on the share of customers ranked strictly worse."""
    customers = materialize(compute_customer_metrics(sales))
    ranking_jobs = [
        partial(rows_ahead, customers, metric_col, "worse", descending)
        for _, metric_col, descending in _RFM_SCORE_SPECS
    ]
    customer_count, *rankings = concurrently(
        sales.sparkSession, [customers.count, *ranking_jobs]
    )
    quintile = expr(f"1 + 5 * worse div {max(customer_count, 1)}").cast("int")
    for (score_col, metric_col, _), ranking in zip(_RFM_SCORE_SPECS, rankings):
        customers = lookup(
            customers,
            ranking.select(metric_col, quintile.alias(score_col)),
            [metric_col],
        )
    return customers


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers and retention rate by first-purchase month and months elapsed.

    Both windows run over rows already aggregated by month.
    """
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        filter_known_customers(sales)
        .groupBy("customer_id", month_of().alias("month"))
        .agg(F.sum("gross_revenue").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            count("*").alias("active_customers"), total("spend").alias("gross_revenue")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            share("active_customers", "cohort_size").alias("retention"),
            "gross_revenue",
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score identified customers by recency, frequency and spend."""
    return compute_rfm_scores(read_table(spark, data_dir, "dw_sales"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, "dw_sales"))
