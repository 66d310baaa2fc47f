"""Revenue reports by period, country and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    grouping,
    grouping_id,
    lag,
    lit,
    sequence,
    unix_date,
    when,
    year,
)

from tillbook.functions.dates import day_of, month_of
from tillbook.functions.numbers import rounded_ratio, share, total
from tillbook.operators.dedup import top_n_per_key
from tillbook.operators.joins import lookup, with_category
from tillbook.operators.routing import RETURN, SALE
from tillbook.schemas import INVOICE_KEY, TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, read_tables
from tillbook.warehouse.store import union_facts


def aggregate_product_days(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate sales and returns per product and UTC day. Also supports streaming DataFrames."""
    is_sale = col("fact") == SALE
    is_return = col("fact") == RETURN
    return (
        union_facts(sales, returns)
        .groupBy("product_code", day_of().alias("day"))
        .agg(
            count_if(is_sale).alias("sale_count"),
            count_if(is_return).alias("return_count"),
            total(when(is_sale, col("amount"))).alias("gross_revenue"),
            total(when(is_return, col("amount"))).alias("return_value"),
            total("net_revenue").alias("stored_net"),
        )
    )


def bridge_by_month(daily_totals: DataFrame) -> DataFrame:
    """Reconcile gross minus returns with stored net revenue per month, from `aggregate_product_days` output.

    The load subtracts a product's daily returns from each of its sale lines that day, so some returns are
    `never_subtracted` and others `subtracted_again`. The `unexplained` residual is due to stale or null net revenue.
    """
    sale_count = col("sale_count")
    return_value = col("return_value")
    expected_net = col("true_net") + col("never_subtracted") - col("subtracted_again")
    return (
        daily_totals.groupBy(month_of("day").alias("month"))
        .agg(
            total("gross_revenue").alias("gross_revenue"),
            total(return_value).alias("return_value"),
            total(col("gross_revenue") - return_value).alias("true_net"),
            total("stored_net").alias("stored_net"),
            total(when(sale_count == 0, return_value)).alias("never_subtracted"),
            total(when(sale_count > 1, return_value * (sale_count - 1))).alias(
                "subtracted_again"
            ),
        )
        .withColumn("unexplained", (col("stored_net") - expected_net).cast(TOTAL))
    )


def trailing_return_rates(daily_totals: DataFrame) -> DataFrame:
    """Compute rolling 28-day totals and return rates from `aggregate_product_days` (one row per product and day)."""
    rolling_window = (
        Window.partitionBy("product_code").orderBy("day_no").rangeBetween(-27, 0)
    )
    return (
        daily_totals.withColumn("day_no", unix_date("day"))
        .select(
            "product_code",
            "day",
            F.sum("gross_revenue").over(rolling_window).cast(TOTAL).alias("gross_28d"),
            F.sum("return_value")
            .over(rolling_window)
            .cast(TOTAL)
            .alias("returned_28d"),
        )
        .withColumn(
            "return_rate", rounded_ratio(col("returned_28d"), col("gross_28d"), 4)
        )
    )


def cube_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Cube line counts, exact invoice counts and revenue by month, country and category.

    `total_mask` is a bitmask of the rolled-up dimensions: 4 for month, 2 for country and 1 for category.
    Country and category are cubed within each invoice, which avoids a distinct count. Each invoice belongs
    to one month, so months are rolled up last, on the small aggregated result.
    """
    revenue_columns = ["gross_revenue", "net_revenue"]
    sum_exprs = [
        F.sum("line_count").alias("line_count"),
        *(total(name).alias(name) for name in revenue_columns),
    ]
    subsets = [["country", "category"], ["country"], ["category"], []]
    group_columns = ["total_mask", "country", "category"]
    return (
        with_category(sales, products)
        .withColumn("line_count", lit(1))
        .groupingSets(
            [[*INVOICE_KEY, *subset] for subset in subsets],
            *INVOICE_KEY,
            "country",
            "category"
        )
        .agg(grouping_id().cast("int").alias("total_mask"), *sum_exprs)
        .groupBy(*group_columns, month_of().alias("month"))
        .agg(count("*").alias("invoice_count"), *sum_exprs)
        .groupingSets(
            [[*group_columns, "month"], group_columns], *group_columns, "month"
        )
        .agg(
            grouping("month").alias("all_months"),
            F.sum("invoice_count").alias("invoice_count"),
            *sum_exprs
        )
        .withColumn("total_mask", col("total_mask") + 4 * col("all_months"))
        .select(
            "total_mask",
            "month",
            "country",
            "category",
            "line_count",
            "invoice_count",
            *revenue_columns
        )
    )


def growth_by_country(sales: DataFrame) -> DataFrame:
    """Compute zero-filled monthly gross revenue per country, with YTD totals and MoM and YoY ratios."""
    grouped_sales = sales.groupBy("country", month_of().alias("month"))
    monthly = materialize(
        grouped_sales.agg(total("gross_revenue").alias("gross_revenue"))
    )
    all_months = sequence(F.min("month"), F.max("month"), expr("INTERVAL 1 MONTH"))
    calendar = (
        monthly.select("country")
        .distinct()
        .withColumn("months", monthly.select(all_months).scalar())
    )
    country_window = Window.partitionBy("country").orderBy("month")
    ytd_window = Window.partitionBy("country", year("month")).orderBy("month")
    return (
        lookup(
            calendar.select("country", explode("months").alias("month")),
            monthly,
            ["country", "month"],
        )
        .fillna(0, "gross_revenue")
        .withColumns(
            {
                "year_to_date": F.sum("gross_revenue").over(ytd_window).cast(TOTAL),
                "month_ratio": share(
                    "gross_revenue", lag("gross_revenue", 1).over(country_window)
                ),
                "year_ratio": share(
                    "gross_revenue", lag("gross_revenue", 12).over(country_window)
                ),
            }
        )
    )


def rank_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by gross revenue in each country and month, with their catalog names."""
    product_sales = sales.groupBy(
        "country", month_of().alias("month"), "product_code"
    ).agg(
        F.sum("quantity").alias("units"), F.sum("gross_revenue").alias("gross_revenue")
    )
    ranked = top_n_per_key(
        product_sales,
        ["country", "month"],
        [desc("gross_revenue"), "product_code"],
        top_n,
    )
    return lookup(
        ranked, products.select("product_code", "canonical_name"), ["product_code"]
    ).select(
        "country",
        "month",
        "rank_no",
        "product_code",
        "canonical_name",
        "units",
        "gross_revenue",
    )


def net_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly difference between stored net revenue and gross sales minus returns."""
    return bridge_by_month(
        aggregate_product_days(*read_tables(spark, data_dir, "dw_sales", "dw_returns"))
    )


def rolling_product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's sales, returns and return rate over the trailing 28 days."""
    return trailing_return_rates(
        aggregate_product_days(*read_tables(spark, data_dir, "dw_sales", "dw_returns"))
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and invoice counts for every combination of month, country and category, with subtotals."""
    return cube_revenue(*read_tables(spark, data_dir, "dw_sales", "dw_products"))


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's monthly revenue with month-over-month and year-over-year ratios."""
    return growth_by_country(read_table(spark, data_dir, "dw_sales"))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by gross revenue for each country and month."""
    return rank_top_products(*read_tables(spark, data_dir, "dw_sales", "dw_products"))
