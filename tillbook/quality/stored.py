"""Data quality checks on the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, struct, when

from tillbook.functions.dates import month_of
from tillbook.functions.numbers import share, total
from tillbook.functions.text import strip
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import cut_into_slices, running_by_key
from tillbook.operators.routing import RETURN, SALE
from tillbook.plans.transform import storable_sales
from tillbook.schemas import STORAGE_KEY, TIME, TOTAL
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table, read_tables, unify_feeds
from tillbook.warehouse.store import union_facts


def compare_sales(feed_sales: DataFrame, warehouse_sales: DataFrame) -> DataFrame:
    """Reconcile sales on the storage key, with monthly totals of unmatched, equal and differing rows."""

    def pack_measures(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *STORAGE_KEY, struct("quantity", "unit_price", "gross_revenue").alias(alias)
        )

    status = (
        when(col("stored").isNull(), "feed_only")
        .when(col("fed").isNull(), "warehouse_only")
        .when(col("fed") == col("stored"), "equal")
        .otherwise("different")
    )
    return (
        pack_measures(feed_sales, "fed")
        .join(pack_measures(warehouse_sales, "stored"), STORAGE_KEY, "full")
        .groupBy(month_of().alias("month"), status.alias("status"))
        .agg(
            count("*").alias("line_count"),
            total("fed.gross_revenue").alias("feed_gross"),
            total("stored.gross_revenue").alias("warehouse_gross"),
        )
    )


def compute_reject_trends(rejects: DataFrame) -> DataFrame:
    """Count total and recurring rejects per run, source and reason, with each group's share of the run."""
    line_key = ["source_dataset", "raw_payload"]
    counts = rejects.groupBy(*line_key, "process_date", "reason").agg(
        count("*").alias("times")
    )
    first_logged = counts.groupBy(*line_key).agg(
        F.min("process_date").alias("first_date")
    )
    seen_before = col("raw_payload").isNotNull() & (
        col("first_date") < col("process_date")
    )
    run_total = F.sum("reject_count").over(Window.partitionBy("process_date"))
    return (
        lookup(counts, first_logged, line_key)
        .groupBy("process_date", "source_dataset", "reason")
        .agg(
            F.sum("times").alias("reject_count"),
            F.sum(when(seen_before, col("times")).otherwise(0)).alias("seen_before"),
        )
        .withColumn("run_share", share("reject_count", run_total))
    )


def find_uncatalogued_codes(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Find sold or returned product codes missing from the catalog, with their counts and amounts."""
    is_sale = col("fact") == SALE
    is_return = col("fact") == RETURN
    product_totals = (
        union_facts(sales, returns)
        .groupBy("product_code")
        .agg(
            count_if(is_sale).alias("sale_count"),
            count_if(is_return).alias("return_count"),
            total(when(is_sale, col("amount"))).alias("gross_revenue"),
            total(when(is_return, col("amount"))).alias("return_value"),
            F.min("invoice_date_utc").alias("first_seen"),
            F.max("invoice_date_utc").alias("last_seen"),
        )
    )
    return product_totals.join(products, "product_code", "left_anti")


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 10
) -> DataFrame:
    """Find sales priced at least `factor` times above or below their product's exact lower median.

    The median is computed from sale counts per price, which avoids sorting the lines of high-volume products.
    """
    product_key = ["product_code"]
    price_counts = sales.groupBy(*product_key, "unit_price").agg(
        count("*").alias("lines")
    )
    sliced_counts = cut_into_slices(price_counts, product_key, ["unit_price"])
    cumulative_counts = running_by_key(
        sliced_counts, product_key, ["unit_price"], {"through": (F.sum, "lines")}
    )
    product_counts = sliced_counts.groupBy(*product_key).agg(
        F.sum("lines").alias("all_lines")
    )
    medians = materialize(
        lookup(
            cumulative_counts,
            product_counts.filter(col("all_lines") >= min_sales),
            product_key,
            "inner",
        )
        .filter(col("through") * 2 >= col("all_lines"))
        .groupBy(*product_key)
        .agg(F.min("unit_price").alias("median_price"))
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup(sales, medians, product_key, "inner")
        .select("sale_id", "product_code", price, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def find_duplicate_undated_returns(returns: DataFrame) -> DataFrame:
    """Find undated returns duplicated across runs, with the overcounted units and value.

    A missing timestamp defaults to midnight of the run date. It is part of the key, so each run inserts a new row.
    """
    earliest = F.min(
        struct("process_date", "return_id", "quantity_returned", "return_value")
    )
    return (
        returns.filter(col("invoice_date_utc") == col("process_date").cast(TIME))
        .fillna(0, "return_value")
        .groupBy("invoice_no", "product_code", "source_dataset")
        .agg(
            count("*").alias("copies"),
            F.min("process_date").alias("first_run"),
            F.max("process_date").alias("last_run"),
            earliest["return_id"].alias("first_return_id"),
            (F.sum("quantity_returned") - earliest["quantity_returned"]).alias(
                "excess_units"
            ),
            (F.sum("return_value") - earliest["return_value"])
            .cast(TOTAL)
            .alias("excess_value"),
        )
        .filter(col("copies") > 1)
    )


def find_customer_id_variants(sales: DataFrame) -> DataFrame:
    """Find customer ids stored in multiple formats, with the line count and revenue of each variant.

    Ids are strings compared exactly, so exporting '501' as '501.0' or ' 501' creates a duplicate customer.
    """
    normalized_id = regexp_replace(strip("customer_id"), r"\A(\d+)\.0+\z", "$1")
    variants = materialize(
        filter_known_customers(sales)
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            total("gross_revenue").alias("gross_revenue"),
        )
        .select(normalized_id.alias("plain_id"), "*")
    )
    variant_counts = variants.groupBy("plain_id").agg(
        count("*").alias("spelling_count")
    )
    return lookup(
        variants,
        variant_counts.filter(col("spelling_count") > 1),
        ["plain_id"],
        "inner",
    )


def reconcile_feeds_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales derived from the feeds with warehouse sales, by month."""
    feed_sales = storable_sales(unify_feeds(spark, data_dir))
    return compare_sales(feed_sales, read_table(spark, data_dir, "dw_sales"))


def reject_log_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejects per run, source and reason, distinguishing new rejects from recurring ones."""
    return compute_reject_trends(read_table(spark, data_dir, "dw_rejects"))


def uncatalogued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table product codes that are missing from the catalog. No foreign key prevents them."""
    return find_uncatalogued_codes(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_products")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sale lines priced far from the product's median, such as data entry errors."""
    return find_price_outliers(read_table(spark, data_dir, "dw_sales"))


def patched_return_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undated returns duplicated across runs."""
    return find_duplicate_undated_returns(read_table(spark, data_dir, "dw_returns"))


def customer_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose sales are split across id variants such as '501' and '501.0'."""
    return find_customer_id_variants(read_table(spark, data_dir, "dw_sales"))
