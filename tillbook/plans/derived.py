"""Derived tables that the warehouse doesn't store: catalog history and invoice totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from tillbook.operators.dedup import first_per_key
from tillbook.schemas import INVOICE_KEY
from tillbook.sources.scratch import new_scratch_path, write_dataset
from tillbook.sources.tables import read_table

ATTRIBUTES = [
    "canonical_description",
    "category",
    "supplier_country",
    "is_active",
    "source",
]


def build_catalog_versions(entries: DataFrame) -> DataFrame:
    """Build SCD Type 2 product history, with one version per attribute change.

    Each version is valid from its run date until the next version's. Only the first entry per product code
    and run is used, which also limits each window to one row per run date.
    """
    product_window = Window.partitionBy("product_code").orderBy("run_date")
    attributes = struct(*ATTRIBUTES)
    return (
        first_per_key(
            entries.dropna(subset="product_code"),
            ["product_code", "run_date"],
            ["entry_id"],
        )
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(product_window))
        )
        .filter("changed")
        .select(
            "product_code",
            row_number().over(product_window).alias("version_no"),
            *ATTRIBUTES,
            col("run_date").alias("valid_from"),
            lead("run_date").over(product_window).alias("valid_to"),
        )
    )


def invoices(sales: DataFrame) -> DataFrame:
    """Return each invoice's totals, with the product, customer and country of its highest-revenue line."""
    top_product = col("product_code").alias("top_product")
    line_sort_key = struct(
        -col("gross_revenue"), top_product, "sale_id", "customer_id", "country"
    )
    return (
        sales.groupBy(*INVOICE_KEY)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("gross_revenue").alias("gross_revenue"),
            F.min(line_sort_key).alias("top"),
        )
        .select("*", "top.top_product", "top.customer_id", "top.country")
        .drop("top")
    )


def catalog_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog's change history, which the product table doesn't retain."""
    versions = build_catalog_versions(read_table(spark, data_dir, "catalog_feed"))
    return write_dataset(versions, new_scratch_path(spark, "history"))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invoice-level table, which gives ticket sizes per invoice rather than per line."""
    return write_dataset(
        invoices(read_table(spark, data_dir, "dw_sales")),
        new_scratch_path(spark, "invoices"),
    )
