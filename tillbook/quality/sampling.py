"""Stratified sampling of invoices for manual audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tillbook.functions.dates import month_of
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import cut_into_slices, running_by_key
from tillbook.schemas import INVOICE_KEY
from tillbook.sources.scratch import new_scratch_path, write_dataset
from tillbook.sources.tables import read_table

STRATUM_COLUMNS = ["source_dataset", "month"]


def sample_invoices(sales: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Uniformly sample exactly ceil(n / `one_in`) of the n invoices in each source and month.

    Invoices with the smallest hash of their key and `seed` are selected, so the sample is deterministic
    and independent of row order.
    """
    invoices = (
        sales.groupBy(*INVOICE_KEY)
        .agg(
            count("*").alias("line_count"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
        .withColumns({"month": month_of(), "lot": xxhash64(lit(seed), *INVOICE_KEY)})
    )
    order_by = ["lot", "invoice_no", "invoice_date_utc"]
    sliced = cut_into_slices(invoices, STRATUM_COLUMNS, order_by)
    sizes = sliced.groupBy(*STRATUM_COLUMNS).agg(count("*").alias("stratum_size"))
    return (
        lookup(
            running_by_key(
                sliced, STRATUM_COLUMNS, order_by, {"place": (F.sum, lit(1))}
            ),
            sizes,
            STRATUM_COLUMNS,
        )
        .filter((col("place") - 1) * one_in < col("stratum_size"))
        .select(
            *STRATUM_COLUMNS,
            "stratum_size",
            "invoice_no",
            "invoice_date_utc",
            "line_count",
            "gross_revenue",
        )
    )


def write_audit_sample(
    sales: DataFrame, output_dir: str, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Write the sampled `invoices` and all their `lines` under `output_dir`, and return the invoices."""
    sampled_invoices = write_dataset(
        sample_invoices(sales, one_in, seed), f"{output_dir}/invoices"
    )
    write_dataset(
        sales.join(sampled_invoices, INVOICE_KEY, "left_semi"), f"{output_dir}/lines"
    )
    return sampled_invoices


def audit_sample_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a reproducible 1% sample of invoices, stratified by source and month."""
    return write_audit_sample(
        read_table(spark, data_dir, "dw_sales"), new_scratch_path(spark, "audit")
    )
