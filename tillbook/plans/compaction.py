"""Compact the sales table into a copy optimised for filtering by invoice date, product and country."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    floor,
    lit,
    pmod,
    xxhash64,
)

from tillbook.functions.dates import month_of
from tillbook.functions.numbers import total
from tillbook.operators.joins import lookup
from tillbook.operators.ordered import cut_into_slices, running_by_key
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.warehouse.layout import MAX_ROWS_PER_FILE


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted copy's control totals don't match the source's."""


def _control_totals(sales: DataFrame) -> dict:
    """Return the row count and gross revenue for each month."""
    monthly_totals = sales.groupBy("month").agg(F.count("*"), total("gross_revenue"))
    return {
        month: (row_count, gross)
        for month, row_count, gross in monthly_totals.collect()
    }


def _repartition_by_file_range(
    sales: DataFrame, rows_by_month: Mapping[date, int], rows_per_file: int
) -> DataFrame:
    """Repartition into one partition per output file, each within a single month.

    A product that spans a file boundary is salted across those files.
    """
    if not rows_by_month:
        return sales
    product_counts = sales.groupBy("month", "product_code").agg(
        F.count("*").alias("lines")
    )
    sliced = cut_into_slices(product_counts, ["month"], ["product_code"])
    end_offsets = materialize(
        running_by_key(sliced, ["month"], ["product_code"], {"end": (F.sum, "lines")})
    )
    file_counts = [
        math.ceil(row_count / rows_per_file) for row_count in rows_by_month.values()
    ]
    month_index = array_position(lit(list(rows_by_month)), col("month")) - 1
    first_file_no, file_count, row_count = (
        lit(list(monthly_values))[month_index]
        for monthly_values in (
            accumulate(file_counts, initial=0),
            file_counts,
            rows_by_month.values(),
        )
    )
    row_offset = col("end") - 1 - pmod(xxhash64("sale_id"), col("lines"))
    file_no = (first_file_no + floor(row_offset / row_count * file_count)).cast("int")
    with_file_no = lookup(sales, end_offsets, ["month", "product_code"]).select(
        *sales.columns, file_no.alias("file_no")
    )
    return with_file_no.repartitionById(sum(file_counts), "file_no").drop("file_no")


def compact_sales(
    sales: DataFrame, path: str, rows_per_file: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Overwrite `path` with `sales` partitioned by month, then read back, verify and return the copy.

    Rows are sorted by product, country and time to enable data skipping from Parquet statistics. Each
    month is split into the fewest evenly sized product ranges that keep files to about `rows_per_file` rows.
    """
    with_month = sales.withColumn("month", month_of())
    expected = _control_totals(with_month)
    partitioned = _repartition_by_file_range(
        with_month,
        {month: count for month, (count, _) in expected.items()},
        rows_per_file,
    )
    sort_columns = ["month", "product_code", "country", "invoice_date_utc", "sale_id"]
    writer = (
        partitioned.sortWithinPartitions(*sort_columns)
        .write.mode("overwrite")
        .partitionBy("month")
    )
    writer.options(
        partitionOverwriteMode="static", maxRecordsPerFile=2 * rows_per_file
    ).parquet(path)
    compacted = sales.sparkSession.read.schema(with_month.schema).parquet(path)
    if _control_totals(compacted) != expected:
        raise CompactionMismatchError(
            f"the monthly rows or gross revenue in {path} differ from the source's"
        )
    return compacted


def compact_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the sales table and return statistics for each month partition."""
    compacted = compact_sales(
        read_table(spark, data_dir, "dw_sales"), new_scratch_path(spark, "compacted")
    )
    return compacted.groupBy("month").agg(
        F.count("*").alias("row_count"),
        total("gross_revenue").alias("gross_revenue"),
        F.min("invoice_date_utc").alias("first_time"),
        F.max("invoice_date_utc").alias("last_time"),
        F.min("product_code").alias("first_code"),
        F.max("product_code").alias("last_code"),
        count_distinct("_metadata.file_path").alias("file_count"),
    )
