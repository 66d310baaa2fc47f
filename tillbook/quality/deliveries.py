"""Validate delivered files before their records are used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    nullif,
    octet_length,
    sha2,
    size,
    when,
)

from tillbook.functions.dates import DAY_FIRST, MONTH_FIRST, parse_local_timestamp
from tillbook.functions.text import strip
from tillbook.operators.joins import lookup
from tillbook.sources.deliveries import decode_files, parse_deliveries
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Report each file's size, its counts of ragged records and missing columns, and any earlier file it duplicates.

    Files are compared by length and SHA-256, so their contents are never shuffled.
    """
    file_stats = materialize(
        decode_files(deliveries).select(
            "file_id",
            "source_dataset",
            octet_length("content").cast("bigint").alias("byte_count"),
            size(F.filter("positions", lambda position: position == 0)).alias(
                "missing_columns"
            ),
            sha2("content", 256).alias("digest"),
        )
    )
    content_key = ["source_dataset", "byte_count", "digest"]
    originals = file_stats.groupBy(*content_key).agg(F.min("file_id").alias("original"))
    record_counts = (
        parse_deliveries(deliveries)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    return (
        lookup(file_stats, originals, content_key)
        .join(record_counts, "file_id", "left")
        .fillna(0, record_counts.columns)
        .select(
            "file_id",
            "source_dataset",
            "byte_count",
            "record_count",
            "short_records",
            "long_records",
            "missing_columns",
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def infer_date_orders(records: DataFrame) -> DataFrame:
    """Infer whether each file with dates such as 5/7/2023 uses day-first or month-first order.

    Cleaning parses them as day-first. In a month-first file, that rejects dates after the 12th and silently
    swaps day and month in the `ambiguous_lines`. The `verdict` is the majority order among unambiguous dates.
    """
    day_first = col("day_first")
    month_first = col("month_first")
    date_text = when(col("surplus") <= 0, strip("invoice_date"))
    day_first_margin = col("day_first_lines") - col("month_first_lines")
    inferred_order = (
        when(day_first_margin > 0, "day_first")
        .when(day_first_margin < 0, "month_first")
        .otherwise("undecided")
    )
    return (
        records.withColumn("text", date_text)
        .withColumns(
            {
                "day_first": parse_local_timestamp(col("text"), [DAY_FIRST]),
                "month_first": parse_local_timestamp(col("text"), [MONTH_FIRST]),
            }
        )
        .groupBy("file_id", "source_dataset")
        .agg(
            count_if(day_first.isNotNull() & month_first.isNull()).alias(
                "day_first_lines"
            ),
            count_if(day_first.isNull() & month_first.isNotNull()).alias(
                "month_first_lines"
            ),
            count_if(day_first != month_first).alias("ambiguous_lines"),
        )
        .filter(greatest("day_first_lines", "month_first_lines", "ambiguous_lines") > 0)
        .withColumn("verdict", inferred_order)
    )


def audit_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for header changes, ragged records and duplicate delivery."""
    return audit_files(read_table(spark, data_dir, "feed_files"))


def detect_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each delivered file's dates are day-first, as cleaning assumes, or month-first."""
    return infer_date_orders(
        parse_deliveries(read_table(spark, data_dir, "feed_files"))
    )
