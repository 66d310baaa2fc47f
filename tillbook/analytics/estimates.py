"""Approximate analytics using mergeable sketches that each task builds independently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tillbook.functions.dates import month_of
from tillbook.operators.dedup import top_n_per_key
from tillbook.plans.transform import clean_feed_lines
from tillbook.schemas import (
    BUSINESS_KEY,
    DAILY_SOURCE,
    HISTORY_SOURCE,
    INVOICE_KEY,
    UNKNOWN,
)
from tillbook.sources.scratch import new_scratch_path, write_dataset
from tillbook.sources.tables import read_table

# The standard error is 0.8% with 2^14 HLL registers and 0.6% with 2^15 theta entries.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_DISTINCT_COUNT_COLUMNS = ("products", "customers", "invoices")


def _null_safe_hash(columns: list[str]) -> Column:
    """Hash multiple columns so that nulls and their positions affect the result."""
    return xxhash64(*columns, *(isnull(column) for column in columns))


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of products, customers and invoices per month."""
    customer_hash = when(col("customer_id") != UNKNOWN, xxhash64("customer_id"))
    hashes = (xxhash64("product_code"), customer_hash, _null_safe_hash(INVOICE_KEY))
    return sales.groupBy(month_of().alias("month")).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(value, HLL_LOG_SIZE).alias(name)
            for name, value in zip(_DISTINCT_COUNT_COLUMNS, hashes)
        ),
    )


def estimate_counts_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and for 'all' from `build_monthly_sketches` output."""
    month = col("month").cast("string")
    periods = array(
        substring(month, 1, len("yyyy-mm")),
        substring(month, 1, len("yyyy")),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def estimate_invoice_quantiles(sales: DataFrame) -> DataFrame:
    """Return the invoice count and approximate p50, p90 and p99 of invoice value per country."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "ticket", list(quantiles.values()), QUANTILE_ACCURACY
    )
    estimates = (percentiles[index].alias(name) for index, name in enumerate(quantiles))
    return (
        sales.groupBy(*INVOICE_KEY, "country")
        .agg(F.sum("gross_revenue").alias("ticket"))
        .groupBy("country")
        .agg(count("*").alias("ticket_count"), *estimates)
    )


def find_frequent_codes(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most frequent product codes in each source's cleaned lines.

    Uses exact counts, since each task's partial aggregate is bounded by the catalog size.
    A frequent-items sketch would be smaller, but returns nothing when there are no heavy hitters.
    """
    lines_with_code = lines.filter(col("product_code") != "")
    counts = lines_with_code.groupBy("source_dataset", "product_code").agg(
        count("*").alias("estimated_lines")
    )
    totals = counts.groupBy("source_dataset").agg(
        F.sum("estimated_lines").alias("total_lines")
    )
    return (
        top_n_per_key(
            counts, ["source_dataset"], [desc("estimated_lines"), "product_code"], top_n
        )
        .join(totals, "source_dataset")
        .select(
            "source_dataset",
            "rank_no",
            "product_code",
            "estimated_lines",
            "total_lines",
        )
    )


def estimate_key_overlap(lines: DataFrame) -> DataFrame:
    """Estimate distinct business keys per cleaned feed, and their union and intersection, with theta sketches."""

    def build_key_sketch(source: str) -> Column:
        return theta_sketch_agg(
            when(col("source_dataset") == source, col("key")), THETA_LOG_SIZE
        )

    return (
        lines.withColumn("key", _null_safe_hash(BUSINESS_KEY))
        .agg(
            count("*").alias("line_count"),
            build_key_sketch(DAILY_SOURCE).alias("daily"),
            build_key_sketch(HISTORY_SOURCE).alias("history"),
        )
        .select(
            "line_count",
            theta_sketch_estimate("daily").alias("daily_keys"),
            theta_sketch_estimate("history").alias("history_keys"),
            theta_sketch_estimate(
                theta_union("daily", "history", THETA_LOG_SIZE)
            ).alias("all_keys"),
            theta_sketch_estimate(theta_intersection("daily", "history")).alias(
                "shared_keys"
            ),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products, customers and invoices per month, per year and overall from stored sketches."""
    sketches = build_monthly_sketches(read_table(spark, data_dir, "dw_sales"))
    return estimate_counts_by_period(
        write_dataset(sketches, new_scratch_path(spark, "sketches"))
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value per country, to show skew that the mean hides."""
    return estimate_invoice_quantiles(read_table(spark, data_dir, "dw_sales"))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ten most frequent product codes in each raw feed."""
    return find_frequent_codes(clean_feed_lines(spark, data_dir))


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the business key overlap between feeds, and hence the line count after deduplication."""
    return estimate_key_overlap(clean_feed_lines(spark, data_dir))
