"""Data quality checks on the raw feeds and on the effects of cleaning and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillbook.functions.dates import classify_dst_transition, day_of, month_of
from tillbook.functions.text import strip
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.joins import lookup
from tillbook.operators.naming import count_descriptions
from tillbook.operators.routing import (
    REASON_INVALID_DATE,
    REASON_INVALID_PRICE,
    REASON_MISSING_CODE,
    REASON_INVALID_QUANTITY,
    RETURN,
    SALE,
)
from tillbook.plans.transform import route_feeds
from tillbook.schemas import (
    BUSINESS_KEY,
    DAILY_SOURCE,
    DEFAULT_PRIORITY,
    HISTORY_SOURCE,
    LINE_FIELDS,
    STORAGE_KEY,
)
from tillbook.sources.scratch import materialize, new_scratch_path, write_dataset
from tillbook.sources.tables import unify_feeds

# Listed in deduplication tie-break order.
_COMPARED_COLUMNS = ["quantity", "unit_price", "customer_id", "country"]


def profile_columns(lines: DataFrame) -> DataFrame:
    """Profile unified lines per source and column: null, padded and distinct counts, max length and mode.

    All statistics are derived from value counts computed in a single scan.
    """
    value, frequency = col("value"), col("times")
    value_counts = (
        lines.unpivot("source_dataset", LINE_FIELDS, "column_name", "value")
        .groupBy("source_dataset", "column_name", "value")
        .agg(count("*").alias("times"))
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-frequency).alias("rank"), value))
    )
    return value_counts.groupBy("source_dataset", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(strip("value") != value, frequency).otherwise(0)).alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
    )


def count_line_outcomes(
    lines: DataFrame, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Count unified lines by outcome for each source. The seven outcome counts sum to `rows_in`."""
    outcomes = {
        "no_quantity": col("reason") == REASON_INVALID_QUANTITY,
        "return_lines": col("route") == RETURN,
        "rejected_price": col("reason") == REASON_INVALID_PRICE,
        "rejected_date": col("reason") == REASON_INVALID_DATE,
        "rejected_code": col("reason") == REASON_MISSING_CODE,
        "sale_lines": col("route") == SALE,
    }
    input_counts = lines.groupBy("source_dataset").agg(count("*").alias("rows_in"))
    count_exprs = (
        count_if(condition).alias(name) for name, condition in outcomes.items()
    )
    routed = route_feeds(lines, priority_source)
    routed_counts = routed.groupBy("source_dataset").agg(
        count("*").alias("survivors"), *count_exprs
    )
    duplicate_count = (col("rows_in") - col("survivors")).alias("duplicates")
    reconciliation = input_counts.join(routed_counts, "source_dataset", "left").fillna(
        0
    )
    return reconciliation.select(*input_counts.columns, duplicate_count, *outcomes)


def count_date_outcomes(lines: DataFrame) -> DataFrame:
    """Count unified lines per source and UTC conversion outcome, and how many shift day or month."""
    outcome = (
        when(col("invoice_date_utc").isNotNull(), "converted")
        .when(col("is_missing"), "missing")
        .when(col("invoice_date").isNull(), "unreadable")
        .otherwise(classify_dst_transition(col("invoice_date")))
    )
    return (
        clean_lines(lines.withColumn("is_missing", col("invoice_date").isNull()))
        .groupBy("source_dataset", outcome.alias("outcome"))
        .agg(
            count("*").alias("line_count"),
            count_if(day_of("invoice_date") != day_of()).alias("day_shifted"),
            count_if(month_of("invoice_date") != month_of()).alias("month_shifted"),
        )
    )


def find_feed_conflicts(lines: DataFrame) -> DataFrame:
    """Return the non-null business keys whose top-ranked lines differ across feeds, and the differing columns."""

    def top_ranked_line(source: str) -> Column:
        # Prefix each value with an is-null flag so that nulls sort last.
        fields = (
            field for name in _COMPARED_COLUMNS for field in (isnull(name), col(name))
        )
        return F.min(when(col("source_dataset") == source, struct(*fields)))

    differing_columns = (
        when(~col(f"daily.{name}").eqNullSafe(col(f"history.{name}")), name)
        for name in _COMPARED_COLUMNS
    )
    return (
        clean_lines(lines)
        .groupBy(*BUSINESS_KEY)
        .agg(
            top_ranked_line(DAILY_SOURCE).alias("daily"),
            top_ranked_line(HISTORY_SOURCE).alias("history"),
        )
        .dropna()
        .filter(col("daily") != col("history"))
        .select(
            *BUSINESS_KEY,
            concat_ws(",", *differing_columns).alias("differing"),
            col("daily.quantity").alias("daily_quantity"),
            col("history.quantity").alias("history_quantity"),
            col("daily.unit_price").alias("daily_price"),
            col("history.unit_price").alias("history_price"),
        )
    )


def measure_dedup_losses(lines: DataFrame) -> DataFrame:
    """Aggregate the valid, distinct sale lines dropped by deduplication, per source and month.

    An invoice can list a product twice with a different quantity or price. Those lines share a business key,
    so each feed retains only the first by quantity and price. The retained line may itself be a return or be
    rejected later, and the revenue of the dropped lines is never stored.
    """
    quantity = col("quantity")
    price = col("unit_price")
    is_valid = (
        isnotnull("invoice_no")
        & (col("product_code") != "")
        & (quantity > 0)
        & (price > 0)
    )
    measures = {
        "lines": lit(1),
        "units": quantity,
        "worth": (quantity * price).cast("decimal(27,2)"),
    }
    sale = when(
        is_valid, struct(*(value.alias(name) for name, value in measures.items()))
    )
    # Matches the leading sort keys of `priority_order` within a single feed.
    retained_sale = F.min(
        struct(quantity.isNull(), quantity, price.isNull(), price, "sale")
    )["sale"]
    losses_by_key = (
        clean_lines(lines)
        .select(*STORAGE_KEY, quantity, price)
        .distinct()
        .withColumn("sale", sale)
        .groupBy(*STORAGE_KEY)
        .agg(
            *(
                (F.sum(f"sale.{name}") - zeroifnull(retained_sale[name])).alias(name)
                for name in measures
            )
        )
        .dropna()
        .filter(col("lines") > 0)
    )
    return losses_by_key.groupBy("source_dataset", month_of().alias("month")).agg(
        count("*").alias("merged_keys"),
        F.sum("lines").alias("lost_lines"),
        F.sum("units").alias("lost_units"),
        F.sum("worth").alias("lost_revenue"),
    )


def write_description_variants(lines: DataFrame, path: str) -> DataFrame:
    """Write description frequencies for products with multiple descriptions, and return their variant counts."""
    description_counts = materialize(count_descriptions(lines))
    variant_counts = description_counts.groupBy("product_code").agg(
        count("*").alias("num_descripciones")
    )
    products_with_variants = variant_counts.filter(col("num_descripciones") > 1)
    write_dataset(
        lookup(
            description_counts, products_with_variants, ["product_code"], "left_semi"
        ),
        path,
    )
    return products_with_variants


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each raw feed."""
    return profile_columns(unify_feeds(spark, data_dir))


def reconcile_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw line counts by outcome: duplicate, invalid quantity, return, rejected or sale."""
    return count_line_outcomes(unify_feeds(spark, data_dir))


def diagnose_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoice dates that are missing, unparseable, in a DST gap or overlap, or converted to UTC."""
    return count_date_outcomes(unify_feeds(spark, data_dir))


def cross_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts between the two feeds that source priority would resolve silently."""
    return find_feed_conflicts(unify_feeds(spark, data_dir))


def merged_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the units and revenue each feed loses when distinct invoice lines share a deduplication key."""
    return measure_dedup_losses(unify_feeds(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products with multiple descriptions, and write the descriptions to a scratch path for review."""
    return write_description_variants(
        unify_feeds(spark, data_dir), new_scratch_path(spark, "variants")
    )
