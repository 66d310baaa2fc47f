"""Detect anomalous invoices and credit notes for review.

Each document gets three metrics, which are compared with the same customer's other documents of the same
type. Baselines for customers with few documents are shrunk towards the global baseline. All guests are
treated as one customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillbook.analytics.returns import find_unmatched_units
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import lookup, with_category
from tillbook.operators.routing import RETURN, SALE
from tillbook.schemas import INVOICE_KEY, UNKNOWN
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_tables
from tillbook.warehouse.store import union_facts

DOCUMENT_KEY = ["fact", *INVOICE_KEY, "customer_id"]
# Pseudo-counts of lines and documents that smooth each customer's history towards the global average.
PRIOR_LINES = 10
PRIOR_DOCUMENTS = 5
# Minimum standard deviation per metric, so that very consistent customers aren't flagged for small changes.
MIN_SPREADS = {"amount": 0.25, "products": 0.25, "returns": 0.15}


def _category_totals(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines, value, units and returned units with no matching purchase, by document and category."""
    lines = union_facts(sales, returns).fillna(UNKNOWN, "customer_id")
    unmatched = find_unmatched_units(sales, filter_known_customers(returns)).toDF(
        "stored_id", "unbought_units"
    )
    return_lines = lines.filter(col("fact") == RETURN).join(
        unmatched, "stored_id", "left"
    )
    enriched_lines = lines.filter(col("fact") == SALE).unionByName(
        return_lines, allowMissingColumns=True
    )
    return (
        with_category(enriched_lines, products)
        .groupBy(*DOCUMENT_KEY, "category")
        .agg(
            count("*").alias("lines"),
            total("amount").alias("value"),
            F.sum(greatest("quantity", lit(0))).alias("units"),
            total("unbought_units", "bigint").alias("unbought_units"),
        )
    )


def _compute_document_metrics(totals: DataFrame) -> DataFrame:
    """Compute the three anomaly metrics, with one row per document.

    `amount` is the log of the document's value, `products` is how much less likely its categories are for
    this customer than overall, and `returns` is the fraction of its units with no matching purchase.
    """
    lines = col("lines")
    sale_lines = when(col("fact") == SALE, lines).otherwise(0)
    pair_counts = totals.groupBy("customer_id", "category").agg(
        F.sum(sale_lines).alias("customer_category_lines")
    )
    category_counts = totals.groupBy("category").agg(
        F.sum(lines).alias("category_lines")
    )
    customer_counts = totals.groupBy("customer_id").agg(
        F.sum(sale_lines).alias("customer_lines")
    )
    global_share = col("category_lines") / totals.agg(F.sum(lines)).scalar()
    familiarity = log(
        (col("customer_category_lines") - sale_lines) / global_share + PRIOR_LINES
    )
    documents = (
        lookup(
            lookup(totals, pair_counts, ["customer_id", "category"]),
            category_counts,
            ["category"],
        )
        .withColumn("familiarity", familiarity)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(lines).alias("line_count"),
            total("value").alias("value"),
            F.sum(sale_lines).alias("own_lines"),
            (F.sum(lines * col("familiarity")) / F.sum(lines)).alias("familiarity"),
            coalesce(
                try_divide(F.sum("unbought_units"), F.sum("units")), lit(0.0)
            ).alias("returns"),
        )
    )
    baseline_familiarity = log(col("customer_lines") - col("own_lines") + PRIOR_LINES)
    return lookup(documents, customer_counts, ["customer_id"]).select(
        *DOCUMENT_KEY,
        "line_count",
        "value",
        log1p(F.abs("value")).alias("amount"),
        (baseline_familiarity - col("familiarity")).alias("products"),
        "returns",
    )


def _departure(metric: str) -> Column:
    """Return the z-score of a document's `metric` against the customer's smoothed leave-one-out baseline."""

    def moment(power: int) -> Column:
        leave_one_out_sum = col(f"own_{metric}_{power}") - F.pow(metric, power)
        prior = PRIOR_DOCUMENTS * col(f"all_{metric}_{power}")
        return (leave_one_out_sum + prior) / (col("documents") - 1 + PRIOR_DOCUMENTS)

    variance = greatest(moment(2) - moment(1) ** 2, lit(MIN_SPREADS[metric] ** 2))
    return (col(metric) - moment(1)) / sqrt(variance)


def score_documents(
    sales: DataFrame, returns: DataFrame, products: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return every invoice and credit note with its three z-scores, combined `score` and `main_reason`.

    The amount check is two-sided. Products contribute only when less familiar than usual, and returns only
    when the share of unmatched units is higher than usual.
    """
    documents = materialize(
        _compute_document_metrics(
            materialize(_category_totals(sales, returns, products))
        )
    )
    powers = {
        f"{metric}_{power}": F.pow(metric, power)
        for metric in MIN_SPREADS
        for power in (1, 2)
    }
    means = (avg(expr).alias(f"all_{name}") for name, expr in powers.items())
    global_stats = documents.groupBy("fact").agg(*means)
    sums = (F.sum(expr).alias(f"own_{name}") for name, expr in powers.items())
    customer_stats = documents.groupBy("fact", "customer_id").agg(
        count("*").alias("documents"), *sums
    )
    components = {
        "amount": F.abs("amount_departure"),
        "products": greatest("products_departure", lit(0.0)),
        "returns": greatest("returns_departure", lit(0.0)),
    }
    reasons = (
        struct(magnitude.alias("size"), lit(name).alias("name"))
        for name, magnitude in components.items()
    )
    score = sqrt(sum(magnitude**2 for magnitude in components.values()))
    z_scores = (_departure(name).alias(f"{name}_departure") for name in MIN_SPREADS)
    return (
        # `global_stats` is safe to broadcast: it has one row for invoices and one for credit notes.
        lookup(
            documents,
            customer_stats.join(broadcast(global_stats), "fact"),
            ["fact", "customer_id"],
        )
        .select(*DOCUMENT_KEY, "line_count", "value", *z_scores)
        .withColumns({"score": score, "main_reason": greatest(*reasons)["name"]})
        .withColumn("flagged", col("score") >= threshold)
    )


def flag_unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score invoices and credit notes against the customer's usual products, amounts and returns."""
    return score_documents(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_products")
    )
