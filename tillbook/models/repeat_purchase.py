"""Predict the probability that a customer buys again in the next quarter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sequence,
    when,
)

from tillbook.functions.dates import day_of
from tillbook.models.logistic import fit_logistic_regression
from tillbook.operators.cleaning import filter_known_customers
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

QUARTERS_PER_YEAR = 4


def _build_customer_snapshots(sales: DataFrame, start: date) -> DataFrame:
    """Build point-in-time customer features and labels at `start` and the four preceding quarterly cutoffs."""
    age_days = col("age")
    is_before_cutoff = age_days > 0
    return (
        filter_known_customers(sales)
        .select("customer_id", day_of().alias("day"))
        .distinct()
        .withColumn("quarters_back", explode(sequence(lit(0), lit(QUARTERS_PER_YEAR))))
        .withColumn("cutoff", add_months(lit(start), -3 * col("quarters_back")))
        .withColumn("age", datediff("cutoff", "day"))
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.min(when(is_before_cutoff, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count_if(is_before_cutoff).alias("buying_days"),
            count_if(age_days.between(1, 91)).alias("in_last_quarter"),
            count_if(age_days.between(1, 182)).alias("in_last_half_year"),
            bool_or(~is_before_cutoff & (col("day") < add_months("cutoff", 3))).alias(
                "bought_again"
            ),
        )
        .filter(col("buying_days") > 0)
    )


def predict_repeat_probabilities(sales: DataFrame, start: date) -> DataFrame:
    """Return the three-month repurchase probability and actual outcome for customers who bought before `start`.

    The model is trained on snapshots of the four quarters before `start`. A same-season indicator on the
    year-ago quarter lets the prediction capture seasonal peaks.
    """
    snapshots = materialize(_build_customer_snapshots(sales, start))
    history_cols = (
        "recency",
        "tenure",
        "buying_days",
        "in_last_quarter",
        "in_last_half_year",
    )
    relative_recency = log1p(col("recency") * col("buying_days") / col("tenure"))
    is_same_season = col("quarters_back").isin(0, QUARTERS_PER_YEAR)
    features = [
        *(log1p(name) for name in history_cols),
        relative_recency,
        is_same_season,
    ]
    probability = fit_logistic_regression(
        snapshots.filter(col("quarters_back") > 0), features, "bought_again"
    )
    latest_snapshot = snapshots.filter(col("quarters_back") == 0)
    return latest_snapshot.select(
        "customer_id", "bought_again", probability.alias("probability")
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, start: date = date(2023, 10, 1)
) -> DataFrame:
    """Estimate which customers will buy again in the quarter that begins at `start`."""
    return predict_repeat_probabilities(read_table(spark, data_dir, "dw_sales"), start)
