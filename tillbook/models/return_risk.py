"""Predict the probability that a sale line is returned within 30 days."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    when,
)

from tillbook.analytics.returns import PURCHASE_KEY, with_time_window_totals
from tillbook.concurrency import concurrently
from tillbook.models.logistic import fit_logistic_regression
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import lookup, semi_join, with_category
from tillbook.schemas import TIME
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_tables

RETURN_PERIOD = timedelta(hours=720)
FOLDS = 5
# Pseudo-count of lines that smooths each group's return rate towards its prior.
PRIOR_LINES = 30

_GROUP_COLUMNS = ("category", "product_code", "customer_id")


def _with_return_labels(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Add a `returned` label: whether the customer returned the product within the return period."""
    event_cols = [*PURCHASE_KEY, "invoice_date_utc"]
    candidates = semi_join(sales, returns, PURCHASE_KEY).select("sale_id", *event_cols)
    return_events = filter_known_customers(returns).select(
        *event_cols, lit(1).alias("returns")
    )
    return_counts = with_time_window_totals(
        candidates, return_events, after=RETURN_PERIOD
    )
    returned = materialize(
        return_counts.filter("returns > 0").select(
            "sale_id", lit(True).alias("returned")
        )
    )
    return sales.join(returned, "sale_id", "left").fillna(False, "returned")


def _out_of_fold_counts(examples: DataFrame, group: str) -> DataFrame:
    """Count each group's sold (`sold`) and returned (`back`) lines, as arrays where element i excludes fold i.

    This avoids target leakage: a rate that included an example's own label would look more predictive than it
    is on unseen data.
    """

    def count_excluding_each_fold(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("fold") != fold)) for fold in range(FOLDS + 1))
        )

    sold = count_excluding_each_fold(lit(True))
    returned = count_excluding_each_fold(col("returned"))
    return materialize(
        examples.groupBy(group).agg(sold.alias("sold"), returned.alias("back"))
    )


def _with_smoothed_rate(
    lines: DataFrame, group_counts: DataFrame, group: str, prior: Column
) -> DataFrame:
    """Target-encode `group` as `<group>_rate`, its smoothed out-of-fold return rate."""
    rate = (get("back", "fold") + PRIOR_LINES * prior) / (
        get("sold", "fold") + PRIOR_LINES
    )
    encoded = lookup(lines, group_counts, [group]).withColumn(
        f"{group}_rate", coalesce(rate, prior)
    )
    return encoded.drop("sold", "back")


def score_return_risks(
    sales: DataFrame, returns: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the predicted `risk` and actual outcome of each known-customer sale in [`start`, `end`).

    Training uses only sales whose 30-day return period ended before `start`, so later returns cannot leak in.
    Unseen products fall back to their category's rate, and unseen customers to the global rate.
    """
    sale_time = col("invoice_date_utc")
    start_time = lit(start).cast(TIME)
    is_training = sale_time + RETURN_PERIOD < start_time
    is_scoring = (sale_time >= start_time) & (sale_time < lit(end).cast(TIME))
    known_sales = filter_known_customers(sales).select(
        "sale_id", *PURCHASE_KEY, sale_time, "quantity", "unit_price"
    )
    labelled = _with_return_labels(
        known_sales.filter(is_training | is_scoring), returns
    )
    # One return labels all recent sales for that customer and product, so they must share a fold.
    fold = when(is_training, pmod(F.hash(*PURCHASE_KEY), lit(FOLDS))).otherwise(FOLDS)
    lines = materialize(with_category(labelled, products).withColumn("fold", fold))

    count_tasks = [
        partial(_out_of_fold_counts, lines.filter(is_training), group)
        for group in _GROUP_COLUMNS
    ]
    by_category, by_product, by_customer = concurrently(sales.sparkSession, count_tasks)
    sold_count, returned_count = by_category.agg(
        *(F.sum(get(name, FOLDS)) for name in ("sold", "back"))
    ).first()
    global_rate = lit(((returned_count or 0) + 0.5) / ((sold_count or 0) + 1))
    lines = _with_smoothed_rate(lines, by_category, "category", global_rate)
    lines = _with_smoothed_rate(lines, by_product, "product_code", col("category_rate"))
    lines = _with_smoothed_rate(lines, by_customer, "customer_id", global_rate)
    features = [
        *(log(f"{group}_rate") for group in _GROUP_COLUMNS),
        *(log1p(greatest(name, lit(0))) for name in ("quantity", "unit_price")),
    ]
    risk = fit_logistic_regression(lines.filter(is_training), features, "returned")
    return lines.filter(is_scoring).select("sale_id", "returned", risk.alias("risk"))


def predict_return_risk(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 9, 1),
    end: date = date(2023, 12, 1),
) -> DataFrame:
    """Estimate the probability that each sale line in a date range is returned within 30 days."""
    return score_return_risks(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_products"),
        start,
        end,
    )
