"""Forecast daily sale line counts per category.

A single category's daily counts are too noisy to estimate seasonality, so the forecast is top-down. Total
demand is modelled as recent level * last year's seasonal factor * weekday weight, then allocated to categories.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillbook.functions.dates import day_of
from tillbook.operators.joins import lookup, with_category
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_tables

HORIZON_DAYS = 28
BASELINE_DAYS = 28
LEVEL_DAYS = 84
# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
SEASON_DAYS = 14


def _seasonal_factors(history: DataFrame, first_offset: int) -> DataFrame:
    """Return each forecast day's expected total demand as a multiple of the mean over the last `LEVEL_DAYS`.

    `offset` is the number of days from the forecast start. Prior-year days that predate the history are
    imputed with the overall mean, so the seasonal effect weakens gradually as the history gets shorter.
    """
    offset, lines = col("offset"), col("lines")
    weekday = pmod(offset, lit(7)).alias("weekday")
    daily_totals = history.groupBy("offset").agg(F.sum(lines).alias("lines"))
    week_count = -first_offset // 7
    full_weeks = daily_totals.filter(offset >= -7 * week_count)
    full_weeks_total = full_weeks.agg(F.sum(lines)).scalar()
    weekday_totals = full_weeks.groupBy(weekday).agg(
        F.sum(lines).alias("weekday_lines")
    )
    weekday_weight = coalesce(
        7 * coalesce("weekday_lines", lit(0)) / full_weeks_total, lit(1.0)
    )

    daily_mean = daily_totals.agg(F.sum(lines) / -first_offset).scalar()

    def prior_year_mean(
        observed_lines: Column, window_start: Column, days: int
    ) -> Column:
        missing_days = least(
            greatest(first_offset + YEAR_DAYS - window_start, lit(0)), lit(days)
        )
        return (zeroifnull(observed_lines) + missing_days * daily_mean) / days

    prior_year = daily_totals.withColumn("offset", offset + YEAR_DAYS)
    level_lines = (
        prior_year.filter(offset.between(-LEVEL_DAYS, -1)).agg(F.sum(lines)).scalar()
    )
    prior_year_level = prior_year_mean(level_lines, lit(-LEVEL_DAYS), LEVEL_DAYS)
    window_offsets = explode(
        sequence(offset - SEASON_DAYS // 2 + 1, offset + SEASON_DAYS // 2)
    ).alias("offset")
    rolling_totals = (
        prior_year.select(window_offsets, lines)
        .groupBy("offset")
        .agg(F.sum(lines).alias("lines_around"))
    )
    prior_year_demand = prior_year_mean(
        col("lines_around"), offset - SEASON_DAYS // 2, SEASON_DAYS
    )
    seasonal_factor = coalesce(
        try_divide(prior_year_demand, prior_year_level), lit(1.0)
    )

    return (
        history.sparkSession.range(HORIZON_DAYS)
        .select(col("id").cast("int").alias("offset"))
        .select(offset, weekday)
        .join(weekday_totals, "weekday", "left")
        .join(rolling_totals, "offset", "left")
        .select(offset, (weekday_weight * seasonal_factor).alias("factor"))
    )


def forecast_demand(sales: DataFrame, products: DataFrame, start: date) -> DataFrame:
    """Return each category's forecast for the four weeks from `start`, with a flat baseline and actuals.

    Only sales before `start` are used for training.
    """
    offset, lines = col("offset"), col("lines")
    product_days = sales.groupBy(
        "product_code", datediff(day_of(), lit(start)).alias("offset")
    ).count()
    by_category = with_category(product_days, products).groupBy("category", "offset")
    daily_counts = materialize(by_category.agg(F.sum("count").alias("lines")))
    history = daily_counts.filter(offset < 0)
    first_offset = history.agg(F.min(offset)).first()[0] or -1

    def sum_trailing_lines(days: int) -> Column:
        return F.sum(when(offset >= -days, lines).otherwise(0))

    levels = history.groupBy("category").agg(
        (sum_trailing_lines(BASELINE_DAYS) / BASELINE_DAYS).alias("baseline_lines"),
        (sum_trailing_lines(LEVEL_DAYS) / min(LEVEL_DAYS, -first_offset)).alias(
            "level"
        ),
    )
    forecast_days = levels.withColumn(
        "offset", explode(sequence(lit(0), lit(HORIZON_DAYS - 1)))
    )
    return (
        lookup(forecast_days, daily_counts, ["category", "offset"])
        .join(_seasonal_factors(history, first_offset), "offset")
        .select(
            "category",
            date_add(lit(start), offset).alias("day"),
            coalesce(lines, lit(0)).alias("actual_lines"),
            "baseline_lines",
            (col("level") * col("factor")).alias("forecast_lines"),
        )
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 18)
) -> DataFrame:
    """Forecast four weeks of daily sale line counts per category, alongside actuals."""
    return forecast_demand(
        *read_tables(spark, data_dir, "dw_sales", "dw_products"), start
    )
