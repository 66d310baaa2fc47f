"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from tillbook.schemas import BUSINESS_KEY, DEFAULT_PRIORITY, UNKNOWN

TIE_BREAKERS = [
    "quantity",
    "unit_price",
    "customer_id",
    "country",
    "description",
    "invoice_date",
]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_no`.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles at most `limit`
    rows per task.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, treating null keys as equal."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank_no")


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions for `columns`, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def priority_order(
    columns: Sequence[str], priority_source: str = DEFAULT_PRIORITY
) -> list[Column]:
    """Return the sort order within a business key: the priority source first, then ascending values."""
    other_columns = [
        column for column in columns if column not in (*BUSINESS_KEY, *TIE_BREAKERS)
    ]
    return [
        col("source_dataset") != priority_source,
        *ascending_nulls_last([*TIE_BREAKERS, *other_columns]),
    ]


def deduplicate_lines(
    lines: DataFrame, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Deduplicate cleaned lines by business key, preferring the priority source.

    Duplicates within a feed are also dropped, and no values are summed. Remaining ties are broken by
    column values, so the result doesn't depend on row order.
    """
    order_by = priority_order(lines.columns, priority_source)
    return first_per_key(
        lines.fillna(UNKNOWN, "source_dataset"), BUSINESS_KEY, order_by
    )
