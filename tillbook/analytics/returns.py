"""Match returns to purchases by customer, product and time, since no foreign key links them.

To avoid a many-to-many join, sales and returns are unioned into one timeline and scanned in slices.
This keeps the work linear and spreads a high-volume customer across many tasks.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tillbook.functions.dates import day_of
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import semi_join
from tillbook.operators.ordered import cut_into_slices, running_by_key
from tillbook.sources.scratch import Materializer, materialize
from tillbook.sources.tables import read_tables

PURCHASE_KEY = ["customer_id", "product_code"]

# Sales sort first on ties, since a return may reverse a sale with the same timestamp.
_TIMELINE_ORDER = ["invoice_date_utc", "is_return", "id"]


def _build_timeline(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Union all returns and their candidate sales into a sliced timeline. Guest returns never match a sale."""

    def to_events(
        df: DataFrame, is_return: bool, id_column: str, units_column: str
    ) -> DataFrame:
        return df.select(
            *PURCHASE_KEY,
            "invoice_date_utc",
            lit(is_return).alias("is_return"),
            col(id_column).alias("id"),
            col(units_column).cast("bigint").alias("units"),
        )

    sold = to_events(
        semi_join(filter_known_customers(sales), returns, PURCHASE_KEY),
        False,
        "sale_id",
        "quantity",
    )
    returned = to_events(returns, True, "return_id", "quantity_returned")
    return cut_into_slices(sold.unionByName(returned), PURCHASE_KEY, _TIMELINE_ORDER)


def find_latest_purchases(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """As-of join each return to the latest sale at or before it for the same customer and product, if any."""
    sale = when(~col("is_return"), struct("invoice_date_utc", "id", "units"))
    return (
        running_by_key(
            _build_timeline(sales, returns),
            PURCHASE_KEY,
            _TIMELINE_ORDER,
            {"sale": (F.max, sale)},
        )
        .filter("is_return")
        .select(
            col("id").alias("return_id"),
            col("sale.id").alias("sale_id"),
            datediff(day_of(), day_of("sale.invoice_date_utc")).alias("days_between"),
            (col("units") > col("sale.units")).alias("exceeds_sale"),
        )
    )


def _assign_unit_ranges(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Number each key's sold units sequentially and assign every event a unit range (`start`, `end`].

    A sale covers the units it adds. A return covers the next unallocated units, excluding any sold after
    it. The cumulative unmatched quantity equals the maximum excess of returned over sold units so far,
    so the FIFO queue reduces to a running sum followed by a running maximum.
    """
    timeline = _build_timeline(
        sales.filter(col("quantity") > 0), returns.filter(col("quantity_returned") > 0)
    )
    is_return = col("is_return")
    units = col("units")
    sum_aggs = {
        "sold": (F.sum, when(is_return, 0).otherwise(units)),
        "returned": (F.sum, when(is_return, units).otherwise(0)),
    }
    excess = col("returned") - col("sold")
    totals = running_by_key(timeline, PURCHASE_KEY, _TIMELINE_ORDER, sum_aggs)
    peak_agg = {"peak": (F.max, excess)}
    with_peak = running_by_key(
        totals, PURCHASE_KEY, _TIMELINE_ORDER, peak_agg, include_current=False
    )
    unmatched_before = greatest("peak", lit(0))
    unmatched_after = greatest(unmatched_before, excess)
    start = (
        when(is_return, col("returned") - unmatched_before).otherwise(col("sold"))
        - units
    )
    end = when(is_return, col("returned") - unmatched_after).otherwise(col("sold"))
    return with_peak.select(
        *PURCHASE_KEY, is_return, "id", units, start.alias("start"), end.alias("end")
    )


def _select_unmatched_units(ranges: DataFrame) -> DataFrame:
    unmatched_units = (col("units") - (col("end") - col("start"))).alias("units")
    return (
        ranges.filter("is_return")
        .select(col("id").alias("return_id"), unmatched_units)
        .filter("units > 0")
    )


def find_unmatched_units(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Find returns that exceed the customer's unreturned purchases to date, with the excess in `units`."""
    return _select_unmatched_units(_assign_unit_ranges(sales, returns))


def allocate_returns_fifo(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Allocate each return's units to the customer's oldest prior sales that still have unallocated units.

    Unmatched units produce one row with a null `sale_id` and are never allocated to a later sale.
    """
    order_by = ["start", "is_return", "id"]
    ranges = cut_into_slices(
        _assign_unit_ranges(sales, returns), PURCHASE_KEY, order_by
    )

    def build_latest_agg(condition: Column) -> tuple:
        return F.max, when(condition, struct("end", "id"))

    # Every overlap between a sale range and a return range begins at the start of one of them.
    latest_aggs = {
        "sale": build_latest_agg(~col("is_return")),
        "refund": build_latest_agg(col("is_return")),
    }
    allocations = (
        running_by_key(
            ranges.filter(col("end") > col("start")),
            PURCHASE_KEY,
            order_by,
            latest_aggs,
        )
        .dropna(subset=list(latest_aggs))
        .select(
            col("refund.id").alias("return_id"),
            col("sale.id").alias("sale_id"),
            (least("sale.end", "refund.end") - col("start")).alias("units"),
        )
        .filter("units > 0")
    )
    return allocations.unionByName(
        _select_unmatched_units(ranges), allowMissingColumns=True
    )


def with_time_window_totals(
    df: DataFrame,
    events: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    keep: Materializer = materialize,
) -> DataFrame:
    """Add totals of `events` for each row's customer and product over an inclusive window around its timestamp.

    Rows in `df` must be distinct. Every column of `events` except the key and `invoice_date_utc` is summed.
    A window's sum is the running total at its end minus the running total just before its start.
    """
    timestamp = col("invoice_date_utc")
    measures = [
        name
        for name in events.columns
        if name not in (*PURCHASE_KEY, "invoice_date_utc")
    ]
    bounds = stack(
        lit(2), timestamp - before, lit(-1), timestamp + after, lit(1)
    ).alias("at", "sign")
    # The hash allows many rows with the same timestamp to be split across slices.
    probes = df.select("*", bounds, xxhash64(*df.columns).alias("row_hash"))
    deltas = (
        events.groupBy(*PURCHASE_KEY, timestamp.alias("at"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("sign", lit(0))
    )
    # `sign` breaks timestamp ties: window starts first, then events, then window ends.
    order_by = ["at", "sign", "row_hash"]
    timeline = cut_into_slices(
        probes.unionByName(deltas, allowMissingColumns=True),
        PURCHASE_KEY,
        order_by,
        keep,
    )
    return (
        running_by_key(
            timeline,
            PURCHASE_KEY,
            order_by,
            {f"{name}_so_far": (F.sum, name) for name in measures},
        )
        .filter(col("sign") != 0)
        .groupBy(*df.columns)
        .agg(
            *(
                total(col("sign") * col(f"{name}_so_far"), "bigint").alias(name)
                for name in measures
            )
        )
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each return to the purchase it most likely reverses."""
    return find_latest_purchases(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns")
    )


def allocate_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to prior purchases in FIFO order, so that no unit is returned twice."""
    return allocate_returns_fifo(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns")
    )
