"""Validate streaming returns against the same customer's recent purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    months_between,
    sequence,
    to_date,
    transform,
    trunc,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType

from tillbook.analytics.returns import PURCHASE_KEY, with_time_window_totals
from tillbook.concurrency import concurrently
from tillbook.functions.dates import month_of
from tillbook.operators.cleaning import filter_known_customers
from tillbook.operators.joins import semi_join
from tillbook.operators.routing import RETURN, SALE
from tillbook.schemas import TEXT, TIME, extend_schema, schema_of
from tillbook.sources.scratch import new_scratch_path, short_lived
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import KeyedTable
from tillbook.warehouse.store import union_facts

RETURN_PERIOD = timedelta(hours=720)

_EVENT_KEY_SCHEMA = schema_of(
    customer_id=TEXT, product_code=TEXT, invoice_date_utc=TIME
)
_PURCHASES = extend_schema(
    _EVENT_KEY_SCHEMA,
    stored_id=LongType(),
    units_bought=IntegerType(),
    month=DateType(),
)
_RETURNS = extend_schema(
    _EVENT_KEY_SCHEMA, return_id=LongType(), quantity_returned=IntegerType()
)
_CHECKS = extend_schema(
    _RETURNS,
    sale_count=LongType(),
    units_bought=LongType(),
    covered=BooleanType(),
    month=DateType(),
)


def _overlapping_months(
    df: DataFrame, lookback: timedelta, lookahead: timedelta
) -> list[date]:
    """Return the months overlapping the interval from `lookback` before to `lookahead` after any invoice date."""
    first, last = (
        trunc(to_date(col("invoice_date_utc") + delta), "month")
        for delta in (-lookback, lookahead)
    )
    month_offsets = sequence(lit(0), months_between(last, first).cast("int"))
    months = transform(month_offsets, lambda offset: add_months(first, offset))
    return [month for (month,) in df.select(explode(months)).distinct().collect()]


class ReturnChecks(StreamJob):
    """Maintains each return from a known customer in `checks`, with the units bought in the preceding `period`.

    A stream-stream join would pair every return with every matching sale and keep both in state indefinitely.
    Instead, purchases are stored in a table partitioned by month, and each micro-batch computes totals only for
    its own returns and for stored returns with a new sale for the same customer and product.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = RETURN_PERIOD
    ):
        super().__init__(spark, folder)
        self.period = period
        self.purchases = KeyedTable(
            spark,
            f"{folder}/purchases",
            _PURCHASES,
            ["stored_id"],
            "month",
            partitioned_changes=True,
        )
        self.current = KeyedTable(
            spark, f"{folder}/checks", _CHECKS, ["return_id"], "month"
        )

    def keyed_tables(self) -> list[KeyedTable]:
        return [self.current, self.purchases]

    def writers(self, sales: DataFrame, returns: DataFrame) -> list[DataStreamWriter]:
        facts = filter_known_customers(union_facts(sales, returns))
        projected = facts.select(
            "fact", "stored_id", *_EVENT_KEY_SCHEMA.names, "quantity"
        )
        return [self._each_batch("facts", projected, self._merge)]

    def read(self) -> DataFrame:
        return self.current.read().drop(*_EVENT_KEY_SCHEMA.names, "month")

    def _merge(self, facts: DataFrame, batch_id: int) -> None:
        sales = facts.filter(col("fact") == SALE).withColumnRenamed(
            "quantity", "units_bought"
        )
        returns = facts.filter(col("fact") == RETURN).select(
            *_EVENT_KEY_SCHEMA.names, "stored_id", "quantity"
        )
        with short_lived(self.spark) as materialize:
            stale_returns, new_returns = concurrently(
                self.spark,
                [
                    lambda: self._take_in(materialize(sales), batch_id),
                    lambda: materialize(returns.toDF(*_RETURNS.names)),
                ],
            )
            returns_to_check = materialize(
                stale_returns.unionByName(new_returns).distinct()
            )
            purchases = self.purchases_for(returns_to_check, batch_id)
            with_totals = with_time_window_totals(
                returns_to_check, purchases, self.period, keep=materialize
            )
            is_covered = col("units_bought") >= col("quantity_returned")
            self.current.put(
                with_totals.withColumns({"covered": is_covered, "month": month_of()}),
                batch_id,
            )

    def _take_in(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's `sales` and find the previously checked returns they may affect."""
        self.purchases.put(sales.withColumn("month", month_of()), batch_id)
        month_filter = col("month").isin(
            _overlapping_months(sales, timedelta(0), self.period)
        )
        checks = self.current.find(
            lambda df: semi_join(df.filter(month_filter), sales, PURCHASE_KEY), batch_id
        )
        return checks.select(*_RETURNS.names)

    def purchases_for(self, returns: DataFrame, batch_id: int) -> DataFrame:
        """Find candidate purchases for `returns` up to and including `batch_id`, pruning partitions by month."""
        month_filter = col("month").isin(
            _overlapping_months(returns, self.period, timedelta(0))
        )
        purchases = self.purchases.find(
            lambda df: semi_join(df.filter(month_filter), returns, PURCHASE_KEY),
            batch_id + 1,
        )
        return purchases.drop("stored_id", "month").withColumn("sale_count", lit(1))


def stream_return_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales and returns, checking each known customer's returns against their prior 30 days of purchases."""
    return replay(
        ReturnChecks(spark, new_scratch_path(spark, "checks")),
        data_dir,
        "dw_sales",
        "dw_returns",
    )
