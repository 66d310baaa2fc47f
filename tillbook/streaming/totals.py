"""Maintain daily gross revenue, returns and net revenue per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from tillbook.functions.dates import month_of
from tillbook.reports.revenue import aggregate_product_days
from tillbook.schemas import TEXT, TOTAL, schema_of
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import KeyedTable

_TOTALS = schema_of(
    product_code=TEXT,
    day=DateType(),
    sale_count=LongType(),
    return_count=LongType(),
    gross_revenue=TOTAL,
    return_value=TOTAL,
    true_net=TOTAL,
    line_rule_net=TOTAL,
    month=DateType(),
)


class DailyTotals(StreamJob):
    """Maintains one row per product and UTC day in `totals`. A return may arrive before that day's sales.

    `true_net` subtracts the day's returns once. `line_rule_net` subtracts them once per sale line, matching
    the daily run. The running totals are held in Spark's state store.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.current = KeyedTable(
            spark, f"{job_dir}/totals", _TOTALS, ["product_code", "day"], "month"
        )

    def writers(self, sales: DataFrame, returns: DataFrame) -> list[DataStreamWriter]:
        gross_revenue = col("gross_revenue")
        return_value = col("return_value")
        totals_df = aggregate_product_days(sales, returns).withColumns(
            {
                "true_net": (gross_revenue - return_value).cast(TOTAL),
                "line_rule_net": (
                    gross_revenue - col("sale_count") * return_value
                ).cast(TOTAL),
                "month": month_of("day"),
            }
        )
        return [
            self._each_batch(
                "totals",
                totals_df.select(*_TOTALS.names),
                self.current.put,
                mode="update",
            )
        ]

    def read(self) -> DataFrame:
        return self.current.read().drop("month")


def stream_daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored sales and returns as streams and return daily totals per product."""
    return replay(
        DailyTotals(spark, new_scratch_path(spark, "totals")),
        data_dir,
        "dw_sales",
        "dw_returns",
    )
