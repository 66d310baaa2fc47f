"""Sessionize each customer's orders by inactivity gap.

Spark's session windows must either drop rows behind a watermark or emit all sessions on every batch. This
job uses the stored sessions as its state, so an arbitrarily late row can still merge two sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, lit, sequence
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType

from tillbook.functions.dates import local_epoch_seconds, month_of
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import filter_known_customers
from tillbook.schemas import TEXT, TIME, TOTAL, schema_of
from tillbook.sources.scratch import new_scratch_path, short_lived
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import KeyedTable

SESSION_GAP = timedelta(minutes=30)

_SESSION_KEY = ["customer_id", "session_start", "session_end"]
_SESSIONS = schema_of(
    customer_id=TEXT,
    session_start=TIME,
    session_end=TIME,
    line_count=LongType(),
    gross_revenue=TOTAL,
    end_month=DateType(),
)


def as_sessions(sales: DataFrame) -> DataFrame:
    """Convert each sale line with a known customer into a single-line session."""
    return filter_known_customers(sales).select(
        "customer_id",
        col("invoice_date_utc").alias("session_start"),
        col("invoice_date_utc").alias("session_end"),
        lit(1).alias("line_count"),
        "gross_revenue",
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most `gap` (whole seconds) apart.

    Sessions that start in the same `gap`-sized time bucket always merge. Pre-aggregating them limits skew:
    the window sorts at most one row per bucket for each customer.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("line_count").alias("line_count"),
        total("gross_revenue").alias("gross_revenue"),
    ]
    time_bucket = floor(local_epoch_seconds(col("session_start")) / gap.total_seconds())
    window = Window.partitionBy("customer_id").orderBy("session_start")
    merge_cutoff = (
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    session_no = count_if("opens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sessions.groupBy("customer_id", time_bucket)
        .agg(*aggregations)
        .withColumn("opens", col("session_start") > merge_cutoff)
        .withColumn("session_no", session_no)
        .groupBy("customer_id", "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(start.cast("date"), end.cast("date")))


class CustomerSessions(StreamJob):
    """Maintains one row per shopping session in `sessions`, partitioned by end month."""

    def __init__(self, spark: SparkSession, job_dir: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, job_dir)
        self.gap = gap
        self.current = KeyedTable(
            spark, f"{job_dir}/sessions", _SESSIONS, _SESSION_KEY, "end_month"
        )

    def writers(self, sales: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch("sales", as_sessions(sales), self._merge)]

    def read(self) -> DataFrame:
        return self.current.read().drop("end_month")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(self.spark) as materialize:
            new_df = materialize(merge_sessions(batch_df, self.gap))
            candidates_df = materialize(
                self.current.find(lambda df: self._near(df, new_df), batch_id)
            )
            merged_df = merge_sessions(
                candidates_df.drop("end_month").unionByName(new_df), self.gap
            )
            updates_df = merged_df.withColumn("end_month", month_of("session_end"))
            self.current.put(updates_df, batch_id, removing=candidates_df)

    def _near(self, stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return stored sessions sharing a day with the same customer's new sessions, padded by the gap."""
        start = col("session_start")
        end = col("session_end")
        keys_df = new_df.select(
            "customer_id", _explode_days(start - self.gap, end + self.gap).alias("day")
        )
        (min_month,) = keys_df.agg(F.min(month_of("day"))).first()
        days_df = stored_df.filter(col("end_month") >= min_month).withColumn(
            "day", _explode_days(start, end)
        )
        return days_df.join(keys_df, ["customer_id", "day"], "left_semi")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored sales as a stream and return customer sessions with a 30-minute inactivity gap."""
    return replay(
        CustomerSessions(spark, new_scratch_path(spark, "sessions")),
        data_dir,
        "dw_sales",
    )
