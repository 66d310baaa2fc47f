"""Upsert a stream of new and corrected sale lines into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.constraints import filter_violations
from tillbook.schemas import STORAGE_KEY, text_schema
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import AppendOnlyTable
from tillbook.warehouse.facts import upsert_facts
from tillbook.warehouse.store import SALES, Warehouse, row_as_json, create_working_copy

_VALUE_COLUMNS = [
    "quantity",
    "unit_price",
    "gross_revenue",
    "net_revenue",
    "country",
    "customer_id",
]


class SalesUpsert(StreamJob):
    """Upserts pending sales into a warehouse, without deletes, and writes invalid rows to `quarantine`.

    The state store holds the latest row per key, by run date and row id, so a stale correction that
    arrives late has no effect.
    """

    def __init__(self, warehouse: Warehouse, job_dir: str):
        super().__init__(warehouse.spark, job_dir)
        self.sales = warehouse.sales
        self.quarantine = AppendOnlyTable(
            self.spark, f"{job_dir}/quarantine", text_schema("broken_rule", "payload")
        )

    def writers(self, pending_sales: DataFrame) -> list[DataStreamWriter]:
        checked_df = SALES.rules.check(pending_sales)
        latest = F.max(
            struct(col("run_date").alias("process_date"), "row_id", *_VALUE_COLUMNS)
        )
        latest_df = (
            SALES.rules.storable(checked_df)
            .groupBy(*STORAGE_KEY)
            .agg(latest.alias("latest"))
        )
        invalid_df = filter_violations(checked_df).select(
            "broken_rule", row_as_json(checked_df).alias("payload")
        )
        return [
            self._each_batch(
                "sales",
                latest_df.select(*STORAGE_KEY, "latest.*"),
                self._merge,
                mode="update",
            ),
            self._each_batch("quarantine", invalid_df, self.quarantine.put),
        ]

    def read(self) -> DataFrame:
        return self.sales.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_facts(self.sales, SALES, batch_df)


def stream_upsert_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending sales from all runs as a stream and return the resulting sales table."""
    job = SalesUpsert(
        create_working_copy(spark, data_dir, "sales"), new_scratch_path(spark, "upsert")
    )
    return replay(job, data_dir, "pending_sales")
