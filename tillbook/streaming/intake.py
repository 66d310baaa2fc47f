"""Append-only streaming jobs that ingest delivered files and route feed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.cleaning import clean_lines, raw_payload, add_raw_fields
from tillbook.operators.routing import REJECTED, route_lines
from tillbook.schemas import (
    CLEAN_LINES,
    LINE_FIELDS,
    TEXT,
    extend_schema,
    records_schema,
)
from tillbook.sources.deliveries import parse_deliveries, usable_records
from tillbook.sources.feeds import DAILY, Feed, standardise
from tillbook.sources.scratch import new_scratch_path
from tillbook.streaming.job import StreamJob
from tillbook.streaming.replay import replay
from tillbook.streaming.sinks import AppendOnlyTable

_ROUTED_LINES = extend_schema(CLEAN_LINES, reason=TEXT, raw_payload=TEXT, route=TEXT)


class FileIngest(StreamJob):
    """Appends the records of delivered CSV files to `staged`, deduplicating files by `file_id`.

    Records with too many fields are quarantined in `staged/status=overlong`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.staged = AppendOnlyTable(
            spark, f"{folder}/staged", records_schema(LINE_FIELDS), split_by="status"
        )

    def writers(self, deliveries: DataFrame) -> list[DataStreamWriter]:
        records = parse_deliveries(deliveries.dropDuplicates(["file_id"]))
        return [self._each_batch("files", records, self.staged.put)]

    def read(self) -> DataFrame:
        return usable_records(self.staged.read())


class LineRouter(StreamJob):
    """Cleans one feed's lines and appends each to one of three partitions under `lines`.

    The partitions are `route=sale`, `route=return` and `route=rejected`, and each can be read independently.
    Rejected lines retain their rejection reason and raw fields.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = DAILY):
        super().__init__(spark, folder)
        self.feed = feed
        self.outputs = AppendOnlyTable(
            spark, f"{folder}/lines", _ROUTED_LINES, split_by="route"
        )

    def writers(self, raw_lines: DataFrame) -> list[DataStreamWriter]:
        routed = route_lines(
            clean_lines(
                add_raw_fields(standardise(raw_lines, self.feed)), feeds=[self.feed]
            )
        )
        payload = when(col("route") == REJECTED, raw_payload())
        return [
            self._each_batch(
                "lines", routed.withColumn("raw_payload", payload), self.outputs.put
            )
        ]

    def read(self) -> DataFrame:
        return self.outputs.read()


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV deliveries as a stream and return the usable staged records."""
    return replay(
        FileIngest(spark, new_scratch_path(spark, "ingest")), data_dir, "feed_files"
    )


def stream_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily feed as a stream and return every line cleaned and routed, without deduplication."""
    return replay(
        LineRouter(spark, new_scratch_path(spark, "router")), data_dir, "daily_feed"
    ).select(
        "route",
        "reason",
        "invoice_no",
        "product_code",
        "quantity",
        "unit_price",
        "invoice_date_utc",
        "customer_id",
        "country",
    )
