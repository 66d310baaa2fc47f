"""Extract job: stage CSV records as one Parquet dataset per feed, without applying business rules.

Usable lines go to the `status=usable` partition. Records with too many fields are quarantined, with their
raw text, in `status=overlong`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.schemas import LINE_FIELDS, records_schema
from tillbook.sources.deliveries import parse_deliveries, usable_records
from tillbook.sources.feeds import DAILY, HISTORY, Feed
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table


def staged_path(staging: str, feed: Feed) -> str:
    """Return the path of a feed's staged dataset."""
    return f"{staging}/{feed.source}"


def read_staged(spark: SparkSession, staging: str, feed: Feed) -> DataFrame:
    """Read the usable lines of a feed's staged dataset with its explicit all-string schema."""
    return usable_records(
        spark.read.schema(records_schema(feed.columns)).parquet(
            staged_path(staging, feed)
        )
    )


def stage_feed(records: DataFrame, feed: Feed, staging: str) -> DataFrame:
    """Overwrite the staged dataset with `records`, using the feed's column names, and read back usable lines."""
    writer = records.withColumnsRenamed(
        dict(zip(LINE_FIELDS, feed.columns))
    ).write.partitionBy("status")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        staged_path(staging, feed)
    )
    return read_staged(records.sparkSession, staging, feed)


def read_delivered_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Parse the records from all of a feed's files in `data_dir`."""
    deliveries = read_table(spark, data_dir, "feed_files")
    return parse_deliveries(deliveries.filter(col("source_dataset") == feed.source))


def extract_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the daily feed's CSV files as all-string records, tagged with their file and source."""
    return stage_feed(
        read_delivered_records(spark, data_dir, DAILY),
        DAILY,
        new_scratch_path(spark, "staging"),
    )


def extract_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the history feed's CSV files, which have their own column names."""
    return stage_feed(
        read_delivered_records(spark, data_dir, HISTORY),
        HISTORY,
        new_scratch_path(spark, "staging"),
    )
