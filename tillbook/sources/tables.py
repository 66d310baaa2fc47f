"""Read tables from a data directory holding one Parquet dataset per table, named `<table>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook import schemas
from tillbook.sources.feeds import DAILY, HISTORY, Feed, union_feeds

TABLES = {
    "feed_files": schemas.DELIVERIES,
    "daily_feed": DAILY.schema,
    "history_feed": HISTORY.schema,
    "catalog_feed": schemas.CATALOG_ENTRIES,
    "pending_sales": schemas.PENDING_SALES,
    "pending_returns": schemas.PENDING_RETURNS,
    "dw_sales": schemas.SALES,
    "dw_returns": schemas.RETURNS,
    "dw_products": schemas.PRODUCTS,
    "dw_rejects": schemas.REJECTS,
}

# Run date used by jobs on a data directory when none is specified.
DEFAULT_RUN_DATE = date(2024, 1, 15)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_batch(
    spark: SparkSession, data_dir: str, name: str, run_date: date
) -> DataFrame:
    """Read the rows of a staging table for `run_date`."""
    return read_table(spark, data_dir, name).filter(col("run_date") == run_date)


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read each feed's raw lines with its original column names."""
    return dict(
        zip(
            (DAILY, HISTORY), read_tables(spark, data_dir, "daily_feed", "history_feed")
        )
    )


def unify_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw feeds into the common schema, tagged by source, with missing-value markers as null."""
    return union_feeds(read_feeds(spark, data_dir))
