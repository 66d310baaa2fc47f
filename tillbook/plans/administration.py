"""Initialise a warehouse and delete runs from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports.runs import summarise_tables, list_stored_ids
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_tables
from tillbook.warehouse.store import Warehouse, create_working_copy


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four tables from the data in `data_dir` and summarise them. Creation is idempotent."""
    seed_tables = read_tables(
        spark, data_dir, "dw_sales", "dw_returns", "dw_products", "dw_rejects"
    )
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse")).create(
        *seed_tables
    )
    return summarise_tables(warehouse.create(*seed_tables))


def delete_run_date(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 1, 14)
) -> DataFrame:
    """Delete all rows stored by one run and return the ids of the remaining rows."""
    warehouse = create_working_copy(spark, data_dir, "sales", "returns", "rejects")
    warehouse.withdraw_run(run_date)
    return list_stored_ids(warehouse)
