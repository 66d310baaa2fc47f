"""Per-run control totals and summaries of the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillbook.functions.numbers import total
from tillbook.warehouse.store import RETURNS, SALES, Warehouse


def _with_product_count(summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    product_count = warehouse.products.read().agg(count("*").alias("row_count"))
    return summary.unionByName(
        product_count.withColumn("table_name", lit("products")),
        allowMissingColumns=True,
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts, units and amounts per fact table and run date, plus the product count."""
    fact_totals = (
        warehouse.table_of(fact)
        .read()
        .groupBy(lit(fact.table).alias("table_name"), "process_date")
        .agg(
            count("*").alias("row_count"),
            F.sum(fact.quantity).alias("units"),
            total(fact.amount).alias("amount"),
        )
        for fact in (SALES, RETURNS)
    )
    return _with_product_count(reduce(DataFrame.unionByName, fact_totals), warehouse)


def list_stored_ids(warehouse: Warehouse) -> DataFrame:
    """List the table, id, source and run date of every sale, return and logged reject."""
    ids_per_table = (
        table.read().select(
            lit(table.name).alias("table_name"),
            col(*table.key).alias("stored_id"),
            "source_dataset",
            "process_date",
        )
        for table in (warehouse.sales, warehouse.returns, warehouse.rejects)
    )
    return reduce(DataFrame.unionByName, ids_per_table)


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Compute the row count and id range per table and run date, plus the product count."""
    id_ranges = (
        list_stored_ids(warehouse)
        .groupBy("table_name", "process_date")
        .agg(
            count("*").alias("row_count"),
            F.min("stored_id").alias("first_id"),
            F.max("stored_id").alias("last_id"),
        )
    )
    return _with_product_count(id_ranges, warehouse)


def run_totals(facts: DataFrame) -> DataFrame:
    """Aggregate unioned facts into row counts, units and amounts per fact type, run date and source."""
    return facts.groupBy("fact", "process_date", "source_dataset").agg(
        count("*").alias("row_count"),
        F.sum("quantity").alias("units"),
        total("amount").alias("amount"),
        F.sum("net_revenue").alias("net_revenue"),
    )
