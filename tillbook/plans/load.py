"""The load job, and entry points that run its steps against a copy of a data directory's warehouse tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillbook.concurrency import concurrently
from tillbook.operators.cleaning import parse_payload, add_raw_fields
from tillbook.operators.constraints import filter_violations
from tillbook.operators.naming import derive_canonical_names
from tillbook.operators.routing import REJECTED, filter_by_route
from tillbook.plans.transform import route_feeds
from tillbook.reports.runs import control_totals
from tillbook.schemas import DAILY_SOURCE, DEFAULT_REJECT_TABLE
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import (
    DEFAULT_RUN_DATE,
    read_batch,
    read_tables,
    unify_feeds,
)
from tillbook.warehouse.catalog import upsert_products
from tillbook.warehouse.facts import load_returns, load_sales, prepare_returns
from tillbook.warehouse.rejects import build_reject_entries, log_rejects
from tillbook.warehouse.store import RETURNS, SALES, Warehouse, create_working_copy


def load_run(warehouse: Warehouse, pending_dir: str, run_date: date) -> None:
    """Load one run's pending catalog entries and then its facts from `pending_dir`. Safe to retry.

    A fact is loaded even if its product code is not in the catalog. An empty batch leaves its table unchanged.
    """
    pending_tables = ("catalog_feed", "pending_sales", "pending_returns")
    catalog_entries, sales, returns = (
        read_batch(warehouse.spark, pending_dir, name, run_date)
        for name in pending_tables
    )
    upsert_products(warehouse.create(), catalog_entries, run_date)
    concurrently(
        warehouse.spark,
        [
            lambda: load_sales(warehouse, sales, run_date),
            lambda: load_returns(warehouse, returns, run_date),
        ],
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load one run's pending catalog entries, sales and returns, and report control totals."""
    warehouse = create_working_copy(spark, data_dir, "products", "sales", "returns")
    load_run(warehouse, data_dir, run_date)
    return control_totals(warehouse)


def load_sales_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert one run's pending sales, replacing that run date's rows, and return the sales table."""
    warehouse = create_working_copy(spark, data_dir, "sales")
    load_sales(
        warehouse, read_batch(spark, data_dir, "pending_sales", run_date), run_date
    )
    return warehouse.sales.read()


def load_returns_batch(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load one run's pending returns with their derived values and dates, and return the returns table."""
    warehouse = create_working_copy(spark, data_dir, "returns")
    load_returns(
        warehouse, read_batch(spark, data_dir, "pending_returns", run_date), run_date
    )
    return warehouse.returns.read()


def reload_one_source(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    source: str = DAILY_SOURCE,
) -> DataFrame:
    """Reload one source for a run date and return the sales table. Other sources' rows are unchanged."""
    warehouse = create_working_copy(spark, data_dir, "sales")
    load_sales(
        warehouse,
        read_batch(spark, data_dir, "pending_sales", run_date),
        run_date,
        source=source,
    )
    return warehouse.sales.read()


def upsert_partial_columns(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert corrections, preserving stored ids and `return_value`, and return the returns table."""
    warehouse = create_working_copy(spark, data_dir, "returns")
    corrections = read_batch(spark, data_dir, "pending_returns", run_date)
    load_returns(
        warehouse, corrections, run_date, replace=False, without=["return_value"]
    )
    return warehouse.returns.read()


def upsert_product_catalog(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert one run's catalog entries and return the product table."""
    warehouse = create_working_copy(spark, data_dir, "products")
    upsert_products(
        warehouse, read_batch(spark, data_dir, "catalog_feed", run_date), run_date
    )
    return warehouse.products.read()


def upsert_derived_catalog(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Upsert the product names derived from the feeds, with default attributes, and return the product table."""
    warehouse = create_working_copy(spark, data_dir, "products")
    upsert_products(
        warehouse,
        materialize(derive_canonical_names(unify_feeds(spark, data_dir))),
        run_date,
    )
    return warehouse.products.read()


def load_reject_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    reject_table: str = DEFAULT_REJECT_TABLE,
) -> DataFrame:
    """Log the feeds' rejected lines for a run, and return the reject log with each payload's invoice number."""
    warehouse = create_working_copy(
        spark, data_dir, "rejects", reject_table=reject_table
    )
    rejected = filter_by_route(
        route_feeds(add_raw_fields(unify_feeds(spark, data_dir))), REJECTED
    )
    log_rejects(warehouse, build_reject_entries(rejected), run_date)
    invoice_no = parse_payload("raw_payload")["invoice_no"].alias("invoice_no")
    return warehouse.rejects.read().select(
        "rejected_id",
        "process_date",
        "source_dataset",
        "reason",
        invoice_no,
        "raw_payload",
        "rejected_at",
    )


def check_storage_constraints(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the pending rows of any run that violate a warehouse constraint, each with the violated rule."""
    sales, returns = read_tables(spark, data_dir, "pending_sales", "pending_returns")
    violations = (
        filter_violations(fact.rules.check(batch, strict)).select(
            lit(fact.label).alias("fact"), "row_id", "run_date", "broken_rule"
        )
        for fact, batch in (
            (SALES, sales),
            (RETURNS, prepare_returns(returns, col("run_date"))),
        )
    )
    return reduce(DataFrame.unionByName, violations)
