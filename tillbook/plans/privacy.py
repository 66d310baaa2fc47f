"""Anonymise the ids of lapsed customers, preserving every line and all revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_replace,
    to_json,
    transform_values,
    when,
)

from tillbook.functions.text import has_text, null_if_missing, strip
from tillbook.operators.cleaning import parse_payload
from tillbook.operators.joins import lookup
from tillbook.schemas import AMOUNT, TEXT, TIME, UNKNOWN
from tillbook.sources.scratch import new_scratch_path, short_lived
from tillbook.sources.tables import read_tables
from tillbook.warehouse.store import RETURNS, SALES, Warehouse

DEFAULT_CUTOFF = date(2023, 1, 15)


class IncompleteAnonymisationError(RuntimeError):
    """Raised when the target warehouse already contains customer ids that must be anonymised."""


def _normalised_customer_id() -> Column:
    """Return `customer_id` without padding or a trailing '.0', or null if it is missing or unknown."""
    has_customer_id = (
        has_text("customer_id") & null_if_missing("customer_id").isNotNull()
    )
    return when(
        has_customer_id,
        nullif(regexp_replace(strip("customer_id"), r"\.0\z", ""), lit(UNKNOWN)),
    )


def _with_customer_id(rejects: DataFrame) -> DataFrame:
    return rejects.withColumn(
        "customer_id", parse_payload("raw_payload")["customer_id"]
    )


def _flag_lapsed(df: DataFrame, active_customers: DataFrame) -> DataFrame:
    """Add a `lapsed` flag, true for rows with a known customer who is not in `active_customers`."""
    joined = lookup(
        df.withColumn("customer", _normalised_customer_id()),
        active_customers.withColumn("active", lit(True)),
        ["customer"],
    )
    return joined.select(
        *df.columns, (isnotnull("customer") & isnull("active")).alias("lapsed")
    )


def _anonymise_column(
    df: DataFrame, active_customers: DataFrame, column: str, replacement: Column
) -> DataFrame:
    return _flag_lapsed(df, active_customers).withColumn(
        column, when(col("lapsed"), replacement).otherwise(col(column))
    )


def anonymise(
    sales: DataFrame,
    returns: DataFrame,
    rejects: DataFrame,
    target: Warehouse,
    cutoff: date = DEFAULT_CUTOFF,
    products: DataFrame | None = None,
) -> Warehouse:
    """Populate the new warehouse `target`, masking customers with no sale or return since `cutoff` as 'UNKNOWN'.

    Ids are replaced in both fact tables and in the reject log's payloads, whose other fields are preserved.
    Masking happens before the write, so no file or earlier version in `target` contains an erased id. The
    source tables still contain them, and their owner is responsible for retiring them. Each table is created
    atomically, and a rerun creates any that an interrupted run left missing.
    """
    payload = from_json("raw_payload", "map<string, variant>")
    unknown = lit(UNKNOWN).cast("variant")
    masked_payload = transform_values(
        payload, lambda key, value: when(key == "customer_id", unknown).otherwise(value)
    )
    facts = sales.select("customer_id", "invoice_date_utc").union(
        returns.select("customer_id", "invoice_date_utc")
    )
    recent_facts = facts.filter(col("invoice_date_utc") >= lit(cutoff).cast(TIME))
    with short_lived(target.spark) as materialize:
        active_customers = materialize(
            recent_facts.select(_normalised_customer_id().alias("customer"))
            .dropna()
            .distinct()
        )
        for table in filter(
            lambda candidate: candidate.exists(),
            (target.sales, target.returns, target.rejects),
        ):
            stored = (
                _with_customer_id(table.read())
                if table is target.rejects
                else table.read()
            )
            if not _flag_lapsed(stored, active_customers).filter("lapsed").isEmpty():
                raise IncompleteAnonymisationError(table.path)
        return target.create(
            *(
                _anonymise_column(df, active_customers, "customer_id", lit(UNKNOWN))
                for df in (sales, returns)
            ),
            products,
            _anonymise_column(
                _with_customer_id(rejects),
                active_customers,
                "raw_payload",
                to_json(masked_payload),
            ),
        )


def anonymise_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Copy the warehouse with lapsed customers' ids anonymised, and return all its fact and reject rows."""
    target = Warehouse(spark, warehouse_dir or new_scratch_path(spark, "warehouse"))
    anonymise(
        *read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_rejects"),
        target,
        cutoff,
    )

    def select_output_columns(
        table_name: str, df: DataFrame, id_column: str, amount: Column, payload: Column
    ) -> DataFrame:
        return df.select(
            lit(table_name).alias("table_name"),
            col(id_column).alias("stored_id"),
            "customer_id",
            amount.cast(AMOUNT).alias("amount"),
            payload.cast(TEXT).alias("raw_payload"),
            "process_date",
        )

    reject_log = _with_customer_id(target.rejects.read())
    result = select_output_columns(
        target.rejects.name, reject_log, "rejected_id", lit(None), col("raw_payload")
    )
    for fact in (SALES, RETURNS):
        stored = target.table_of(fact).read()
        result = result.union(
            select_output_columns(
                fact.table, stored, fact.id, col(fact.amount), lit(None)
            )
        )
    return result
