"""The warehouse: two fact tables, the product catalog, the reject log and the quarantine tables."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tillbook import schemas
from tillbook.concurrency import concurrently
from tillbook.operators.constraints import (
    RETURN_CONSTRAINTS,
    SALE_CONSTRAINTS,
    TableConstraints,
    filter_violations,
)
from tillbook.operators.routing import RETURN, SALE
from tillbook.sources import files
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import read_table
from tillbook.warehouse.table import Table

_LOADED_TABLES = ("sales", "returns", "products")


@dataclass(frozen=True)
class FactSpec:
    """The label, table name, constraints and column names specific to a fact table."""

    label: str
    table: str
    rules: TableConstraints
    id: str
    quantity: str
    amount: str

    def table_in(self, spark: SparkSession, root: str) -> Table:
        """Return the fact table under the `root` directory."""
        path = f"{root}/{self.table}"
        return Table(
            spark,
            path,
            self.rules.schema,
            [self.id],
            "process_date",
            "invoice_date_utc",
        )


SALES = FactSpec(
    SALE, "sales", SALE_CONSTRAINTS, "sale_id", "quantity", "gross_revenue"
)
RETURNS = FactSpec(
    RETURN,
    "returns",
    RETURN_CONSTRAINTS,
    "return_id",
    "quantity_returned",
    "return_value",
)


class Warehouse:
    """The tables under one root directory. Facts and rejects are partitioned by the run that loaded them."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reject_table: str = schemas.DEFAULT_REJECT_TABLE,
    ):
        is_valid_name = reject_table.isidentifier() and not reject_table.startswith("_")
        if not is_valid_name or reject_table in (*_LOADED_TABLES, "quarantine"):
            raise ValueError(f"{reject_table!r} can't be the name of the reject log")
        self.spark = spark
        self.root = root
        self.sales = SALES.table_in(spark, root)
        self.returns = RETURNS.table_in(spark, root)
        self.products = Table(
            spark, f"{root}/products", schemas.PRODUCTS, ["product_code"]
        )
        self.rejects = Table(
            spark,
            f"{root}/{reject_table}",
            schemas.REJECTS,
            ["rejected_id"],
            "process_date",
        )

    def create(
        self,
        sales: DataFrame | None = None,
        returns: DataFrame | None = None,
        products: DataFrame | None = None,
        rejects: DataFrame | None = None,
    ) -> "Warehouse":
        """Create each missing table with any initial data given for it. Existing tables are left unchanged."""
        tables = (self.sales, self.returns, self.products, self.rejects)
        initial_loads = zip(tables, (sales, returns, products, rejects))
        concurrently(
            self.spark, [partial(table.create, df) for table, df in initial_loads]
        )
        return self

    def table_of(self, fact: FactSpec) -> Table:
        """Return the table that stores `fact`."""
        return self.sales if fact is SALES else self.returns

    def read_facts(self) -> DataFrame:
        """Read sales and returns with a common schema, without their surrogate keys."""
        return union_facts(self.sales.read(), self.returns.read()).drop("stored_id")

    def register_views(self) -> None:
        """Register the current contents of the four tables as temporary views with the same names."""
        for table in (self.sales, self.returns, self.products, self.rejects):
            table.read().createOrReplaceTempView(table.name)

    def withdraw_run(self, run_date: date) -> None:
        """Delete a run's facts, rejects and quarantined rows. Values that it overwrote aren't restored."""
        files.write_text_atomic(
            self.spark, f"{self._withdrawal_notes(run_date)}/{uuid4().hex}"
        )
        tables = [
            self.sales,
            self.returns,
            self.rejects,
            *map(self.quarantine_of, _LOADED_TABLES),
        ]
        concurrently(
            self.spark, [partial(table.recover().clear, [run_date]) for table in tables]
        )

    def times_withdrawn(self, run_date: date) -> int:
        """Count a run's withdrawals. A record of completed work is valid only while this count is unchanged."""
        return len(files.list_names(self.spark, self._withdrawal_notes(run_date)))

    def _withdrawal_notes(self, run_date: date) -> str:
        return f"{self.root}/_journal/_withdrawn/{run_date}"

    def quarantine_of(self, table_name: str) -> Table:
        """Return the quarantine table for `table_name`. It is created on the first load."""
        path = f"{self.root}/quarantine/{table_name}"
        return Table(self.spark, path, schemas.QUARANTINE, ["payload"], "process_date")

    def quarantine(
        self,
        table_name: str,
        checked_df: DataFrame,
        run_dates: Collection[date],
        load_type: str,
    ) -> None:
        """Quarantine the rows of `checked_df` that violate a constraint, partitioned by their `run_date`.

        Replaces the rows that an earlier attempt of the same `load_type` quarantined for `run_dates`.
        """
        target = self.quarantine_of(table_name).create().recover()
        invalid_df = filter_violations(checked_df).select(
            "broken_rule",
            row_as_json(checked_df).alias("payload"),
            lit(load_type).alias("load"),
            col("run_date").alias("process_date"),
        )
        other_loads_df = target.read(run_dates).filter(col("load") != load_type)
        target.replace(other_loads_df.unionByName(invalid_df), run_dates)


def row_as_json(checked_df: DataFrame) -> Column:
    """Serialize all columns except `broken_rule` as a JSON object, including nulls."""
    row = struct(*(column for column in checked_df.columns if column != "broken_rule"))
    return to_json(row, {"ignoreNullFields": "false"})


def union_facts(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Union both fact tables, with `fact` as the discriminator. `amount` is gross revenue or return value."""

    def to_common_schema(df: DataFrame, fact: FactSpec) -> DataFrame:
        return df.select(
            lit(fact.label).alias("fact"),
            col(fact.id).alias("stored_id"),
            *schemas.STORAGE_KEY,
            col(fact.quantity).alias("quantity"),
            "unit_price",
            col(fact.amount).alias("amount"),
            "net_revenue",
            "country",
            "customer_id",
            "process_date",
        )

    padded_returns = returns.withColumn("net_revenue", lit(None).cast(schemas.AMOUNT))
    return to_common_schema(sales, SALES).unionByName(
        to_common_schema(padded_returns, RETURNS)
    )


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    reject_table: str = schemas.DEFAULT_REJECT_TABLE,
) -> Warehouse:
    """Create a warehouse in the scratch directory with copies of the named `dw_` tables from `data_dir`."""
    source_dfs = {
        name: read_table(spark, data_dir, f"dw_{name}") for name in table_names
    }
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), reject_table).create(
        **source_dfs
    )
