"""Compute a sales load's change set, for dry runs and incremental refresh of the monthly summary."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import DateType, LongType

from tillbook.functions.dates import month_of
from tillbook.functions.numbers import total
from tillbook.schemas import STORAGE_KEY, TEXT, TOTAL, schema_of
from tillbook.sources.scratch import materialize, new_scratch_path, short_lived
from tillbook.sources.tables import DEFAULT_RUN_DATE, read_batch, read_table
from tillbook.warehouse.facts import last_per_key, storable_rows
from tillbook.warehouse.store import SALES
from tillbook.warehouse.table import Table

_VALUE_COLUMNS = [
    "quantity",
    "unit_price",
    "gross_revenue",
    "net_revenue",
    "country",
    "customer_id",
]

MONTHLY_SUMMARY = schema_of(
    month=DateType(),
    product_code=TEXT,
    line_count=LongType(),
    units=LongType(),
    gross_revenue=TOTAL,
    net_revenue=TOTAL,
)


def compute_load_changes(
    existing: DataFrame, batch: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per storage key that loading `batch` would change, with its `old` and `new` values.

    `change` is 'insert', 'delete', 'update', or 'move' if only the run date differs. Only existing rows
    affected by the load are compared.
    """
    incoming = materialize(
        last_per_key(storable_rows(SALES.rules.check(batch), SALES, run_date))
    )
    # An empty batch deletes nothing.
    is_replaced = lit(False) if incoming.isEmpty() else col("process_date") == run_date
    matched = existing.filter(~is_replaced).join(incoming, STORAGE_KEY, "left_semi")
    affected = existing.filter(is_replaced).unionByName(matched)

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *STORAGE_KEY, struct(*_VALUE_COLUMNS, "process_date").alias(alias)
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(
            old.dropFields("process_date") != new.dropFields("process_date"), "update"
        )
        .when(old != new, "move")
    )
    joined = pack_values(affected, "old").join(
        pack_values(incoming, "new"), STORAGE_KEY, "full"
    )
    return joined.withColumn("change", change_type).dropna(subset="change")


def _summary_delta(sale: Column, sign: int) -> Column:
    """Return one sale's delta to the summary measures. A negative `sign` subtracts the sale."""
    return struct(
        (sale.isNotNull().cast("int") * sign).alias("line_count"),
        (sale["quantity"].cast("bigint") * sign).alias("units"),
        (sale["gross_revenue"] * sign).cast(TOTAL).alias("gross_revenue"),
        (sale["net_revenue"] * sign).cast(TOTAL).alias("net_revenue"),
    )


def _sum_measures(df: DataFrame) -> DataFrame:
    measures = (
        total(field.name, field.dataType).alias(field.name)
        for field in MONTHLY_SUMMARY[2:]
    )
    return df.groupBy("month", "product_code").agg(*measures)


def _aggregate_deltas(df: DataFrame, *deltas: Column) -> DataFrame:
    exploded_deltas = inline(array(*deltas))
    return _sum_measures(
        df.select(month_of().alias("month"), "product_code", exploded_deltas)
    )


def create_summary(sales: DataFrame, path: str) -> Table:
    """Create the summary of line counts, units and revenue by month and product, if it doesn't exist."""
    summary = Table(
        sales.sparkSession, path, MONTHLY_SUMMARY, ["month", "product_code"], "month"
    )
    if summary.exists():
        return summary
    with short_lived(sales.sparkSession) as materialize_temp:
        return summary.create(
            materialize_temp(
                _aggregate_deltas(sales, _summary_delta(struct(*_VALUE_COLUMNS), +1))
            )
        )


def refresh_summary(summary: Table, changes: DataFrame, load_name: str) -> None:
    """Apply one load's `changes` to the affected month partitions. Idempotent per `load_name`."""
    if summary.recover().has_applied(load_name):
        return
    old_delta = _summary_delta(col("old"), -1)
    new_delta = _summary_delta(col("new"), +1)
    with short_lived(summary.spark) as materialize_temp:
        deltas = materialize_temp(
            _aggregate_deltas(
                changes.filter(col("change") != "move"), old_delta, new_delta
            )
        )
        months = summary.partitions_of(deltas)
        refreshed = _sum_measures(summary.read(months).unionByName(deltas)).filter(
            col("line_count") > 0
        )
        summary.replace(refreshed, months, load_name)


def _compute_run_changes(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    batch = read_batch(spark, data_dir, "pending_sales", run_date)
    return compute_load_changes(
        read_table(spark, data_dir, "dw_sales"), batch, run_date
    )


def preview_sales_load(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the inserts, deletes, updates and moves a sales load would make, without modifying any table."""
    return _compute_run_changes(spark, data_dir, run_date).select(
        *STORAGE_KEY,
        "change",
        col("old.gross_revenue").alias("old_gross"),
        col("new.gross_revenue").alias("new_gross"),
        col("old.process_date").alias("old_process_date"),
        col("new.process_date").alias("new_process_date"),
    )


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the summary by month and product, apply the changes from one sales load and return it."""
    path = f"{new_scratch_path(spark, 'summary')}/monthly"
    summary = create_summary(read_table(spark, data_dir, "dw_sales"), path)
    refresh_summary(
        summary, _compute_run_changes(spark, data_dir, run_date), f"sales-{run_date}"
    )
    return summary.read()
