"""Repair jobs for issues left by the daily loads: stale net revenue, duplicate rows and recoverable rejects."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from tillbook.concurrency import concurrently
from tillbook.functions.dates import DOTTED, FEED_DATE_FORMATS, DateFormat, day_of
from tillbook.functions.numbers import total
from tillbook.functions.text import null_if_missing
from tillbook.operators.cleaning import clean_lines, parse_payload
from tillbook.operators.constraints import ConstraintViolationError
from tillbook.operators.joins import lookup
from tillbook.operators.routing import REASON_INVALID_DATE
from tillbook.schemas import (
    AMOUNT,
    BUSINESS_KEY,
    CURATED_AMOUNT,
    DEFAULT_PRIORITY,
    LINE_FIELDS,
    TOTAL,
)
from tillbook.sources.scratch import new_scratch_path, write_dataset
from tillbook.sources.tables import read_table, read_tables
from tillbook.warehouse.store import RETURNS, SALES, FactSpec
from tillbook.warehouse.table import Table


def _new_output_table(spark: SparkSession, fact: FactSpec, output: str) -> Table:
    """Return the output table, raising if it exists: repairs write a copy and never overwrite a table."""
    table = fact.table_in(spark, output)
    if table.exists():
        raise FileExistsError(table.path)
    return table


def find_stale_net_revenue(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Return the sales whose net revenue differs from gross minus all stored returns for that product and day.

    A load sees only the returns in its own batch, so late-arriving returns leave stored net revenue stale.
    """
    daily_returns = returns.groupBy("product_code", day_of().alias("day")).agg(
        total("return_value").alias("day_returns")
    )
    return (
        lookup(
            sales.withColumn("day", day_of()), daily_returns, ["product_code", "day"]
        )
        .fillna(0, "day_returns")
        .select(
            "sale_id",
            "product_code",
            "day_returns",
            col("net_revenue").alias("old_net"),
            (col("gross_revenue") - col("day_returns")).cast(TOTAL).alias("new_net"),
        )
        .filter(~col("old_net").eqNullSafe(col("new_net")))
    )


def restate_sales(sales: DataFrame, returns: DataFrame, output: str) -> DataFrame:
    """Write `sales` with stale net revenue corrected to a new table under `output`, and return the corrections.

    If a corrected value overflows the column, `ConstraintViolationError` is raised and no table is written.
    """
    table = _new_output_table(sales.sparkSession, SALES, output)
    corrections = write_dataset(
        find_stale_net_revenue(sales, returns), f"{output}/sales_corrections"
    )
    if overflow_row := corrections.filter(
        col("new_net").try_cast(AMOUNT).isNull()
    ).first():
        raise ConstraintViolationError(
            f"the due net of sale {overflow_row.sale_id}, {overflow_row.new_net}, is out of range"
        )
    restated = sales.join(corrections.select("sale_id", "new_net"), "sale_id", "left")
    table.create(restated.withColumn("net_revenue", coalesce("new_net", "net_revenue")))
    return corrections


def find_duplicate_rows(
    rows: DataFrame, fact: FactSpec, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Return the stored rows that duplicate a business key, each with the id of the row to keep instead.

    The priority source's row is kept, falling back to the one with the smallest id.
    """
    preferred_id = F.min(when(col("source_dataset") == priority_source, col(fact.id)))
    duplicate_keys = (
        rows.groupBy(*BUSINESS_KEY)
        .agg(
            count("*").alias("copies"),
            coalesce(preferred_id, F.min(fact.id)).alias("kept_id"),
        )
        .filter(col("copies") > 1)
    )
    return (
        lookup(rows, duplicate_keys, BUSINESS_KEY, "inner")
        .filter(col(fact.id) != col("kept_id"))
        .select(
            lit(fact.label).alias("fact"),
            col(fact.id).alias("removed_id"),
            "kept_id",
            "source_dataset",
            col(fact.amount).alias("amount"),
        )
    )


def purge_copies(
    rows: DataFrame,
    fact: FactSpec,
    output: str,
    priority_source: str = DEFAULT_PRIORITY,
) -> DataFrame:
    """Write the deduplicated `rows` to a new table under `output`, and return the removed duplicates."""
    table = _new_output_table(rows.sparkSession, fact, output)
    duplicates = write_dataset(
        find_duplicate_rows(rows, fact, priority_source),
        f"{output}/{fact.table}_removed",
    )
    table.create(
        rows.join(
            duplicates.select(col("removed_id").alias(fact.id)), fact.id, "left_anti"
        )
    )
    return duplicates


def recover_lines(
    rejects: DataFrame,
    date_formats: Sequence[DateFormat] = (*FEED_DATE_FORMATS, DOTTED),
) -> DataFrame:
    """Return the sales rejected for an invalid date that are valid when parsed with `date_formats`.

    A line logged by several runs is deduplicated to its latest log entry.
    """
    lines = (
        rejects.filter(col("reason") == REASON_INVALID_DATE)
        .select(
            "source_dataset", "rejected_id", inline(array(parse_payload("raw_payload")))
        )
        .withColumns({name: null_if_missing(name) for name in LINE_FIELDS})
    )
    is_sale = (
        (col("product_code") != "") & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    is_valid = is_sale & isnotnull("invoice_no") & isnotnull("invoice_date_utc")
    entry = struct(
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "source_dataset",
        "rejected_id",
    )
    # Check validity inside the aggregates: a filter would be pushed down and clean each line twice.
    return (
        clean_lines(lines, date_formats)
        .groupBy(*BUSINESS_KEY)
        .agg(
            max_by(entry, when(is_valid, col("rejected_id"))).alias("latest"),
            count_if(is_valid).alias("times_logged"),
        )
        .filter(col("times_logged") > 0)
        .select(*BUSINESS_KEY, "latest.*", "times_logged")
    )


def write_recovered_batch(rejects: DataFrame, path: str) -> DataFrame:
    """Write the result of `recover_lines`, with gross revenue added, as a batch that `load_sales` accepts.

    The batch omits net revenue, because it depends on stored returns. `restate_sales` backfills it.
    """
    gross_revenue = (col("quantity") * col("unit_price")).cast(CURATED_AMOUNT)
    return write_dataset(
        recover_lines(rejects).withColumn("gross_revenue", gross_revenue), path
    )


def restate_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a corrected copy of the sales table, and return the sales whose net revenue missed same-day returns."""
    sales, returns = read_tables(spark, data_dir, "dw_sales", "dw_returns")
    return restate_sales(sales, returns, new_scratch_path(spark, "restated"))


def purge_cross_source_copies(
    spark: SparkSession, data_dir: str, priority_source: str = DEFAULT_PRIORITY
) -> DataFrame:
    """Write copies of both fact tables deduplicated across sources, and return the removed duplicates."""
    output = new_scratch_path(spark, "purged")
    purge_tasks = [
        partial(
            purge_copies,
            read_table(spark, data_dir, f"dw_{fact.table}"),
            fact,
            output,
            priority_source,
        )
        for fact in (SALES, RETURNS)
    ]
    return reduce(DataFrame.unionByName, concurrently(spark, purge_tasks))


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected sales with dd.mm.yyyy dates, write them as a batch for a later load, and return them."""
    batch = write_recovered_batch(
        read_table(spark, data_dir, "dw_rejects"), new_scratch_path(spark, "recovered")
    )
    return batch.drop("gross_revenue")
