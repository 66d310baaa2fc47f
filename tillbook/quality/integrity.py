"""Validate warehouse tables against integrity constraints, which Parquet doesn't enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillbook.operators.constraints import (
    PRODUCT_CONSTRAINTS,
    REJECT_CONSTRAINTS,
    RETURN_CONSTRAINTS,
    SALE_CONSTRAINTS,
    TableConstraints,
)
from tillbook.schemas import STORAGE_KEY
from tillbook.sources.tables import read_tables

# Stored numbers always fit their column types, so 'out_of_range' can't occur here.
_ROW_RULES = ["missing", "too_long", "not_positive"]


def _count_violations(
    table_name: str,
    df: DataFrame,
    constraints: TableConstraints,
    unique_keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count a table's violations of each row-level rule, and its duplicate rows for each of `unique_keys`."""
    count_exprs = (
        count_if(col("broken_rule") == rule).alias(rule) for rule in _ROW_RULES
    )
    violations = [
        constraints.check(df)
        .agg(*count_exprs)
        .unpivot([], _ROW_RULES, "rule", "broken_rows")
    ]
    for rule, key in unique_keys.items():
        duplicate_count = coalesce(F.sum(col("count") - 1), lit(0)).alias("broken_rows")
        violations.append(
            df.groupBy(*key).count().select(lit(rule).alias("rule"), duplicate_count)
        )
    return reduce(DataFrame.unionByName, violations).select(
        lit(table_name).alias("table_name"), "*"
    )


def count_constraint_violations(
    sales: DataFrame, returns: DataFrame, products: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Count violations per table and rule as `broken_rows`. All counts are 0 in a valid warehouse.

    Loads enforce these constraints, but imports and other writers may not. A row that violates several
    row-level rules is counted only under the first.
    """
    checks = [
        _count_violations(
            "sales",
            sales,
            SALE_CONSTRAINTS,
            {"repeated_id": ["sale_id"], "repeated_key": STORAGE_KEY},
        ),
        _count_violations(
            "returns",
            returns,
            RETURN_CONSTRAINTS,
            {"repeated_id": ["return_id"], "repeated_key": STORAGE_KEY},
        ),
        _count_violations(
            "products",
            products,
            PRODUCT_CONSTRAINTS,
            {"repeated_key": ["product_code"]},
        ),
        _count_violations(
            "rejected_records",
            rejects,
            REJECT_CONSTRAINTS,
            {"repeated_id": ["rejected_id"]},
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def audit_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate not-null, length, positive-value or uniqueness constraints."""
    tables = read_tables(
        spark, data_dir, "dw_sales", "dw_returns", "dw_products", "dw_rejects"
    )
    return count_constraint_violations(*tables)
