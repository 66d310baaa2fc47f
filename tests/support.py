"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillbook import schemas
from tillbook.sources.tables import TABLES
from tillbook.specs import sql_spec

# Disable shuffle partition coalescing and automatic broadcast joins to simulate large tables.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_DEFAULT_LINE = {
    "invoice_no": "1",
    "product_code": "A",
    "unit_price": 2,
    "invoice_date_utc": "2023-06-01 12:00",
    "country": "France",
    "customer_id": "501",
    "source_dataset": schemas.DAILY_SOURCE,
    "process_date": "2024-01-01",
    "run_date": "2024-01-15",
}


def make_sale_rows(*rows: dict) -> list[dict]:
    """Build stored or pending sales with sequential IDs, using defaults for fields missing from `rows`."""
    defaults = {**_DEFAULT_LINE, "quantity": 1, "gross_revenue": 2, "net_revenue": 2}
    return [
        {"sale_id": n, "row_id": n, **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]


def make_return_rows(*rows: dict) -> list[dict]:
    """Build stored or pending returns with sequential IDs, using defaults for fields missing from `rows`."""
    defaults = {
        **_DEFAULT_LINE,
        "invoice_no": "C1",
        "quantity_returned": 1,
        "return_value": 2,
    }
    return [
        {"return_id": n, "row_id": n, **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with `schema`. Decimals may be given as numbers, and dates and timestamps as ISO strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and isinstance(
            data_type, (DateType, TimestampNTZType)
        ):
            return (
                date if isinstance(data_type, DateType) else datetime
            ).fromisoformat(value)
        return value

    columns = {
        field.name: [coerce_value(row.get(field.name), field.dataType) for row in rows]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from `rows`, coercing values as in `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from `data_dir` as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as sorted tuples, converting decimals, dates and timestamps to strings."""

    def format_value(value):
        return str(value) if isinstance(value, (Decimal, date)) else value

    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted(
        (tuple(map(format_value, row.values())) for row in rows), key=_nulls_last_key
    )


def _nulls_last_key(row: tuple) -> list:
    return [(value is None, value) for value in row if not isinstance(value, float)]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the columns of `expected`, ignoring order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    sort_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float) for row in expected)
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _nulls_last_key([row[name] for name in sort_columns])
        )

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            values_match(row[name], expected_row[name]) for name in columns
        ), f"found {row}\nexpected {expected_row}"


def assert_matches_sql(result: DataFrame, spec_name: str, data_dir: str) -> None:
    """Assert that `result` matches the output of the reference SQL named `spec_name`."""
    assert_same_rows(collect_dicts(result), run_sql(data_dir, sql_spec(spec_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, including adaptive execution changes if it has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows read from files. `df` must be a filtered scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def measure_shuffle(df: DataFrame) -> Counter:
    """Execute `df` and return its total shuffled `rows` and uncompressed `bytes`."""
    execution = df._jdf.queryExecution()
    totals = Counter()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            totals["rows"] += node.metrics().apply("shuffleRecordsWritten").value()
            totals["bytes"] += node.metrics().apply("dataSize").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return totals


def list_parquet_files(folder: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark uses new file names on each write, so equal sets mean unchanged data."""
    return set(Path(folder).rglob("*.parquet"))
