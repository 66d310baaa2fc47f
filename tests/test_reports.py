"""Tests for the sort order of standard reports and the outputs persisted by jobs that return summaries."""

import pyarrow.parquet as pq

from tests.support import (
    list_parquet_files,
    make_df,
    collect_dicts,
    run_sql,
    make_sale_rows,
    values,
)
from tillbook import schemas
from tillbook.plans.transform import curate
from tillbook.quality.feeds import write_description_variants
from tillbook.quality.integrity import count_constraint_violations
from tillbook.reports.return_rates import sales_by_product
from tillbook.reports.standard import top_by_net_revenue, write_reports
from tillbook.sources.feeds import DAILY, union_feeds
from tillbook.sources.tables import read_tables, unify_feeds
from tillbook.specs import sql_spec


def test_reports_are_sorted_and_overwrite_previous_output(
    spark, sample_dir, awkward_dir, tmp_path, many_tasks
):
    for data_dir in (sample_dir, awkward_dir):
        tables = read_tables(spark, data_dir, "dw_sales", "dw_returns", "dw_products")
        reports = write_reports(*tables, str(tmp_path))
    for name in reports.keys() - {"customer_segments"}:
        part_files = sorted(list_parquet_files(tmp_path / name))
        rows = [row for path in part_files for row in pq.read_table(path).to_pylist()]
        assert rows == run_sql(awkward_dir, sql_spec(name))


def test_top_by_net_revenue_sorts_nulls_first(spark):
    revenue_by_code = {"B": 5, "A": 5, "N": None, "C": 9}
    rows = make_sale_rows(
        *(
            {"product_code": code, "net_revenue": revenue}
            for code, revenue in revenue_by_code.items()
        )
    )
    top_products = top_by_net_revenue(
        sales_by_product(make_df(spark, schemas.SALES, rows))
    )
    assert [row["product_code"] for row in collect_dicts(top_products)] == [
        "N",
        "C",
        "A",
        "B",
    ]


def test_curate_rerun_overwrites_all_outputs_and_preserves_schemas(
    spark, awkward_dir, tmp_path
):
    first_run = curate(unify_feeds(spark, awkward_dir), str(tmp_path))
    sale = dict(zip(DAILY.columns, ["1", "a", "mug", "2", "1/7/2023 0:30", "1.5"]))
    second_run = curate(
        union_feeds({DAILY: make_df(spark, DAILY.schema, [sale])}), str(tmp_path)
    )
    assert values(second_run.sales, "process_day", "gross_revenue") == [
        ("2023-06-30", "3.000000")
    ]
    assert (
        values(second_run.products) == [("A", "MUG")] and second_run.returns.isEmpty()
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.isEmpty() and rejected.schema == first_run.rejected.schema


def test_writes_description_variants_with_counts(spark, tmp_path):
    descriptions = [
        ("a", "mug"),
        ("A ", "MUG "),
        ("A", "cup"),
        ("B", "tin"),
        ("B", "NA"),
    ]
    feed = make_df(
        spark,
        DAILY.schema,
        [{"stockcode": code, "description": text} for code, text in descriptions],
    )
    write_description_variants(union_feeds({DAILY: feed}), str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path))) == [
        ("A", "CUP", 1),
        ("A", "MUG", 2),
    ]


def test_constraint_checks_detect_duplicates_and_missing_values(spark, empty_dir):
    rows = make_sale_rows(
        {}, {}, {}, {"sale_id": 1, "product_code": "B"}, {"invoice_no": None}
    )
    other_tables = read_tables(
        spark, empty_dir, "dw_returns", "dw_products", "dw_rejects"
    )
    violations = count_constraint_violations(
        make_df(spark, schemas.SALES, rows), *other_tables
    ).filter("broken_rows > 0")
    assert values(violations, "rule", "broken_rows") == [
        ("missing", 1),
        ("repeated_id", 1),
        ("repeated_key", 2),
    ]
