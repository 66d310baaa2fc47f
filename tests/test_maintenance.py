"""Tests for backfills, summary refreshes, repairs and compaction."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    make_df,
    make_return_rows,
    make_sale_rows,
    values,
    write_data_folder,
)
from tillbook import schemas
from tillbook.cli import main
from tillbook.operators.constraints import ConstraintViolationError
from tillbook.plans.backfill import backfill
from tillbook.plans.changes import create_summary, compute_load_changes, refresh_summary
from tillbook.plans.compaction import compact_sales
from tillbook.plans.progress import Progress
from tillbook.plans.repairs import (
    purge_copies,
    restate_sales,
    find_stale_net_revenue,
    find_duplicate_rows,
)
from tillbook.sources.tables import read_table, read_tables
from tillbook.warehouse.store import SALES


def test_backfill_resumed_with_one_run_per_load_matches_sql(
    spark, awkward_dir, warehouse, tmp_path
):
    warehouse.create(*read_tables(spark, awkward_dir, "dw_sales", "dw_returns"))
    pending_dfs = read_tables(spark, awkward_dir, "pending_sales", "pending_returns")
    progress = Progress(spark, str(tmp_path / "progress"))
    backfill(warehouse, *pending_dfs, progress, until=date(2024, 1, 14))
    assert progress.is_done("2024-01-14") and not progress.is_done("2024-01-15")
    backfill(warehouse, *pending_dfs, progress, runs_per_load=1)
    assert_matches_sql(warehouse.read_facts(), "backfill_run_dates", awkward_dir)
    files_before_rerun = list_parquet_files(warehouse.root)
    backfill(warehouse, *pending_dfs, progress)
    assert list_parquet_files(warehouse.root) == files_before_rerun


def test_late_arriving_run_does_not_overwrite_newer_run(spark, warehouse, tmp_path):
    newer_row = {"run_date": "2024-01-16", "quantity": 16}
    older_rows = [
        {"run_date": "2024-01-15", "quantity": 15, "product_code": code}
        for code in "AB"
    ]
    for name, rows in (("monday", [newer_row]), ("tuesday", [newer_row, *older_rows])):
        pending_dir = write_data_folder(
            tmp_path / name, pending_sales=make_sale_rows(*rows)
        )
        main(
            [
                "backfill",
                "--waiting",
                pending_dir,
                "--work",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
    assert values(warehouse.sales.read(), "product_code", "quantity") == [
        ("A", 16),
        ("B", 15),
    ]


def test_backfill_reloads_withdrawn_run_date(spark, warehouse, tmp_path):
    pending_dir = write_data_folder(
        tmp_path / "waiting", pending_sales=make_sale_rows({"quantity": 3})
    )
    command = [
        "backfill",
        "--waiting",
        pending_dir,
        "--work",
        str(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    main(command)
    warehouse.withdraw_run(date(2024, 1, 15))
    assert warehouse.sales.read().isEmpty()
    main(command)
    assert values(warehouse.sales.read(), "quantity") == [(3,)]


def test_summary_refresh_is_idempotent_and_rewrites_only_affected_months(
    spark, tmp_path
):
    january, february, march = (
        {"invoice_date_utc": f"2023-0{month}-09 10:00"} for month in (1, 2, 3)
    )
    replaced_row = {**march, "process_date": "2024-01-15"}
    existing_df = make_df(
        spark, schemas.SALES, make_sale_rows(january, february, replaced_row)
    )
    batch_df = make_df(
        spark, schemas.PENDING_SALES, make_sale_rows({**february, "quantity": 5})
    )
    summary = create_summary(existing_df, str(tmp_path / "summary"))
    january_files = list_parquet_files(f"{summary.path}/month=2023-01-01")
    for _ in range(2):
        refresh_summary(
            summary,
            compute_load_changes(existing_df, batch_df, date(2024, 1, 15)),
            "monday",
        )
    monthly_totals = values(summary.read(), "month", "line_count", "units")
    assert monthly_totals == [("2023-01-01", 1, 1), ("2023-02-01", 1, 5)]
    assert list_parquet_files(f"{summary.path}/month=2023-01-01") == january_files


def test_restatement_changes_only_net_revenue_and_leaves_no_stale_rows(
    spark, awkward_dir, tmp_path
):
    sales_df, returns_df = read_tables(spark, awkward_dir, "dw_sales", "dw_returns")
    assert not restate_sales(sales_df, returns_df, str(tmp_path)).isEmpty()
    restated_df = SALES.table_in(spark, str(tmp_path)).read()
    assert values(restated_df.drop("net_revenue")) == values(
        sales_df.drop("net_revenue")
    )
    assert find_stale_net_revenue(restated_df, returns_df).isEmpty()
    with pytest.raises(FileExistsError):
        restate_sales(sales_df, returns_df, str(tmp_path))


def test_restatement_fails_on_net_revenue_overflow(spark, tmp_path):
    returns_df = make_df(
        spark, schemas.RETURNS, make_return_rows(*[{"return_value": 10**12 - 1}] * 2)
    )
    with pytest.raises(ConstraintViolationError, match="sale 1, -1999999999996.00"):
        restate_sales(
            make_df(spark, schemas.SALES, make_sale_rows({})), returns_df, str(tmp_path)
        )
    assert not SALES.table_in(spark, str(tmp_path)).exists()


def test_purge_keeps_priority_source_and_removes_all_duplicates(
    spark, awkward_dir, tmp_path
):
    sales_df = read_table(spark, awkward_dir, "dw_sales")
    removed_df = purge_copies(sales_df, SALES, str(tmp_path), schemas.DAILY_SOURCE)
    source_by_removed_id = dict(values(removed_df, "removed_id", "source_dataset"))
    assert (
        source_by_removed_id
        and schemas.DAILY_SOURCE not in source_by_removed_id.values()
    )
    deduplicated_df = SALES.table_in(spark, str(tmp_path)).read()
    assert values(deduplicated_df) == [
        row for row in values(sales_df) if row[0] not in source_by_removed_id
    ]
    assert find_duplicate_rows(deduplicated_df, SALES).isEmpty()


@pytest.mark.parametrize("rows_per_file", [40, 10_000])
def test_compacted_files_are_sorted_and_within_row_limit(
    spark, awkward_dir, tmp_path, rows_per_file
):
    sales_df = read_table(spark, awkward_dir, "dw_sales")
    assert values(
        compact_sales(sales_df, str(tmp_path), rows_per_file).drop("month")
    ) == values(sales_df)
    for path in list_parquet_files(tmp_path):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert len(columns["sale_id"]) <= 2 * rows_per_file
        assert columns["product_code"] == sorted(columns["product_code"])
        assert {f"month={ts:%Y-%m}-01" for ts in columns["invoice_date_utc"]} == {
            path.parent.name
        }


def test_compaction_balances_files_per_month_despite_product_skew(spark, tmp_path):
    june = [{"product_code": str(i) if i % 2 else "HOT"} for i in range(1_000)]
    july = [
        {"invoice_date_utc": "2023-07-01 09:00", "product_code": str(i)}
        for i in range(290)
    ]
    compacted_df = compact_sales(
        make_df(spark, schemas.SALES, make_sale_rows(*june, *july)), str(tmp_path), 300
    )
    *june_files, july_file = values(
        compacted_df.groupBy("month", "_metadata.file_path").count(), "month", "count"
    )
    assert july_file == ("2023-07-01", 290)
    assert len(june_files) == 4 and all(
        200 < row_count < 300 for _, row_count in june_files
    )
