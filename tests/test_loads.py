"""Tests for warehouse loads: surrogate IDs, run dates, file layout, idempotency and failure recovery."""

import json
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    make_df,
    read_rows,
    collect_dicts,
    make_sale_rows,
    count_scanned_rows,
    values,
)
from tillbook import schemas
from tillbook.cli import main
from tillbook.plans import load
from tillbook.reports.runs import control_totals
from tillbook.schemas import DAILY_SOURCE, STORAGE_KEY, text_schema
from tillbook.sources.tables import read_table
from tillbook.warehouse import layout
from tillbook.warehouse.rejects import log_rejects
from tillbook.warehouse.store import SALES, RETURNS, Warehouse
from tillbook.warehouse.table import Table

DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


def stored(spark, *rows):
    return make_df(spark, schemas.SALES, make_sale_rows(*rows))


def make_pending_sales_df(spark, *rows):
    return make_df(spark, schemas.PENDING_SALES, make_sale_rows(*rows))


def line(product_code: str, process_date: date = DAY_1, **overrides) -> dict:
    return {"product_code": product_code, "process_date": process_date, **overrides}


def read_codes_and_run_dates(warehouse) -> list[tuple]:
    """Read each sale's product code and run date directly from Parquet, as an external reader would."""
    return values(
        warehouse.spark.read.parquet(warehouse.sales.path),
        "product_code",
        "process_date",
    )


@pytest.mark.parametrize(
    "query, table, id_column",
    [
        (load.load_sales_batch, "dw_sales", "sale_id"),
        (load.load_returns_batch, "dw_returns", "return_id"),
    ],
)
def test_surrogate_ids_are_unique_and_stable(
    spark, awkward_dir, many_tasks, query, table, id_column
):
    def ids_by_key(rows: list[dict]) -> dict:
        return {
            tuple(row[name] for name in STORAGE_KEY): row[id_column] for row in rows
        }

    before = ids_by_key(read_rows(awkward_dir, table))
    after = ids_by_key(collect_dicts(query(spark, awkward_dir)))
    assert len(set(after.values())) == len(after) and after.keys() - before.keys()
    for key, row_id in after.items():
        assert row_id == before[key] if key in before else row_id > max(before.values())


def test_retrying_partial_load_creates_no_duplicates(
    awkward_dir, warehouse, stop_while_overwriting
):
    main(["init", "--warehouse", warehouse.root, "--import-from", awkward_dir])
    command = [
        "load",
        "--warehouse",
        warehouse.root,
        "--waiting",
        awkward_dir,
        "--date",
        "2024-01-15",
    ]
    stop_while_overwriting(warehouse.returns)
    with pytest.raises(OSError, match="stopped"):
        main(command)
    assert main(command) == 0
    assert_matches_sql(control_totals(warehouse), "load_warehouse", awkward_dir)


def test_reject_log_overwrites_only_given_run_date(spark, warehouse):
    def write_rejects(run_date: date, *reasons: str) -> None:
        schema = text_schema("source_dataset", "reason", "raw_payload")
        log_rejects(
            warehouse.create(),
            make_df(spark, schema, [{"reason": reason} for reason in reasons]),
            run_date,
        )

    write_rejects(DAY_1, "a", "a")
    write_rejects(DAY_2, "b")
    write_rejects(DAY_2, "c")
    reasons, ids = zip(*values(warehouse.rejects.read(), "reason", "rejected_id"))
    assert reasons == ("a", "a", "c") and len(set(ids)) == 3
    write_rejects(DAY_1)
    assert values(warehouse.rejects.read(), "reason") == [("c",)]


def test_logged_rejects_have_unique_ids_timestamps_and_full_payloads(
    spark, awkward_dir, many_tasks
):
    rejects = collect_dicts(load.load_reject_log(spark, awkward_dir, DAY_1))
    assert len({row["rejected_id"] for row in rejects} - {None}) == len(rejects)
    new_rejects = [row for row in rejects if row["process_date"] == DAY_1]
    assert new_rejects and all(row["rejected_at"] for row in new_rejects)
    assert all(
        list(json.loads(row["raw_payload"])) == schemas.LINE_FIELDS
        for row in new_rejects
    )


def test_create_and_withdraw_run_are_idempotent(spark, warehouse):
    warehouse.create(sales=stored(spark, line("X"), line("Y", DAY_2)))
    day_2_files = list_parquet_files(f"{warehouse.sales.path}/process_date={DAY_2}")
    warehouse.create(sales=stored(spark, line("Z", DAY_2)))
    for day in (DAY_1, DAY_1, DAY_3):
        warehouse.withdraw_run(day)
    assert read_codes_and_run_dates(warehouse) == [
        ("Y", "2024-01-02")
    ] and day_2_files <= list_parquet_files(warehouse.root)


def test_skewed_partition_is_split_into_balanced_files(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 500)
    monkeypatch.setattr(layout, "MAX_ROWS_PER_FILE", 500)
    warehouse.create(
        sales=stored(spark, *[line("X")] * 3_000, *[line("X", DAY_2)] * 20)
    )
    row_counts_df = (
        warehouse.sales.read().groupBy("process_date", "_metadata.file_path").count()
    )
    *skewed_files, small_file = values(row_counts_df, "process_date", "count")
    assert small_file == ("2024-01-02", 20)
    assert len(skewed_files) == 6 and all(
        400 < row_count < 600 for _, row_count in skewed_files
    )


@pytest.mark.parametrize(
    "name", ["sales", "quarantine", "../elsewhere", "_journal", ""]
)
def test_reserved_or_invalid_reject_log_name_raises(spark, tmp_path, name):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), name)


def test_key_lookup_scans_only_batch_invoice_dates(spark, large_dir, warehouse):
    sales_df = read_table(spark, large_dir, "dw_sales")
    table = warehouse.create(sales=sales_df).sales
    for days in ([date(2023, 3, 14)], [date(2022, 1, 20), date(2023, 11, 20)]):
        matched_df = table.read_located(days)
        assert (
            matched_df.count()
            == sales_df.filter(
                sales_df.invoice_date_utc.cast("date").isin(days)
            ).count()
            > 0
        )
        assert count_scanned_rows(matched_df) < len(days) * sales_df.count() / 8


def test_date_ranges_cover_all_days_and_exclude_largest_gaps(monkeypatch):
    monkeypatch.setattr(layout, "MAX_SPANS", 3)
    days = [DAY_1 + timedelta(days=offset) for offset in (50, 0, 1, 3, 20, 52)]
    ranges = [
        ((start - DAY_1).days, (end - DAY_1).days)
        for start, end in layout.covering_date_ranges(days)
    ]
    assert ranges == [(0, 3), (20, 20), (50, 52)]
