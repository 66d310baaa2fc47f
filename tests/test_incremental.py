"""Tests for incremental loading of new deliveries. All file contents are synthetic."""

from datetime import date

import pytest

from tests.csv_model import read_delivery_rows, parse_valid_lines
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    make_df,
    collect_dicts,
    run_sql,
    values,
    write_data_folder,
)
from tillbook.cli import main
from tillbook.plans.incremental import IncrementalLoad, load_new_deliveries
from tillbook.schemas import DAILY_SOURCE, DELIVERIES
from tillbook.sources.feeds import DAILY, HISTORY
from tillbook.specs import sql_spec

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
NOON = "9/1/2023 12:00"

FILES = [
    (
        DAILY,
        [f"{n},{code},mug,2,{NOON},5" for n, code in enumerate("ABCD", 1)]
        + ["C5,A,mug,-1,never,5"],
    ),
    (
        HISTORY,
        [
            f"2,B,cup,3,{NOON},5",
            f"3,C,cup,2,{NOON},0",
            f"C6,A,cup,-1,{NOON},4",
            "C5,A,cup,-7,never,5",
        ],
    ),
    (DAILY, [f"4,D,mug,2,{NOON},5", f"4,D,mug,9,{NOON},5"]),
]


def make_deliveries_df(spark, num_files: int):
    texts = (
        (feed.source, "\n".join([",".join(feed.headers), *lines]))
        for feed, lines in FILES[:num_files]
    )
    files = (
        {"source_dataset": source, "content": text.encode()} for source, text in texts
    )
    return make_df(
        spark,
        DELIVERIES,
        [{"file_id": file_id, **file} for file_id, file in enumerate(files)],
    )


def test_late_arriving_lines_supersede_stored_rows_after_interrupted_run(
    spark, warehouse, tmp_path, stop_while_overwriting
):
    job = IncrementalLoad(warehouse, str(tmp_path / "work"))
    job.run(make_deliveries_df(spark, 1), MONDAY)
    stop_while_overwriting(warehouse.sales)
    with pytest.raises(OSError, match="stopped"):
        job.run(make_deliveries_df(spark, 2), TUESDAY)
    job.run(make_deliveries_df(spark, 3).filter("file_id > 0"), WEDNESDAY)

    columns = (
        "invoice_no",
        "invoice_date_utc",
        "quantity",
        "net_revenue",
        "process_date",
    )
    assert values(warehouse.read_facts(), *columns) == [
        ("1", "2023-01-09 12:00:00", 2, "6.00", "2024-01-02"),
        ("2", "2023-01-09 12:00:00", 3, "15.00", "2024-01-02"),
        ("4", "2023-01-09 12:00:00", 2, "10.00", "2024-01-01"),
        ("C5", "2024-01-01 00:00:00", 7, None, "2024-01-02"),
        ("C6", "2023-01-09 12:00:00", 1, None, "2024-01-02"),
    ]
    assert values(warehouse.rejects.read(), "reason", "process_date") == [
        ("unit_price <= 0 en venta", "2024-01-02")
    ]
    names = values(warehouse.products.read(), "product_code", "canonical_name")
    assert names == [("A", "CUP"), ("B", "CUP"), ("C", "CUP"), ("D", "MUG")]
    assert values(job.votes.read().filter("product_code = 'A'"), "votes") == [
        (2,),
        (2,),
    ]

    files_before_rerun = list_parquet_files(warehouse.root)
    job.run(make_deliveries_df(spark, 3), WEDNESDAY)
    assert list_parquet_files(warehouse.root) == files_before_rerun
    with pytest.raises(ValueError, match="priority"):
        IncrementalLoad(warehouse, str(tmp_path / "work"), DAILY_SOURCE).run(
            make_deliveries_df(spark, 3), WEDNESDAY
        )


@pytest.mark.parametrize("command", ["run", "update"])
def test_cli_loads_month_first_files_exceeding_binary_file_limit(
    warehouse, tmp_path, settings, command
):
    settings({"spark.sql.sources.binaryFile.maxLength": "1"})
    args = [
        command,
        "--date",
        "2024-01-15",
        "--warehouse",
        warehouse.root,
        "--work",
        str(tmp_path / "work"),
    ]
    for name, feed in (("daily", DAILY), ("history", HISTORY)):
        (tmp_path / name).write_text(
            f"{','.join(feed.headers)}\n{name},A,mug,2,2/1/2023 12:00,5"
        )
        args += [f"--{name}", str(tmp_path / name)]
    assert main([*args, "--month-first", DAILY_SOURCE]) == 0
    stored_sales = values(warehouse.sales.read(), "invoice_no", "invoice_date_utc")
    assert stored_sales == [
        ("daily", "2023-02-01 12:00:00"),
        ("history", "2023-01-02 12:00:00"),
    ]


def test_incremental_loads_match_single_full_load(spark, sample_dir, tmp_path):
    deliveries = read_delivery_rows(sample_dir)
    feeds = {
        "daily_feed": parse_valid_lines(deliveries, DAILY),
        "history_feed": parse_valid_lines(deliveries, HISTORY),
    }
    expected = run_sql(
        write_data_folder(tmp_path, **feeds), sql_spec("resume_daily_run")
    )

    def mask_run_dates(rows: list[dict]) -> list[dict]:
        timestamps = (str(row["invoice_date_utc"]) for row in rows)
        masked = ("midnight" if ts.endswith("00:00:00") else ts for ts in timestamps)
        return [
            {**row, "process_date": None, "invoice_date_utc": ts}
            for row, ts in zip(rows, masked)
        ]

    actual = collect_dicts(load_new_deliveries(spark, sample_dir))
    assert len({row["process_date"] for row in actual}) > 1
    assert_same_rows(mask_run_dates(actual), mask_run_dates(expected))
