"""End-to-end tests of the daily job on sixteen synthetic records with hand-computed expected results."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.csv_model import read_delivery_rows, parse_valid_lines
from tests.support import (
    assert_matches_sql,
    list_parquet_files,
    read_rows,
    values,
    write_data_folder,
)
from tillbook.cli import main
from tillbook.functions.dates import DOTTED
from tillbook.plans import daily
from tillbook.plans.daily import DailyRun, daily_run
from tillbook.sources.deliveries import parse_deliveries, read_deliveries
from tillbook.sources.feeds import DAILY, HISTORY, Feed
from tillbook.warehouse.store import Warehouse

RUN_DATE = date(2024, 1, 15)

FILES = {
    DAILY: '''InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,a10,Red Mug,10,15/01/2011 10:00,2.50,501,United Kingdom
1002, a10 ,red mug ,4,15/01/2011 12:00,2.50,,France
C1003,A10,RED MUG,-2,15/01/2011 15:00,2.50,501,United Kingdom
1004,B20,"Café plate, 7""",3,01/07/2011 00:30,4.00,502,France
1005,B20,Blue plate,1,02/07/2011 09:00,0,502,France
1006,C30,Lamp,1,27/03/2011 01:30,9.00,503,Spain
1007,C30,Lamp,1,30/10/2011 01:30,9.00,503,Spain
1008,,Mystery,1,03/07/2011 09:00,1.00,503,Spain
1009,,Mystery,1,not a date,-1.00,503,Spain
C1010,C30,Lamp,-1,not a date,9.00,503,Spain
1011,C30,Lamp,abc,04/07/2011 09:00,9.00,503,Spain
''',
    HISTORY: """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A10,Mug red,10,15/01/2011 10:00,3.00,501,United Kingdom
2001,C30,Desk lamp,2,10/02/2011 09:00,9.00," ",Spain
C2002,A10,,-1,16/01/2011 09:00,3.00,501,United Kingdom
C2003,B20,,-1,30/06/2011 18:00,,502,France
2004,D40,,5,11/02/2011 09:00,1.20,504,
""",
}


def assert_warehouse_loaded(warehouse: Warehouse) -> None:
    """Assert that the warehouse contains the expected output of a single run on `FILES`."""
    columns = (
        "invoice_no",
        "product_code",
        "invoice_date_utc",
        "amount",
        "net_revenue",
        "customer_id",
    )
    assert values(warehouse.read_facts(), *columns) == [
        ("1001", "A10", "2011-01-15 10:00:00", "30.00", "25.00", "501"),
        ("1002", "A10", "2011-01-15 12:00:00", "10.00", "5.00", "UNKNOWN"),
        ("1004", "B20", "2011-06-30 23:30:00", "12.00", "12.00", "502"),
        ("2001", "C30", "2011-02-10 09:00:00", "18.00", "18.00", "UNKNOWN"),
        ("2004", "D40", "2011-02-11 09:00:00", "6.00", "6.00", "504"),
        ("C1003", "A10", "2011-01-15 15:00:00", "5.00", None, "501"),
        ("C1010", "C30", "2024-01-15 00:00:00", "9.00", None, "503"),
        ("C2002", "A10", "2011-01-16 09:00:00", "3.00", None, "501"),
        ("C2003", "B20", "2011-06-30 17:00:00", "0.00", None, "502"),
    ]
    assert values(
        warehouse.products.read(), "product_code", "canonical_name", "category"
    ) == [
        ("A10", "RED MUG", "SIN_CATEGORIA"),
        ("B20", "BLUE PLATE", "SIN_CATEGORIA"),
        ("C30", "LAMP", "SIN_CATEGORIA"),
    ]
    rejects = values(warehouse.rejects.read(), "raw_payload", "reason")
    assert [
        (json.loads(payload)["invoice_no"], reason) for payload, reason in rejects
    ] == [
        ("1005", "unit_price <= 0 en venta"),
        ("1006", "fecha invalida o no convertible a UTC"),
        ("1007", "fecha invalida o no convertible a UTC"),
        ("1008", "product_code vacio"),
        ("1009", "unit_price <= 0 en venta"),
        ("1011", "invalid quantity"),
    ]


def write_files(folder: Path, files: dict) -> dict:
    paths = {feed: folder / f"{feed.source}.txt" for feed in files}
    for feed, text in files.items():
        paths[feed].write_bytes(text.encode("iso-8859-1"))
    return {feed: str(path) for feed, path in paths.items()}


def make_daily_run(spark, folder: Path, files: dict) -> DailyRun:
    paths = write_files(folder, files)
    records = {
        feed: parse_deliveries(read_deliveries(spark, paths[feed], feed), [feed])
        for feed in files
    }
    return DailyRun(
        spark, RUN_DATE, records, str(folder / "work"), str(folder / "warehouse")
    )


@pytest.fixture
def run(spark, tmp_path):
    return make_daily_run(spark, tmp_path, FILES)


def test_initial_cli_update_matches_full_run(warehouse, tmp_path):
    paths = write_files(tmp_path, FILES)
    path_args = (
        "--daily",
        paths[DAILY],
        "--history",
        paths[HISTORY],
        "--work",
        str(tmp_path / "work"),
    )
    assert (
        main(
            [
                "update",
                "--date",
                "2024-01-15",
                "--warehouse",
                warehouse.root,
                *path_args,
            ]
        )
        == 0
    )
    assert_warehouse_loaded(warehouse)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_run_on_raw_files_matches_sql_on_parsed_records(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    extracted_dir = write_data_folder(
        tmp_path,
        daily_feed=parse_valid_lines(read_delivery_rows(data_dir), DAILY),
        history_feed=parse_valid_lines(read_delivery_rows(data_dir), HISTORY),
        dw_sales=read_rows(data_dir, "dw_sales"),
        dw_returns=read_rows(data_dir, "dw_returns"),
    )
    assert_matches_sql(daily_run(spark, data_dir), "resume_daily_run", extracted_dir)


def test_resuming_after_each_step_transforms_only_once(run):
    run.execute(stop_after="extract")
    run.execute(stop_after="transform")
    curated_files = list_parquet_files(run.work_dir)
    run.execute(stop_after="catalog")
    warehouse = run.execute(stop_after="sales")
    assert warehouse.sales.read().count() == 5 and warehouse.returns.read().isEmpty()
    sales_files = list_parquet_files(warehouse.sales.path)
    run.execute(stop_after="returns")
    assert_warehouse_loaded(run.execute())
    assert (
        list_parquet_files(run.work_dir) == curated_files
        and list_parquet_files(warehouse.sales.path) == sales_files
    )


def test_partially_written_output_is_rebuilt(run):
    run.execute(stop_after="transform")
    # Simulate an interrupted overwrite.
    for path in Path(run.work_dir, "curated", "returns").iterdir():
        path.unlink()
    assert_warehouse_loaded(run.execute())


def test_changed_input_file_does_not_resume_incomplete_run(spark, tmp_path):
    def make_run_with_quantity(quantity: int) -> DailyRun:
        line = f"1,A,Mug,{quantity},15/01/2011 10:00,2,501,France"
        return make_daily_run(
            spark, tmp_path, {DAILY: f"{','.join(DAILY.headers)}\n{line}"}
        )

    make_run_with_quantity(999).execute(stop_after="transform")
    assert values(make_run_with_quantity(1).execute().sales.read(), "quantity") == [
        (1,)
    ]


def test_changed_settings_do_not_resume_incomplete_run(run):
    replace(run, priority_source=DAILY.source).execute(stop_after="transform")
    assert_warehouse_loaded(run.execute())


def test_step_is_retried_twice_before_run_fails(run, monkeypatch):
    attempts = []
    upsert_products = daily.upsert_products

    def flaky_upsert(*args):
        attempts.append(args)
        if len(attempts) <= 5:
            raise OSError("storage is away")
        upsert_products(*args)

    monkeypatch.setattr(daily, "upsert_products", flaky_upsert)
    with pytest.raises(OSError, match="storage is away"):
        run.execute()
    assert len(attempts) == 3
    assert_warehouse_loaded(run.execute())
    assert len(attempts) == 6


def test_constraint_violations_are_logged_with_raw_payload(spark, tmp_path):
    header = "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n"
    lines = "1, a ,+1,1/7/2023 9:05,0.001\n2,A,0,soon,1\n3,A,1,1/7/2023 9:05,\n4,A,3e9,1/7/2023 9:05,1\n"
    warehouse = make_daily_run(spark, tmp_path, {DAILY: header + lines}).execute()
    payloads, reasons = zip(*values(warehouse.rejects.read(), "raw_payload", "reason"))
    assert reasons == ("not_positive", "not_positive", "missing", "out_of_range")
    assert json.loads(payloads[0]) == {
        "invoice_no": "1",
        "product_code": " a ",
        "description": None,
        "quantity": "+1",
        "invoice_date": "1/7/2023 9:05",
        "unit_price": "0.001",
        "customer_id": None,
        "country": None,
    }
    assert warehouse.read_facts().isEmpty()


def test_deduplicates_across_month_first_and_day_first_feeds(
    spark, tmp_path, warehouse
):
    files = {
        DAILY: "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice\n1,A,1,2/1/2023 9:05,1\n",
        HISTORY: "Invoice,StockCode,Quantity,InvoiceDate,Price\n1,A,2,1/2/2023 9:05,1\n",
    }
    paths = write_files(tmp_path, files)
    path_args = (
        "--daily",
        paths[DAILY],
        "--history",
        paths[HISTORY],
        "--work",
        str(tmp_path / "work"),
    )
    option_args = ("--month-first", DAILY.source, "--priority-source", DAILY.source)
    main(
        [
            "run",
            "--date",
            "2024-01-15",
            "--warehouse",
            warehouse.root,
            *path_args,
            *option_args,
        ]
    )
    assert values(warehouse.sales.read(), "invoice_date_utc", "quantity") == [
        ("2023-02-01 09:05:00", 1)
    ]


def test_loads_feed_with_custom_headers_and_date_format(spark, tmp_path):
    till_feed = Feed(
        "till",
        ("No", "Item", "Text", "Units", "When", "Each", "Card", "Land"),
        (DOTTED,),
    )
    warehouse = make_daily_run(
        spark, tmp_path, {till_feed: "When,No,Item,Units,Each\n01.02.2023 9:05,1,a,2,3"}
    ).execute()
    stored_sales = values(
        warehouse.sales.read(), "source_dataset", "invoice_date_utc", "gross_revenue"
    )
    assert stored_sales == [("till", "2023-02-01 09:05:00", "6.00")]
