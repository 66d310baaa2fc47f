"""Tests for CSV parsing and validation. All file contents are synthetic."""

import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.csv_model import (
    read_delivery_rows,
    get_delivery_feed,
    parse_delivery,
    parse_valid_lines,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    measure_shuffle,
    values,
)
from tillbook.plans.extract import (
    extract_daily_files,
    extract_history_files,
    stage_feed,
)
from tillbook.quality.deliveries import (
    audit_delivered_files,
    infer_date_orders,
    detect_date_order,
)
from tillbook.schemas import DELIVERIES, LINE_FIELDS, text_schema
from tillbook.sources import exports
from tillbook.sources.deliveries import (
    parse_deliveries,
    read_deliveries,
    usable_records,
)
from tillbook.sources.exports import parse_from_disk, read_export
from tillbook.sources.feeds import DAILY, HISTORY, union_feeds
from tillbook.streaming.intake import stream_file_ingest

RAGGED_FILE = (
    "Country,Till,StockCode,InvoiceNo,Description\r\n"
    'France,1,007,1,"Café plate, 7"""\r\n'
    "\r\n"
    'NA,2, b ,2,""\r\n'
    "Spain,3,C\r\n"
    "Spain,4,D,4,Lamp,\r\n"
    'Spain,5,E,5,12" tray'
).encode("iso-8859-1")


def make_deliveries_df(spark, *contents: bytes):
    files = [
        {"file_id": n, "source_dataset": DAILY.source, "content": c}
        for n, c in enumerate(contents)
    ]
    return make_df(spark, DELIVERIES, files)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, feed",
    [
        (extract_daily_files, DAILY),
        (extract_history_files, HISTORY),
        (stream_file_ingest, None),
    ],
)
def test_parsed_records_match_python_reference(spark, data_dir, query, feed):
    assert_same_rows(
        collect_dicts(query(spark, data_dir)),
        parse_valid_lines(read_delivery_rows(data_dir), feed),
    )


def test_file_audit(spark, data_dir):
    expected, original_ids = [], {}
    for delivery in sorted(
        read_delivery_rows(data_dir), key=lambda file: file["file_id"]
    ):
        header, records = parse_delivery(delivery)
        file_id = delivery["file_id"]
        source = delivery["source_dataset"]
        content = delivery["content"]
        original_id = original_ids.setdefault((source, content), file_id)
        expected.append(
            {
                "file_id": file_id,
                "source_dataset": source,
                "byte_count": len(content),
                "record_count": len(records),
                "short_records": sum(len(fields) < len(header) for fields in records),
                "long_records": sum(len(fields) > len(header) for fields in records),
                "missing_columns": len(
                    set(get_delivery_feed(delivery).headers) - set(header)
                ),
                "copy_of": None if original_id == file_id else original_id,
            }
        )
    assert_same_rows(collect_dicts(audit_delivered_files(spark, data_dir)), expected)


def test_date_order_counts(spark, data_dir):
    def try_parse_timestamp(text: str, date_format: str) -> datetime | None:
        time_format = "%H:%M:%S" if text.count(":") == 2 else "%H:%M"
        try:
            return datetime.strptime(text, f"{date_format} {time_format}")
        except ValueError:
            return None

    expected = {}
    for line in parse_valid_lines(read_delivery_rows(data_dir)):
        text = (line["invoice_date"] or "").strip()
        day_first = try_parse_timestamp(text, "%d/%m/%Y")
        month_first = try_parse_timestamp(text, "%m/%d/%Y")
        if day_first != month_first:
            count_index = 0 if not month_first else 1 if not day_first else 2
            expected.setdefault(line["file_id"], [0, 0, 0])[count_index] += 1
    columns = ("file_id", "day_first_lines", "month_first_lines", "ambiguous_lines")
    actual = values(detect_date_order(spark, data_dir), *columns)
    assert actual == sorted((file_id, *counts) for file_id, counts in expected.items())


def test_infers_date_order_per_file(spark):
    dates = [
        "13/7/2023 9:00\n5/7/2023 9:00",
        "7/13/2023 9:00\n7/14/2023 9:00\n14/7/2023 9:00",
        "5/7/2023 9:00",
        "2023-07-13 09:00\n7/7/2023 9:00",
    ]
    files = make_deliveries_df(
        spark, *(f"InvoiceDate\n{lines}".encode() for lines in dates)
    )
    date_orders = values(
        infer_date_orders(parse_deliveries(files)), "file_id", "verdict"
    )
    assert date_orders == [(0, "day_first"), (1, "month_first"), (2, "undecided")]


@pytest.mark.parametrize(
    "read",
    [
        lambda spark, path: parse_deliveries(read_deliveries(spark, path, DAILY)),
        lambda spark, path: read_export(spark, path, DAILY),
    ],
    ids=["deliveries", "export"],
)
def test_readers_stage_ragged_file_consistently(spark, tmp_path, read):
    (tmp_path / "monday.csv").write_bytes(RAGGED_FILE)
    staged = stage_feed(
        read(spark, str(tmp_path / "monday.csv")), DAILY, str(tmp_path / "staging")
    )
    assert values(
        staged, "invoiceno", "stockcode", "description", "country", "quantity"
    ) == [
        ("1", "007", 'Café plate, 7"', "France", None),
        ("2", " b ", None, None, None),
        ("5", "E", '12" tray', "Spain", None),
        (None, "C", None, "Spain", None),
    ]
    quarantined = spark.read.parquet(
        str(tmp_path / "staging" / DAILY.source / "status=overlong")
    )
    assert values(quarantined, "surplus", "record") == [(1, "Spain,4,D,4,Lamp,")]


def test_read_export_uses_per_file_headers(spark, data_dir, tmp_path):
    deliveries = [
        file
        for file in read_delivery_rows(data_dir)
        if get_delivery_feed(file) == DAILY
    ]
    for file in deliveries:
        (tmp_path / f"{file['file_id']}.csv").write_bytes(file["content"])
    expected = [
        {name: line[name] for name in LINE_FIELDS}
        for line in parse_valid_lines(deliveries)
    ]
    assert_same_rows(
        collect_dicts(usable_records(read_export(spark, str(tmp_path), DAILY))),
        expected,
    )


def test_file_with_quoted_line_breaks_is_split_across_tasks(
    spark, tmp_path, many_tasks, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    rng = random.Random(0)
    buffer = io.StringIO(newline="")
    names = [
        "".join(rng.choices(["é", "\r\n", "\n", ",", '"', '","', "b"], k=12))
        for _ in range(4_000)
    ]
    names[2_000] = "several ranges\r\n" * 2_000
    csv.writer(buffer).writerows(
        [
            ("InvoiceNo", "Description", "Country"),
            *zip(range(4_000), names, names[::-1]),
        ]
    )
    buffer.write('4000,7" plate,"a\r\nb"\r\n')
    (tmp_path / "year.csv").write_bytes(buffer.getvalue().encode("iso-8859-1"))

    parsed = read_export(spark, str(tmp_path), DAILY)
    _, *expected = csv.reader(io.StringIO(buffer.getvalue(), newline=""))
    assert values(parsed, "invoice_no", "description", "country") == sorted(
        map(tuple, expected)
    )
    assert (
        max(
            count for _, count in parsed.groupBy(spark_partition_id()).count().collect()
        )
        < 1_000
    )


def test_sort_of_large_byte_range_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "year.csv").write_text(
        "InvoiceNo,Description\n" + "".join(f'{n},"a\nb\nc"\n' for n in range(60_000))
    )
    parsed = read_export(spark, str(tmp_path), DAILY).withColumn(
        "task", spark_partition_id()
    )
    invoice_numbers, descriptions, partition_ids = zip(
        *values(parsed, "invoice_no", "description", "task")
    )
    assert sorted(map(int, invoice_numbers)) == list(range(60_000)) and set(
        descriptions
    ) == {"a\nb\nc"}
    assert max(map(partition_ids.count, set(partition_ids))) < 40_000


def test_sort_partition_count_scales_with_export_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "BYTES_PER_TASK", 100)
    (tmp_path / "year.csv").write_text("InvoiceNo\n" + "1\n" * 15_000)
    assert ", 301), REPARTITION_BY_NUM" in get_physical_plan(
        read_export(spark, str(tmp_path), DAILY)
    )


def test_export_lines_are_shuffled_once(spark, tmp_path):
    (tmp_path / "year.csv").write_text("InvoiceNo\n" + "1\n" * 15_000)
    assert measure_shuffle(read_export(spark, str(tmp_path), DAILY))["rows"] < 16_000


def test_parse_from_disk_reads_only_listed_files_despite_glob_characters(
    spark, tmp_path, settings
):
    settings({"spark.sql.sources.binaryFile.maxLength": "1"})
    for number, name in enumerate(
        ["day1.csv", "day[1].csv", "day*.csv", "50% of {a,b}.csv"]
    ):
        (tmp_path / name).write_text(f"InvoiceNo\n{number}\n")
    listed_files = read_deliveries(spark, str(tmp_path), DAILY).filter(
        ~col("file_name").endswith("day1.csv")
    )
    assert values(parse_from_disk(listed_files), "invoice_no", "source_dataset") == [
        (n, DAILY.source) for n in "123"
    ]


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(
        '\nInvoiceNo,Description\n1,"a\nb"\n2,"cut off\n3,Lamp\n'
    )
    actual = values(
        read_export(spark, str(tmp_path), DAILY), "invoice_no", "description"
    )
    assert actual == [("1", "a\nb"), ("2", '"cut off'), ("3", "Lamp")]


def test_deliveries_are_parsed_without_a_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        parse_deliveries(make_deliveries_df(spark, RAGGED_FILE))
    )


def test_parses_very_long_quoted_field(spark):
    description = 'a, "b"\n' * 50_000
    content = 'Description,StockCode\n"' + description.replace('"', '""') + '",A'
    parsed = parse_deliveries(make_deliveries_df(spark, content.encode()))
    assert values(parsed, "description", "product_code") == [(description, "A")]


def test_union_feeds_drops_extra_columns_and_fills_missing_with_null(spark):
    line = {"price": "2", "till": "9", "invoice": "1"}
    df = make_df(spark, text_schema(*line), [line])
    expected = dict.fromkeys(LINE_FIELDS) | {"invoice_no": "1", "unit_price": "2"}
    assert collect_dicts(union_feeds({HISTORY: df})) == [
        {**expected, "source_dataset": HISTORY.source}
    ]
