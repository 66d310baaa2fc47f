"""Tests for anonymising lapsed customers. All customers and log entries are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_parquet_files,
    make_return_rows,
    make_sale_rows,
    values,
    write_data_folder,
)
from tillbook.plans.privacy import (
    IncompleteAnonymisationError,
    anonymise_lapsed_customers,
)


def test_anonymises_only_lapsed_ids_in_facts_and_payloads(spark, tmp_path):
    before_cutoff, at_cutoff = (
        {"invoice_date_utc": ts} for ts in ("2023-01-14 23:59:59", "2023-01-15 00:00")
    )
    retained_ids = ["buyer.0", "\xa0returner ", None, " ", "NA", "UNKNOWN"]
    lapsed_ids = ["gone", " gone.0", "BUYER", "buyer.0.0"]
    sales = make_sale_rows(
        *(
            {**before_cutoff, "customer_id": customer_id}
            for customer_id in retained_ids + lapsed_ids
        ),
        {**at_cutoff, "customer_id": "buyer"}
    )
    full_payload = {
        "invoice_no": 'é"1',
        "customer_id": "gone",
        "country": None,
        "extra": {"tills": [1, 2.5]},
    }
    payloads = [
        json.dumps(full_payload),
        '{"customer_id": "gone too"}',
        '{ "customer_id": "buyer" }',
        "{}",
        "[1",
        None,
    ]
    rejects = [
        {"rejected_id": i, "raw_payload": payload, "process_date": "2024-01-01"}
        for i, payload in enumerate(payloads)
    ]
    returns = make_return_rows(
        {**at_cutoff, "customer_id": "returner.0"},
        {**before_cutoff, "customer_id": "gone"},
    )
    data_dir = write_data_folder(
        tmp_path / "data", dw_sales=sales, dw_returns=returns, dw_rejects=rejects
    )

    warehouse_dir = str(tmp_path / "warehouse")
    first_run, second_run = (
        values(anonymise_lapsed_customers(spark, data_dir, warehouse_dir=warehouse_dir))
        for _ in range(2)
    )
    reject_rows = first_run[:6]
    return_rows = first_run[6:8]
    sale_rows = first_run[8:]
    assert first_run == second_run
    assert [row[2] for row in sale_rows] == [
        *retained_ids,
        *["UNKNOWN"] * len(lapsed_ids),
        "buyer",
    ]
    assert [row[2:4] for row in return_rows] == [
        ("returner.0", "2.00"),
        ("UNKNOWN", "2.00"),
    ]
    anonymised = {"customer_id": "UNKNOWN"}
    assert [json.loads(row[4]) for row in reject_rows[:2]] == [
        full_payload | anonymised,
        anonymised,
    ]
    assert [row[4] for row in reject_rows[2:]] == payloads[2:]
    assert not any(
        "gone" in str(pq.ParquetFile(path).read().to_pylist())
        for path in list_parquet_files(warehouse_dir)
    )
    with pytest.raises(IncompleteAnonymisationError):
        anonymise_lapsed_customers(spark, data_dir, date(2024, 1, 1), warehouse_dir)
