"""Generators for small edge-case tables with frequent key collisions, nulls, ties and boundary values.

All data is synthetic, including the deliberately corrupted text.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tillbook.operators.routing import (
    REASON_INVALID_DATE,
    REASON_INVALID_PRICE,
    REASON_MISSING_CODE,
)
from tillbook.schemas import DAILY_SOURCE, HISTORY_SOURCE, LINE_FIELDS, STORAGE_KEY
from tillbook.sources.feeds import DAILY, FEEDS, HISTORY

# The last two sort differently by code point than by UTF-16 code unit.
CODES = [
    *"ABCDEFGHIJKL",
    "a",
    "A ",
    "",
    "007",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{TEAPOT}",
]
CUSTOMERS = [
    "1",
    "1",
    "1",
    "2",
    "2.0",
    " 3",
    "4",
    "5",
    "6",
    "",
    "unknown",
    "UNKNOWN",
    "UNKNOWN",
    None,
]
COUNTRIES = ["France", "France", "france", "France ", "Côte d'Ivoire", "", None]
CATEGORIES = ["TOYS", "TOYS", "toys", "BATH", "SIN_CATEGORIA", "", None]
SOURCES = [DAILY_SOURCE, HISTORY_SOURCE]
WORDS = ["red", "Blue", "TALL", "mug", "mug,", "café", "straße", "STRASSE", "tin"]

# Maps each raw field to (typical values, edge-case values).
RAW_FIELD_VALUES = {
    "invoice_no": (["1", "2", "3", "C4"], ["1 ", " ", "9" * 50, "9" * 51, "NA", " NA"]),
    "product_code": (
        [*"ABCDEF"],
        ["a", "\tb\xa0", "A B", " ", "é", "007", "X" * 51, "null", "Null"],
    ),
    "description": (
        ["Mug", "mug ", "Tin"],
        [" ", 'Plate 7", blue', "two\nlines", "a\r\n\r\nb", "Straße", "N" * 256, "x\\"],
    ),
    "quantity": (
        ["1", "2", "12", "-1", "-3"],
        [
            *("0", "0.4", "-0.5", "2.5", "+4", " 6.0 ", "1e2", ".5", "5."),
            *("1,200", "inf", "six", "2147483648", "1e12", "1d"),
        ],
    ),
    "invoice_date": (
        [
            "1/7/2023 9:05",
            "2023-07-01 09:05:00",
            "01/07/2023 0:30",
            "2023-06-30 18:00",
            "15/01/2024 00:00",
        ],
        [
            *(
                "26/03/2023 00:59:59",
                "26/03/2023 01:00",
                "2023-03-26 01:59:59",
                "26/3/2023 2:00",
            ),
            *(
                "29/10/2023 00:59",
                "29/10/2023 01:00",
                "2023-10-29 01:59:59",
                "2023-10-29 2:00",
            ),
            *(
                "12/03/2023 02:30",
                "29/02/2023 10:00",
                "7/22/2023 10:00",
                "2023-7-1 09:05",
                "1/7/2023 24:00",
            ),
            *(
                "01.07.2023 09:05",
                "1.7.2023 09:05",
                "2023-07-01T09:05",
                " 1/7/2023 9:05\t",
                "1/7/23 9:05",
            ),
            *("soon", " "),
        ],
    ),
    "unit_price": (
        ["2.50", "1.005", "3"],
        ["0", "-1", "0.004", "0.005", "0.0000004", "2,50", "£2", "9999999999.995"],
    ),
    "customer_id": (["1", "2"], ["2.0", " 3", " ", "\xa0", "C" * 51, "nan"]),
    "country": (["France", "Spain"], ["Korea, South", "Éire ", "Z" * 101, "#N/A"]),
}


def _random_raw_line(rng: random.Random) -> list[str | None]:
    choices = RAW_FIELD_VALUES.values()
    return [
        rng.choice(typical if rng.random() < 0.75 else [*edge_cases, "", None])
        for typical, edge_cases in choices
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    start = datetime.fromisoformat(
        rng.choice(["2022-12-31 23:30", "2023-01-30", "2023-08-02", "2024-01-15"])
    )
    days = rng.choice([0, 0, 0, -1, 27, 28, 30, 60])
    minutes = rng.choice([0, 0, 30, 60, 61])
    return start + timedelta(
        days=days, minutes=minutes, microseconds=rng.choice([0, 0, 0, 0, 1])
    )


def _random_stored_line(rng: random.Random, invoices: list[tuple]) -> dict:
    invoice_no, timestamp = rng.choice(invoices)
    quantity = rng.choice([1, 1, 2, 3, 10, 0, -1])
    price = rng.choice(
        ["1.00", "1.00", "1.01", "5.00", "4.99", "0.20", "0.00", "-1.00"]
    )
    amount = rng.choice(["1.00", "1.01", "7.25", "100.00", "0.00", "-1.00"])
    return {
        "invoice_no": invoice_no,
        "product_code": rng.choice(CODES[:3] * 4 + CODES),
        "quantity": quantity,
        "quantity_returned": quantity,
        "unit_price": price,
        "gross_revenue": amount,
        "net_revenue": rng.choice([amount, amount, "-3.00", None]),
        "return_value": rng.choice([amount, amount, None]),
        "invoice_date_utc": timestamp,
        "country": rng.choice(COUNTRIES),
        "customer_id": rng.choice(CUSTOMERS),
        "source_dataset": rng.choice(SOURCES * 4 + ["other"]),
        "process_date": date(2024, 1, rng.randint(13, 16)),
    }


def _random_stored_rows(
    rng: random.Random, invoices: list[tuple], id_column: str, count: int
) -> list[dict]:
    lines = (_random_stored_line(rng, invoices) for _ in range(count))
    rows_by_key = {tuple(row[name] for name in STORAGE_KEY): row for row in lines}
    ids = rng.sample(range(1, 5 * count), len(rows_by_key))
    return [
        {**row, id_column: row_id} for row_id, row in zip(ids, rows_by_key.values())
    ]


def _random_pending_rows(
    rng: random.Random,
    stored_rows: list[dict],
    invoices: list[tuple],
    nullable_columns: list[str],
) -> list[dict]:
    quantities = ["0.499999", "0.5", "2.5", "2147483647.4", "2147483647.5"]
    prices = ["0.004999", "0.005", "-0.005", "9999999999.994", "9999999999.995"]
    string_columns = ["invoice_no", "customer_id", "country"]
    edge_cases = [
        *({"quantity": value, "quantity_returned": value} for value in quantities),
        *({"unit_price": value} for value in prices),
        *(
            {"net_revenue": value}
            for value in ("-999999999999.994", "-999999999999.995")
        ),
        *({name: "é" * length} for name in string_columns for length in (50, 51, 101)),
        *({name: None} for name in nullable_columns),
        # Each value fits its column, but their product overflows.
        {"quantity_returned": "1000000", "unit_price": "1000000"},
    ]
    rows = []
    for row_id in rng.sample(range(1_000), 300):
        line = (
            rng.choice(stored_rows[:60])
            if rng.random() < 0.6
            else _random_stored_line(rng, invoices)
        )
        overrides = rng.choice(edge_cases) if rng.random() < 0.5 else {}
        run_date = date(2024, 1, rng.choice([14, 15, 15, 17]))
        rows.append({**line, **overrides, "row_id": row_id, "run_date": run_date})
    return rows


def _random_product_name(rng: random.Random) -> str | None:
    words = rng.choices(WORDS, k=rng.choice([0, 1, 5, 6, 8, 12]))
    return None if rng.random() < 0.1 else rng.choice([" ", "\xa0", " \t"]).join(words)


def _random_product(rng: random.Random, code: str | None) -> dict:
    return {
        "product_code": code,
        "canonical_name": _random_product_name(rng),
        "canonical_description": rng.choice(["Mug"] * 6 + ["N" * 255, "N" * 256, None]),
        "category": rng.choice(CATEGORIES),
        "supplier_country": rng.choice(["India"] * 6 + [None]),
        "is_active": rng.choice([True] * 6 + [False, None]),
        "source": rng.choice(["api"] * 6 + [None]),
    }


def _random_payload(rng: random.Random) -> str | None:
    fields = dict(zip(LINE_FIELDS, _random_raw_line(rng)))
    fields["invoice_date"] = rng.choice(
        ["01.07.2023 09:05", "29.10.2023 01:30", fields["invoice_date"]]
    )
    del fields[rng.choice(["description", "description", "country", "quantity"])]
    valid_json = json.dumps(fields)
    return rng.choice(
        [valid_json] * 10 + [None, "", "null", "7", f"[{valid_json}]", valid_json[:-9]]
    )


def _random_csv_bytes(rng: random.Random, headers: tuple[str, ...]) -> bytes:
    column_indices = rng.sample(range(9), rng.choice([7, 9, 9]))
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([(*headers, "Extra")[index] for index in column_indices])
    for _ in range(rng.choice([0, 3, 80])):
        line = [*_random_raw_line(rng), "x"]
        fields = [line[index] for index in column_indices]
        ragged_rows = [fields[:3], [*fields, ""], [*fields, "y", "z"], [], [""]]
        writer.writerow(rng.choice([fields] * 12 + ragged_rows))
    content = buffer.getvalue()
    return rng.choice([content, content, content.removesuffix(line_end)]).encode(
        "iso-8859-1"
    )


def _make_delivery(file_id: int, source: str, content: bytes) -> dict:
    metadata = {"file_id": file_id, "file_name": f"{file_id}.csv"}
    return {
        **metadata,
        "source_dataset": source,
        "delivered_on": "2024-01-15",
        "content": content,
    }


def _random_catalog_entry(rng: random.Random, entry_id: int) -> dict:
    product = _random_product(rng, rng.choice([*CODES, None, "X" * 51]))
    return {
        **product,
        "entry_id": entry_id,
        "run_date": date(2024, 1, rng.randint(15, 19)),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    feed_invoices = [
        ("1", datetime(2023, 7, 1, 8, 5)),
        ("2", datetime(2024, 1, 15)),
        ("2", datetime(2024, 1, 14)),
    ]
    invoices = [
        *feed_invoices,
        *((rng.choice("123"), _random_timestamp(rng)) for _ in range(40)),
    ]
    sales = _random_stored_rows(rng, invoices, "sale_id", 700)
    returns = _random_stored_rows(rng, invoices + feed_invoices * 8, "return_id", 350)
    contents = [
        (feed.source, _random_csv_bytes(rng, feed.headers)) for feed in FEEDS * 8
    ]
    contents += [
        *contents[:3],
        (DAILY_SOURCE, b""),
        (HISTORY_SOURCE, b""),
        (DAILY_SOURCE, contents[1][1]),
    ]
    payloads = [_random_payload(rng) for _ in range(120)]
    nullable_return_columns = [
        "invoice_no",
        "product_code",
        "unit_price",
        *["invoice_date_utc"] * 8,
    ]
    product_codes = [*CODES[1:-1], *(f"P{number}" for number in range(60))]
    return {
        "feed_files": [
            _make_delivery(file_id, *file) for file_id, file in enumerate(contents)
        ],
        "daily_feed": [
            dict(zip(DAILY.columns, _random_raw_line(rng))) for _ in range(500)
        ],
        "history_feed": [
            dict(zip(HISTORY.columns, _random_raw_line(rng))) for _ in range(300)
        ],
        "catalog_feed": [
            _random_catalog_entry(rng, entry_id)
            for entry_id in rng.sample(range(500), 150)
        ],
        "pending_sales": _random_pending_rows(
            rng, sales, invoices, ["invoice_no", "unit_price", "gross_revenue"]
        ),
        "pending_returns": _random_pending_rows(
            rng, returns, invoices, nullable_return_columns
        ),
        "dw_sales": sales,
        "dw_returns": returns,
        "dw_products": [_random_product(rng, code) for code in product_codes],
        "dw_rejects": [
            {
                "rejected_id": rejected_id,
                "source_dataset": rng.choice([*SOURCES, None]),
                "reason": rng.choice(
                    [
                        REASON_INVALID_DATE,
                        REASON_INVALID_DATE,
                        REASON_INVALID_DATE,
                        REASON_INVALID_PRICE,
                        REASON_MISSING_CODE,
                    ]
                ),
                "raw_payload": rng.choice(payloads),
                "rejected_at": rng.choice([datetime(2024, 1, 14, 3), None]),
                "process_date": date(2024, 1, rng.randint(13, 15)),
            }
            for rejected_id in rng.sample(range(1_000), 250)
        ],
    }
