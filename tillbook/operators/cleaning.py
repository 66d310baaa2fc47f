"""Parse and normalise unified feed lines. No rows are dropped: unparseable values become null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    json_object_keys,
    struct,
    to_json,
    when,
)

from tillbook.functions.dates import (
    FEED_DATE_FORMATS,
    SHOP_TIMEZONE,
    DateFormat,
    parse_local_timestamp,
    to_utc,
)
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import has_text, normalise, strip
from tillbook.schemas import LINE_FIELDS, UNKNOWN, text_schema
from tillbook.sources.feeds import Feed

REWRITTEN_FIELDS = [
    "product_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
]


def clean_lines(
    lines: DataFrame,
    date_formats: Sequence[DateFormat] = FEED_DATE_FORMATS,
    timezone: str = SHOP_TIMEZONE,
    feeds: Iterable[Feed] = (),
) -> DataFrame:
    """Normalise product codes, parse numbers and local timestamps, add `invoice_date_utc` and label guests.

    Dates are parsed with `date_formats`, unless the line's feed in `feeds` defines its own formats. A line
    without a customer is still revenue, so it is kept with the customer id 'UNKNOWN'.
    """
    local_timestamp = parse_local_timestamp(col("invoice_date"), date_formats)
    for feed in feeds:
        if feed.date_shapes:
            feed_timestamp = parse_local_timestamp(
                col("invoice_date"), feed.date_shapes
            )
            local_timestamp = when(
                col("source_dataset") == feed.source, feed_timestamp
            ).otherwise(local_timestamp)
    return (
        lines.withColumns(
            {name: strip(name) for name in ("quantity", "invoice_date", "unit_price")}
        )
        .withColumns(
            {
                "product_code": normalise("product_code"),
                "quantity": parse_number(col("quantity")),
                "invoice_date": local_timestamp,
                "unit_price": parse_number(col("unit_price")),
                "customer_id": when(
                    has_text("customer_id"), col("customer_id")
                ).otherwise(UNKNOWN),
            }
        )
        .withColumn("invoice_date_utc", to_utc(col("invoice_date"), timezone))
    )


def add_raw_fields(lines: DataFrame) -> DataFrame:
    """Copy the original values of the fields that cleaning overwrites into a `raw` struct for the reject log."""
    return lines.withColumn("raw", struct(*REWRITTEN_FIELDS))


def raw_payload() -> Column:
    """Serialise the original values of a cleaned line's eight fields as a JSON object, including nulls."""
    fields = [
        col(f"raw.{name}" if name in REWRITTEN_FIELDS else name).alias(name)
        for name in LINE_FIELDS
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(payload_col: str) -> Column:
    """Parse a logged payload into eight string fields, null if missing or if the payload is not a JSON object."""
    # `json_object_keys` parses the whole object, so a truncated payload cannot yield partial fields.
    valid_payload = when(json_object_keys(payload_col).isNotNull(), col(payload_col))
    return from_json(
        valid_payload, text_schema(*LINE_FIELDS), {"allowSingleQuotes": "false"}
    )


def filter_known_customers(df: DataFrame) -> DataFrame:
    """Keep rows for known customers, excluding guests and null customer ids."""
    return df.filter(col("customer_id") != UNKNOWN)
