"""Invoice feed definitions and their mapping to a common schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.functions.dates import DateFormat
from tillbook.functions.text import null_if_missing
from tillbook.schemas import (
    DAILY_SOURCE,
    HISTORY_SOURCE,
    LINE_FIELDS,
    TEXT,
    text_schema,
)


@dataclass(frozen=True)
class Feed:
    """A source of invoice lines. `headers` lists its CSV column names in `LINE_FIELDS` order.

    Set `date_shapes` if the feed uses non-default date formats.
    """

    source: str
    headers: tuple[str, ...]
    date_shapes: tuple[DateFormat, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names of the staged feed."""
        return [header.lower().replace(" ", "_") for header in self.headers]

    @property
    def schema(self) -> StructType:
        """An all-string schema, so that leading zeros and malformed values reach the cleaning rules intact."""
        return text_schema(*self.columns)


# The header line that each exporter writes.
_DAILY_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_HISTORY_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)

DAILY = Feed(DAILY_SOURCE, tuple(_DAILY_HEADER.split(",")))
HISTORY = Feed(HISTORY_SOURCE, tuple(_HISTORY_HEADER.split(",")))
FEEDS = (DAILY, HISTORY)


def standardise(df: DataFrame, feed: Feed) -> DataFrame:
    """Map a feed's columns to the common schema and tag each row with its source.

    Missing-value markers and absent columns become null. Columns outside the common schema are dropped.
    """
    input_columns = {column.lower() for column in df.columns}
    fields = [
        (
            null_if_missing(column) if column in input_columns else lit(None).cast(TEXT)
        ).alias(name)
        for name, column in zip(LINE_FIELDS, feed.columns)
    ]
    return df.select(*fields, lit(feed.source).alias("source_dataset"))


def union_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Standardise and union batch or streaming feeds without deduplicating."""
    return reduce(
        DataFrame.unionByName, (standardise(df, feed) for feed, df in feeds.items())
    )
