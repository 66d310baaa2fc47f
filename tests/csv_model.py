"""Reference implementation of feed file parsing, using Python's CSV reader."""

import csv
import io

from tests.support import read_rows
from tillbook.functions.text import MISSING_MARKERS
from tillbook.schemas import LINE_FIELDS
from tillbook.sources.feeds import DAILY, HISTORY, Feed


def read_delivery_rows(data_dir: str) -> list[dict]:
    """Read the `feed_files` table, which has one row per delivered file."""
    return read_rows(data_dir, "feed_files")


def get_delivery_feed(delivery: dict) -> Feed:
    """Return the feed that defines a delivered file's expected headers."""
    return DAILY if delivery["source_dataset"] == DAILY.source else HISTORY


def parse_delivery(delivery: dict) -> tuple[list[str], list[list[str]]]:
    """Parse a delivered file into its header and data records, skipping blank lines."""
    buffer = io.StringIO(delivery["content"].decode("iso-8859-1"), newline="")
    header, *records = [fields for fields in csv.reader(buffer) if fields] or [[]]
    return header, records


def parse_valid_lines(deliveries: list[dict], feed: Feed | None = None) -> list[dict]:
    """Return the records that have no more fields than their header.

    If `feed` is given, parse only that feed and use its column names. Otherwise parse all feeds and use
    the common `LINE_FIELDS` names.
    """
    lines = []
    for delivery in deliveries:
        if feed and delivery["source_dataset"] != feed.source:
            continue
        header, records = parse_delivery(delivery)
        column_mapping = dict(
            zip(
                feed.columns if feed else LINE_FIELDS,
                get_delivery_feed(delivery).headers,
            )
        )
        metadata = {
            "file_id": delivery["file_id"],
            "source_dataset": delivery["source_dataset"],
        }
        for fields in records:
            values = {
                csv_column: text
                for csv_column, text in zip(header, fields)
                if text not in MISSING_MARKERS
            }
            if len(fields) <= len(header):
                lines.append(
                    {
                        **metadata,
                        **{
                            name: values.get(csv_column)
                            for name, csv_column in column_mapping.items()
                        },
                    }
                )
    return lines
