"""Tests for feed data quality checks, using synthetic lines with hand-calculated results."""

from tests.support import values, write_data_folder
from tillbook.quality.feeds import merged_line_losses


def test_counts_valid_lines_dropped_by_deduplication(spark, tmp_path):
    lines_by_month = {
        1: [("1", "0.00"), ("10", "5.00")],
        2: [("1", None), ("10", "5.00"), ("10", "5.00")],
        3: [("-2", "5.00"), ("10", "5.00"), ("3", "1.50")],
        4: [("10", None), ("10", "5.00"), ("six", "1.00")],
        5: [("2", "5.00"), ("10", "5.00")],
    }
    key = {"invoiceno": "1", "stockcode": "A"}
    feed = [
        {
            **key,
            "invoicedate": f"9/{month}/2023 10:00",
            "quantity": quantity,
            "unitprice": price,
        }
        for month, lines in lines_by_month.items()
        for quantity, price in lines
    ]
    losses = merged_line_losses(spark, write_data_folder(tmp_path, daily_feed=feed))
    assert values(losses, "month", "lost_lines", "lost_units", "lost_revenue") == [
        ("2023-01-01", 1, "10.000000", "50.00"),
        ("2023-02-01", 1, "10.000000", "50.00"),
        ("2023-03-01", 2, "13.000000", "54.50"),
        ("2023-05-01", 1, "10.000000", "50.00"),
    ]
