"""Tests that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import collect_dicts, run_sql, values
from tillbook.analytics import estimates
from tillbook.schemas import BUSINESS_KEY, DAILY_SOURCE, HISTORY_SOURCE
from tillbook.specs import sql_spec


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines_by_source(data_dir):
    lines = run_sql(data_dir, sql_spec("clean_feed_lines"))
    sources = (DAILY_SOURCE, HISTORY_SOURCE)
    return {
        source: [line for line in lines if line["source_dataset"] == source]
        for source in sources
    }


def test_distinct_counts(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT period, count(*) AS line_count, count(DISTINCT product_code) AS products,
               count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS customers,
               count(DISTINCT (invoice_no, invoice_date_utc, source_dataset)) AS invoices
        FROM (SELECT *, unnest([strftime(invoice_date_utc, '%Y-%m'), strftime(invoice_date_utc, '%Y'), 'all'])
                  AS period
              FROM dw_sales)
        GROUP BY period
        """,
    )
    actual = {
        row["period"]: row
        for row in collect_dicts(estimates.approx_distinct_counts(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row = actual[expected["period"]]
        assert row["line_count"] == expected["line_count"]
        for name in ("products", "customers", "invoices"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_ticket_quantiles(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT country, list(ticket ORDER BY ticket) AS tickets
        FROM (SELECT country, sum(gross_revenue) AS ticket FROM dw_sales
              GROUP BY country, invoice_no, invoice_date_utc, source_dataset)
        GROUP BY country
        """,
    )
    actual = {
        row["country"]: row
        for row in collect_dicts(estimates.approx_ticket_quantiles(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for expected in exact_rows:
        row, tickets = actual[expected["country"]], expected["tickets"]
        assert row["ticket_count"] == len(tickets)
        tolerance = 0.001 * len(tickets) + 1
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = bisect_left(tickets, row[name]) + 1
            max_rank = bisect_right(tickets, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(tickets)
                <= max_rank + tolerance
            )


def test_frequent_products(spark, data_dir, lines_by_source):
    actual = values(estimates.approx_frequent_products(spark, data_dir))
    for source, lines in lines_by_source.items():
        counts = Counter(line["product_code"] for line in lines if line["product_code"])
        _, ranks, codes, estimated_counts, totals = zip(
            *(row for row in actual if row[0] == source)
        )
        assert (
            ranks == tuple(range(1, 11))
            and len(set(codes)) == 10
            and set(totals) == {counts.total()}
        )
        assert list(estimated_counts) == sorted(estimated_counts, reverse=True)
        for code, estimate, (_, exact_count_at_rank) in zip(
            codes, estimated_counts, counts.most_common()
        ):
            assert abs(estimate - counts[code]) <= 0.0005 * counts.total()
            assert counts[code] >= exact_count_at_rank - 0.001 * counts.total()


def test_frequent_codes_returns_ten_rows_for_uniform_feed(spark):
    lines_df = spark.range(5_000).withColumns(
        {"source_dataset": lit("flat"), "product_code": F.hex("id")}
    )
    actual = values(
        estimates.find_frequent_codes(lines_df), "rank_no", "estimated_lines"
    )
    assert actual == [(rank, 1) for rank in range(1, 11)]


def test_feed_overlap(spark, data_dir, lines_by_source):
    daily, history = (
        {tuple(line[name] for name in BUSINESS_KEY) for line in lines}
        for lines in lines_by_source.values()
    )
    (actual,) = collect_dicts(estimates.approx_feed_overlap(spark, data_dir))
    assert actual["line_count"] == sum(map(len, lines_by_source.values()))
    for name, keys in (
        ("daily_keys", daily),
        ("history_keys", history),
        ("all_keys", daily | history),
    ):
        assert actual[name] == pytest.approx(len(keys), rel=0.03, abs=2)
    assert abs(actual["shared_keys"] - len(daily & history)) <= max(
        2, 0.03 * len(daily | history)
    )
