"""Tests that pre-filtering keeps unmatched rows out of shuffles without changing the results."""

import pytest

from tests.support import assert_matches_sql, values
from tillbook.operators import sieves
from tillbook.operators.joins import lookup
from tillbook.plans.transform import curate, transform_feeds


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_sparse_lookup_matches_regular_lookup(spark, key_type):
    left = spark.range(600).selectExpr("id", "nullif(id % 300, 7) AS key")
    right = spark.range(40).selectExpr(
        f"cast(nullif(id % 30, 9) AS {key_type}) AS key", "id AS value"
    )
    assert values(sieves.sparse_lookup(left, right, ["key"])) == values(
        lookup(left, right, ["key"])
    )


def test_saturated_filter_does_not_change_curated_output(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", 3)
    assert_matches_sql(
        transform_feeds(spark, awkward_dir), "transform_feeds", awkward_dir
    )


def test_lines_without_duplicates_or_returns_are_not_shuffled(
    spark, tmp_path, many_tasks, shuffled_by
):
    lines = spark.range(10_100).selectExpr(
        "string(id % 10000) AS invoice_no",
        "string(id % 100) AS product_code",
        "'Lamp' AS description",
        "if(id = 500, '-1', '2') AS quantity",
        "'2023-06-01 12:00:00' AS invoice_date",
        "'3' AS unit_price",
        "'501' AS customer_id",
        "'France' AS country",
        "'data_csv' AS source_dataset",
    )
    assert shuffled_by(lambda: curate(lines, str(tmp_path)))["bytes"] < 60 * 10_100
    sales = spark.read.parquet(str(tmp_path / "sales"))
    assert sales.selectExpr("count(*)", "sum(net_revenue)").first() == (
        9_999,
        9_999 * 6 - 99 * 3,
    )
