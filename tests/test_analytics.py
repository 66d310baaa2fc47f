"""Check analytics with no SQL equivalent, and code paths for very large groups, against brute-force results."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    read_rows,
    collect_dicts,
    run_sql,
    make_sale_rows,
    values,
    write_data_folder,
)
from tillbook.analytics import baskets, centrality
from tillbook.analytics.centrality import copurchase_rank, compute_product_centrality
from tillbook.analytics.duplicates import relisted_products
from tillbook.analytics.returns import allocate_returns_to_sales
from tillbook.operators import joins
from tillbook.quality.sampling import sample_invoices, write_audit_sample
from tillbook.schemas import INVOICE_KEY, UNKNOWN
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the join block size so that small groups exercise the large-group code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 3)


def invoice_of(row: dict) -> tuple:
    return tuple(row[name] for name in INVOICE_KEY)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_returns_are_allocated_to_sales_in_fifo_order(
    spark, request, many_tasks, folder
):
    data_dir = request.getfixturevalue(folder)

    def read_sorted_rows(table: str, id_column: str) -> list[dict]:
        return sorted(
            read_rows(data_dir, table),
            key=lambda row: (row["invoice_date_utc"], row[id_column]),
        )

    purchases, expected = defaultdict(list), []
    for sale in read_sorted_rows("dw_sales", "sale_id"):
        if sale["customer_id"] not in (None, UNKNOWN):
            purchases[sale["customer_id"], sale["product_code"]].append(sale)
    for refund in read_sorted_rows("dw_returns", "return_id"):
        remaining = refund["quantity_returned"]
        for sale in purchases[refund["customer_id"], refund["product_code"]]:
            allocated = min(remaining, sale["quantity"])
            if allocated > 0 and sale["invoice_date_utc"] <= refund["invoice_date_utc"]:
                expected.append((refund["return_id"], sale["sale_id"], allocated))
                remaining, sale["quantity"] = (
                    remaining - allocated,
                    sale["quantity"] - allocated,
                )
        if remaining > 0:
            expected.append((refund["return_id"], None, remaining))
    assert Counter(values(allocate_returns_to_sales(spark, data_dir))) == Counter(
        expected
    )


def assert_exact_page_rank(spark, data_dir: str) -> None:
    sales = read_rows(data_dir, "dw_sales")
    index_by_code = {
        code: index
        for index, code in enumerate(sorted({row["product_code"] for row in sales}))
    }
    invoices = defaultdict(set)
    n_products = len(index_by_code)
    for row in sales:
        invoices[invoice_of(row)].add(index_by_code[row["product_code"]])
    weights = np.zeros((n_products, n_products))
    for basket in invoices.values():
        for i, j in permutations(basket, 2):
            weights[i, j] += 1
    transition_matrix = np.where(
        weights.any(axis=0),
        weights / np.maximum(weights.sum(axis=0), 1),
        1 / n_products,
    )
    expected = np.linalg.solve(
        np.eye(n_products) - 0.85 * transition_matrix,
        np.full(n_products, 0.15 / n_products),
    )

    codes, neighbours, scores = zip(*values(copurchase_rank(spark, data_dir)))
    assert list(codes) == list(index_by_code)
    assert list(neighbours) == list((weights > 0).sum(axis=0))
    assert scores == pytest.approx(expected, rel=0.001) and sum(
        scores
    ) == pytest.approx(1)


def test_page_rank_on_sample_data(spark, sample_dir):
    assert_exact_page_rank(spark, sample_dir)


def test_page_rank_with_star_chain_and_isolated_node(spark, tmp_path, tiny_blocks):
    star = [["HUB", f"LEAF{number}"] for number in range(5)]
    large = [[f"P{number}" for number in range(start, start + 90)] for start in (0, 40)]
    invoices = [
        *star,
        *large,
        ["X", "Y"],
        ["Y", "Z"],
        ["Y", "Z"],
        ["ALONE"],
        ["P0", "P129", "X"],
    ]
    lines = [
        {"invoice_no": str(n), "product_code": code}
        for n, basket in enumerate(invoices)
        for code in basket
    ]
    assert_exact_page_rank(
        spark, write_data_folder(tmp_path, dw_sales=make_sale_rows(*lines))
    )


@pytest.mark.parametrize(
    "query",
    [baskets.basket_pair_rules, baskets.frequent_product_sets, relisted_products],
)
def test_isolating_and_tiling_large_groups_preserves_results(
    spark, awkward_dir, tiny_blocks, query
):
    assert_matches_sql(query(spark, awkward_dir), query.__name__, awkward_dir)


def test_large_invoice_is_counted_without_pair_explosion(spark, tmp_path):
    large = [
        {"invoice_no": "giant", "product_code": str(number)}
        for number in range(100_000)
    ]
    small = [
        {"invoice_no": str(number), "product_code": code}
        for number in range(4)
        for code in "12"
    ]
    data_dir = write_data_folder(tmp_path, dw_sales=make_sale_rows(*large, *small))
    rules = baskets.basket_pair_rules(spark, data_dir)
    assert values(rules, "product_code", "other_code", "together") == [
        ("1", "2", 5),
        ("2", "1", 5),
    ]


def generate_sales(spark, n_lines: int, invoice_expr: str, code_expr: str):
    """Generate sale lines, deriving the invoice number and product code from SQL expressions over `id`."""
    constant_columns = (
        "TIMESTAMP_NTZ '2023-06-01 12:00' AS invoice_date_utc",
        "'data_csv' AS source_dataset",
    )
    return spark.range(n_lines).selectExpr(
        f"string({invoice_expr}) AS invoice_no",
        f"string({code_expr}) AS product_code",
        *constant_columns,
    )


def test_large_invoices_of_frequent_products_avoid_pair_explosion(spark):
    large_df = generate_sales(spark, 200_000, "-1 - id % 10", "id")
    # Four small invoices per product. Only the first 100 products are paired with the same product in all four.
    paired_code = "id % 100000 + if(id % 100000 < 100, 0, id div 100000)"
    small_dfs = (
        generate_sales(spark, 400_000, "id", code)
        for code in ("id % 100000", f"100000 + {paired_code}")
    )
    rules = baskets.compute_association_rules(
        large_df.union(next(small_dfs)).union(next(small_dfs))
    )
    pairs = [(str(number), str(100_000 + number)) for number in range(100)]
    expected = sorted((*codes, 5) for pair in pairs for codes in (pair, pair[::-1]))
    assert values(rules, "product_code", "other_code", "together") == expected


def test_identical_large_invoices_are_merged_once(spark):
    scores = compute_product_centrality(
        generate_sales(spark, 200_000, "id % 2", "id div 2")
    )
    summary = scores.selectExpr(
        "count(*)", "collect_set(neighbours)", "min(score)", "max(score)"
    ).first()
    assert summary == (100_000, [99_999], pytest.approx(1e-5), pytest.approx(1e-5))


def test_page_rank_over_many_tiles_with_hot_products_and_large_invoices(
    spark, tmp_path, monkeypatch, many_tasks
):
    for name, value in {
        "SMALL_INVOICE": 5,
        "HOT_SUPPORT": 6,
        "GIANT_INVOICE": 50,
        "MAX_LINES_PER_TILE": 200,
    }.items():
        monkeypatch.setattr(centrality, name, value)
    rng = random.Random(0)
    invoices = [
        rng.sample(range(200), size) for size in [1, 2, 3, 5] * 60 + [8, 20, 70, 90]
    ]
    lines = [
        {"invoice_no": str(n), "product_code": str(code)}
        for n, basket in enumerate(invoices)
        for code in basket
    ]
    assert_exact_page_rank(
        spark, write_data_folder(tmp_path, dw_sales=make_sale_rows(*lines))
    )


def test_centrality_avoids_shuffling_pairs_and_reshuffling_lines_per_iteration(
    spark, many_tasks, shuffled_by
):
    sparse_baskets = baskets.Baskets.of(
        generate_sales(spark, 40_000, "id div 40", "pmod(hash(id), 20000)")
    )
    shuffle_metrics = shuffled_by(
        lambda: materialize(centrality.count_neighbours(sparse_baskets))
    )
    assert shuffle_metrics["rows"] < 6 * 40_000
    dense_baskets = baskets.Baskets.of(
        generate_sales(spark, 40_000, "id div 4", "pmod(hash(id), 100)")
    )
    assert shuffled_by(lambda: centrality.page_rank(dense_baskets))["rows"] < 40_000


def test_finds_similar_names_of_varying_lengths(spark, tmp_path):
    rng = random.Random(0)
    names = []
    for length in range(1, 30):
        words = [f"w{number}" for number in rng.sample(range(60), length + 4)]
        names += [
            " ".join(words[start : length + extra])
            for start in range(3)
            for extra in range(4)
        ]
    products = [
        {"product_code": str(number), "canonical_name": name}
        for number, name in enumerate(names)
    ]
    data_dir = write_data_folder(tmp_path, dw_products=products)
    assert_matches_sql(
        relisted_products(spark, data_dir), "relisted_products", data_dir
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_audit_sample_has_exact_size_per_stratum_and_all_invoice_lines(
    spark, request, tmp_path, many_tasks, folder
):
    data_dir = request.getfixturevalue(folder)
    line_counts = Counter(map(invoice_of, read_rows(data_dir, "dw_sales")))
    stratum_sizes = Counter(
        (source, timestamp.date().replace(day=1))
        for _, timestamp, source in line_counts
    )

    sampled = collect_dicts(
        write_audit_sample(read_table(spark, data_dir, "dw_sales"), str(tmp_path))
    )
    sample_sizes = Counter((row["source_dataset"], row["month"]) for row in sampled)
    assert sample_sizes == {
        stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row["stratum_size"] == stratum_sizes[row["source_dataset"], row["month"]]
        for row in sampled
    )
    assert all(row["line_count"] == line_counts[invoice_of(row)] for row in sampled)
    written_counts = Counter(
        map(invoice_of, collect_dicts(spark.read.parquet(str(tmp_path / "lines"))))
    )
    assert written_counts == {invoice_of(row): row["line_count"] for row in sampled}


def test_audit_sample_is_order_independent_and_has_no_time_bias(spark, large_dir):
    sales = read_table(spark, large_dir, "dw_sales")
    sampled = set(map(invoice_of, collect_dicts(sample_invoices(sales, one_in=10))))
    assert sampled == set(
        map(invoice_of, collect_dicts(sample_invoices(sales.repartition(5), one_in=10)))
    )
    earlier_half = run_sql(
        large_dir,
        """
        FROM (SELECT DISTINCT invoice_no, invoice_date_utc, source_dataset FROM dw_sales)
        QUALIFY ntile(2) OVER (
            PARTITION BY source_dataset, date_trunc('month', invoice_date_utc) ORDER BY invoice_date_utc
        ) = 1
        """,
    )
    assert len(sampled) > 1_000
    assert (
        0.46
        < len(sampled.intersection(map(invoice_of, earlier_half))) / len(sampled)
        < 0.54
    )
