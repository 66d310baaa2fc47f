"""Tests that evaluate models on held-out outcomes and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    make_df,
    read_rows,
    collect_dicts,
    make_return_rows,
    run_sql,
    make_sale_rows,
    values,
    write_data_folder,
)
from tillbook import schemas
from tillbook.models import recommendations
from tillbook.models.anomalies import flag_unusual_invoices
from tillbook.models.categories import (
    predict_categories,
    predict_product_category,
    write_category_suggestions,
)
from tillbook.models.clustering import cluster_customers
from tillbook.models.demand import forecast_category_demand, forecast_demand
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import (
    predict_repeat_purchase,
    predict_repeat_probabilities,
)
from tillbook.models.return_risk import predict_return_risk, score_return_risks
from tillbook.sources.tables import read_table, read_tables
from tillbook.specs import sql_spec


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def before(df, cutoff: date):
    return df.filter(col("invoice_date_utc").cast("date") < cutoff)


def test_category_predictions_meet_accuracy_threshold(spark, large_dir):
    predictions = pd.DataFrame(
        collect_dicts(predict_product_category(spark, large_dir))
    )
    labelled = predictions.dropna(subset="known_category")
    assert (
        len(predictions) == len(read_rows(large_dir, "dw_products"))
        and len(labelled) >= 2_000
    )
    assert (labelled.predicted_category == labelled.known_category).mean() >= 0.7
    assert predictions.predicted_category.isin(labelled.known_category).all()
    assert predictions.confidence.between(0, 1).all()


def test_category_prediction_does_not_leak_own_label(spark, tmp_path):
    catalog = [
        ("red mug", "KITCHEN"),
        ("Blue MUG", "KITCHEN"),
        ("soap", "BATH"),
        ("mug", None),
        (None, None),
    ]
    rows = [
        dict(zip(schemas.PRODUCTS.names, (str(code), *entry)))
        for code, entry in enumerate(catalog)
    ]
    predictions_df = write_category_suggestions(
        make_df(spark, schemas.PRODUCTS, rows), str(tmp_path)
    )
    assert values(predictions_df, "predicted_category") == [("KITCHEN",)] * 5
    assert values(spark.read.parquet(str(tmp_path)), "product_code") == [("3",), ("4",)]
    single_label_df = predict_categories(make_df(spark, schemas.PRODUCTS, rows[2:4]))
    assert values(single_label_df) == [
        ("2", "BATH", None, None),
        ("3", None, "BATH", 1.0),
    ]


def test_return_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = pd.DataFrame(collect_dicts(predict_return_risk(spark, large_dir)))
    assert area_under_roc(predictions.returned, predictions.risk) >= 0.65
    assert 0.7 <= predictions.risk.mean() / predictions.returned.mean() <= 1.3
    assert predictions.risk.between(0, 1).all()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_return_risk_reports_holdout_labels_without_leakage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start = date(2023, 9, 1)
    end = date(2023, 12, 1)
    sales_df, returns_df, products_df = read_tables(
        spark, data_dir, "dw_sales", "dw_returns", "dw_products"
    )
    actual = collect_dicts(
        score_return_risks(sales_df, returns_df, products_df, start, end)
    )
    assert_same_rows(actual, run_sql(data_dir, sql_spec("returned_within_30_days")))
    no_holdout_df = score_return_risks(
        sales_df, before(returns_df, start), products_df, start, end
    )
    risks = {row["sale_id"]: row["risk"] for row in actual}
    assert risks and risks == pytest.approx(
        dict(values(no_holdout_df, "sale_id", "risk")), abs=1e-6
    )


def test_repeat_purchase_meets_auc_and_calibration_thresholds(spark, large_dir):
    predictions = pd.DataFrame(collect_dicts(predict_repeat_purchase(spark, large_dir)))
    assert area_under_roc(predictions.bought_again, predictions.probability) >= 0.78
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.1


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_repeat_purchase_reports_holdout_labels_without_leakage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start = date(2023, 10, 1)
    sales_df = read_table(spark, data_dir, "dw_sales")
    actual = collect_dicts(predict_repeat_probabilities(sales_df, start))
    assert_same_rows(actual, run_sql(data_dir, sql_spec("bought_again_next_quarter")))
    no_holdout = dict(
        values(
            predict_repeat_probabilities(before(sales_df, start), start),
            "customer_id",
            "probability",
        )
    )
    assert {row["customer_id"]: row["probability"] for row in actual} == pytest.approx(
        no_holdout, abs=1e-6
    )


def test_forecast_outperforms_flat_baseline(spark, large_dir):
    forecast = pd.DataFrame(collect_dicts(forecast_category_demand(spark, large_dir)))
    error = (forecast.forecast_lines - forecast.actual_lines).abs().sum()
    assert error <= 0.8 * (forecast.baseline_lines - forecast.actual_lines).abs().sum()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_forecast_reports_holdout_actuals_without_leakage(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    start = date(2023, 12, 18)
    sales_df, products_df = read_tables(spark, data_dir, "dw_sales", "dw_products")
    forecast = collect_dicts(forecast_demand(sales_df, products_df, start))
    assert_same_rows(forecast, run_sql(data_dir, sql_spec("category_lines_per_day")))
    no_holdout_df = forecast_demand(before(sales_df, start), products_df, start)
    assert_same_rows(forecast, collect_dicts(no_holdout_df.drop("actual_lines")))
    assert all(0 <= row["forecast_lines"] < np.inf for row in forecast)


@pytest.mark.parametrize(
    "days, ratio",
    [
        (448, 3 * 84 / 112),
        (447, 3 * 84 / (111 + 559 / 447)),
        (400, 3 * 84 / (64 + 48 * 512 / 400)),
        (300, 1),
    ],
)
def test_forecast_applies_yearly_seasonality_from_available_history(spark, days, ratio):
    # One line per day, rising to three during an eight-week peak starting two weeks before this date last year.
    start = datetime(2023, 12, 18)
    timestamps = [
        start - timedelta(days=lag)
        for lag in [*range(1, days + 1), *[*range(323, 379)] * 2]
        if lag <= days
    ]
    sales_df = make_df(
        spark,
        schemas.SALES,
        make_sale_rows(*({"invoice_date_utc": ts} for ts in timestamps)),
    )
    forecast = collect_dicts(
        forecast_demand(sales_df, make_df(spark, schemas.PRODUCTS, []), start.date())
    )
    assert [row["forecast_lines"] for row in forecast] == pytest.approx([ratio] * 28)


def test_customer_clusters_are_compact_and_converged(spark, large_dir):
    customers = pd.DataFrame(collect_dicts(cluster_customers(spark, large_dir)))
    log_rfm = np.log1p(
        customers[["recency_days", "invoice_count", "gross_revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    points = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    labels = customers.cluster.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.97


def test_identical_customers_share_a_cluster(spark, tmp_path):
    customer_ids = ("a", "b", "c", "UNKNOWN", None)
    sales = make_sale_rows(
        *(
            {"customer_id": customer_id, "gross_revenue": -1}
            for customer_id in customer_ids
        )
    )
    clusters = values(
        cluster_customers(spark, write_data_folder(tmp_path, dw_sales=sales)), "cluster"
    )
    assert clusters == [(0,)] * 3


def split_purchases_at_cutoff(data_dir: str) -> tuple[dict, dict]:
    """Split each identified customer's purchased products into training (before 2023-10-01) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for sale in read_rows(data_dir, "dw_sales"):
        if sale["customer_id"] not in (None, schemas.UNKNOWN):
            split = (
                train if sale["invoice_date_utc"] < datetime(2023, 10, 1) else holdout
            )
            split[sale["customer_id"]].add(sale["product_code"])
    return train, holdout


def get_validated_recommendations(
    spark, data_dir: str, purchases_by_customer: dict
) -> list[tuple]:
    recs = values(recommend_products(spark, data_dir))
    recs_by_customer = defaultdict(list)
    for customer, *entry in recs:
        recs_by_customer[customer].append(entry)
    codes = set().union(*purchases_by_customer.values())
    assert recs_by_customer.keys() <= purchases_by_customer.keys()
    for customer, purchased in purchases_by_customer.items():
        ranks, recommended, scores = (
            [entry[i] for entry in recs_by_customer[customer]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(codes) - len(purchased)) + 1))
        assert len(set(recommended) & codes - purchased) == len(ranks)
        assert scores == sorted(scores, reverse=True)
    return recs


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    train, holdout = split_purchases_at_cutoff(large_dir)
    recs = get_validated_recommendations(spark, large_dir, train)
    buyer_counts = Counter(code for codes in train.values() for code in codes)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                islice((code for code in popular_codes if code not in purchased), 10)
            )
        )
        for customer, purchased in train.items()
    )
    assert (
        sum(code in holdout[customer] for customer, _, code, _ in recs) > baseline_hits
    )


def test_recommendations_are_independent_of_partitioning(spark, sample_dir, settings):
    expected = collect_dicts(recommend_products(spark, sample_dir))
    settings({**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "3"})
    assert_same_rows(collect_dicts(recommend_products(spark, sample_dir)), expected)


def test_als_uses_fewer_item_blocks_than_user_blocks_with_same_results(
    spark, sample_dir, monkeypatch
):
    original_fit = recommendations.ALS.fit
    block_counts = []

    def spy_fit(als, ratings_df):
        block_counts.append((als.getNumUserBlocks(), als.getNumItemBlocks()))
        return original_fit(als, ratings_df)

    monkeypatch.setattr(recommendations.ALS, "fit", spy_fit)
    monkeypatch.setattr(recommendations, "PURCHASES_PER_BLOCK", 3_000)
    recs = collect_dicts(recommend_products(spark, sample_dir))
    ((user_blocks, item_blocks),) = block_counts
    assert user_blocks > item_blocks == 1
    monkeypatch.setattr(recommendations, "PURCHASES_PER_PRODUCT_BLOCK", 3_000)
    assert_same_rows(recs, collect_dicts(recommend_products(spark, sample_dir)))
    assert block_counts[1] == (user_blocks, user_blocks)


def test_recommendations_are_limited_to_available_candidates(spark, awkward_dir):
    assert get_validated_recommendations(
        spark, awkward_dir, split_purchases_at_cutoff(awkward_dir)[0]
    )


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    baseline_rows = [
        {
            "customer_id": str(customer),
            "invoice_no": f"{customer}-{visit}",
            "product_code": "AB"[customer % 2],
        }
        for customer in range(10)
        for visit in range(60)
    ]
    sales = make_sale_rows(
        *baseline_rows,
        {"customer_id": "0", "invoice_no": "huge", "gross_revenue": 5_000},
        {"customer_id": "2", "invoice_no": "unfamiliar", "product_code": "B"},
    )
    returns = make_return_rows(
        *baseline_rows[::5],
        {"customer_id": "4", "invoice_no": "never bought", "quantity_returned": 900},
    )
    products = [
        {"product_code": "A", "category": "TOYS"},
        {"product_code": "B", "category": "BATH"},
    ]
    data_dir = write_data_folder(
        tmp_path, dw_sales=sales, dw_returns=returns, dw_products=products
    )
    scored_df = flag_unusual_invoices(spark, data_dir)
    flagged = dict(values(scored_df.filter("flagged"), "invoice_no", "main_reason"))
    assert flagged == {
        "huge": "amount",
        "unfamiliar": "products",
        "never bought": "returns",
    }


def test_all_edge_case_invoices_get_finite_anomaly_scores(spark, awkward_dir):
    scores = pd.DataFrame(collect_dicts(flag_unusual_invoices(spark, awkward_dir)))
    stored_line_count = sum(
        len(read_rows(awkward_dir, table)) for table in ("dw_sales", "dw_returns")
    )
    assert (
        scores.line_count.sum() == stored_line_count and np.isfinite(scores.score).all()
    )
