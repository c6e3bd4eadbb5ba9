"""Tests that validate the ML models against NumPy, brute-force references and held-out sales."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest

from martwright.plans.models import queries
from martwright.plans.models.recommendations import recommend
from martwright.schema import PRODUCT
from tests.comparing import assert_same_rows, get_query_plan, collect_rows, run_sql
from tests.tables import make_df, make_star_tables, write_tables

DATED_SALES = "fact_sales JOIN dim_date USING (date_key)"


@pytest.fixture(params=["larger_dir", "sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def least_squares(samples: np.ndarray) -> list[float | None]:
    design = np.column_stack([np.ones(len(samples)), samples[:, :3]])
    response = samples[:, 3]
    weights, _, rank, _ = np.linalg.lstsq(design, response)
    if len(samples) < 10 or rank < 4 or np.ptp(response) == 0:
        return [None] * 5
    return [
        *weights.tolist(),
        float(1 - (response - design @ weights).var() / response.var()),
    ]


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (
        float(np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1)
        / 2
    )


def test_rating_demand_matches_least_squares_fit(spark, data_dir):
    category_samples = run_sql(
        data_dir,
        """SELECT product_category,
                  list([product_rating::DOUBLE, ln(product_price), ln(1.0 + product_reviews), ln(units)])
           FROM dim_product JOIN (SELECT product_key, sum(sale_quantity) AS units FROM fact_sales GROUP BY ALL)
           USING (product_key)
           WHERE units > 0 AND product_price > 0 AND product_rating IS NOT NULL AND product_reviews >= 0
           GROUP BY ALL""",
    )
    expected = [
        (category, len(samples), *least_squares(np.array(samples)))
        for category, samples in category_samples
    ]
    assert_same_rows(
        collect_rows(queries.rating_demand_model(spark, data_dir)), expected
    )


def test_rating_demand_is_null_for_degenerate_fits(spark, tmp_path):
    generators = {
        "sound": lambda n: (n % 5, n, n * n, n + n % 3),
        "price follows reviews": lambda n: (n % 5, n * n, n - 1, n),
        "one rating": lambda n: (4, n, n * n, n),
        "equal units": lambda n: (n % 5, n, n * n, 7),
    }
    products, sales = [], []
    for category, generate_sample in generators.items():
        for rating, price, reviews, units in map(generate_sample, range(1, 13)):
            features = {
                "product_rating": Decimal(rating),
                "product_price": Decimal(price),
                "product_reviews": reviews,
            }
            products.append(
                {"product_key": len(sales), "product_category": category, **features}
            )
            sales.append({"product_key": len(sales), "sale_quantity": units})
    fits_df = queries.rating_demand_model(
        spark, write_tables(tmp_path, **make_star_tables(sales, dim_product=products))
    )
    assert {fit[0]: fit.count(None) for fit in collect_rows(fits_df)} == {
        **dict.fromkeys(generators, 5),
        "sound": 0,
    }


def test_clusters_are_compact_and_converged(spark, data_dir):
    customers = collect_rows(queries.customer_clusters(spark, data_dir))
    rfm_sql = f"""SELECT customer_key, max(max(sale_date)) OVER () - max(sale_date), count(*),
                          coalesce(sum(sale_total_price), 0) FROM {DATED_SALES} GROUP BY customer_key"""
    assert_same_rows([row[:4] for row in customers], run_sql(data_dir, rfm_sql))

    clusters = np.array([row[4] for row in customers])
    assert set(clusters) == set(range(5))
    features = np.log1p(np.array([row[1:4] for row in customers], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((features - centroids[clusters]) ** 2).sum() <= 0.4 * (features**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_up_to_k_distinct_customer_profiles_get_separate_clusters(
    spark, tmp_path, kinds
):
    spends = [*range(kinds), *[0] * 500]
    sales = [
        {"customer_key": key, "sale_total_price": Decimal(spend)}
        for key, spend in enumerate(spends)
    ]
    customers = queries.customer_clusters(
        spark, write_tables(tmp_path, **make_star_tables(sales))
    ).collect()
    assert (
        len({(row.spend, row.cluster) for row in customers})
        == len({row.cluster for row in customers})
        == kinds
    )


def test_predicts_repeat_purchases_for_held_out_customers(spark, data_dir, odd_dir):
    ground_truth = run_sql(
        data_dir,
        f"""SELECT customer_key, customer_key % 5 = 0, min(age) < 0, min(age) FILTER (age >= 0) AS idle_days
            FROM (SELECT *, max(sale_date) OVER () - 180 - sale_date AS age FROM {DATED_SALES})
            GROUP BY customer_key HAVING idle_days IS NOT NULL ORDER BY customer_key""",
    )
    predictions = sorted(collect_rows(queries.repeat_purchase_model(spark, data_dir)))
    assert [row[:3] for row in predictions] == [row[:3] for row in ground_truth]
    assert all(0 <= row[3] <= 1 for row in predictions)
    if data_dir == odd_dir:
        # This dataset has too few held-out customers to evaluate accuracy.
        return

    _, held_out, repurchased, idle_days = map(np.array, zip(*ground_truth))
    probabilities = np.array([row[3] for row in predictions])[held_out]
    labels = repurchased[held_out]
    assert (
        area_under_roc(probabilities, labels)
        >= area_under_roc(-idle_days[held_out], labels) - 0.02
    )
    assert ((probabilities - labels) ** 2).mean() <= (
        (repurchased[~held_out].mean() - labels) ** 2
    ).mean()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def predict_probabilities(
        dir_name: str, repeat_customers: list[int]
    ) -> list[tuple]:
        sales = [
            {"customer_key": key, "day": date(2022, 1 + key % 12, 1)}
            for key in range(40)
        ]
        sales += [
            {"customer_key": key, "day": date(2024, 1, 1)} for key in repeat_customers
        ]
        predictions_df = queries.repeat_purchase_model(
            spark, write_tables(tmp_path / dir_name, **make_star_tables(sales))
        )
        return collect_rows(predictions_df.select("customer_key", "probability"))

    assert_same_rows(
        predict_probabilities("without", [3, 9, 11, 23]),
        predict_probabilities("with", [3, 9, 11, 23, 0, 5, 10, 25]),
    )


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, data_dir
):
    history = defaultdict(set)
    held_out = defaultdict(set)
    for customer, product, is_history in run_sql(
        data_dir,
        f"""SELECT customer_key, product_key, sale_date <= max(sale_date) OVER () - 90
            FROM {DATED_SALES} JOIN dim_product USING (product_key) WHERE sale_quantity > 0""",
    ):
        (history if is_history else held_out)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    rows = collect_rows(queries.product_recommendations(spark, data_dir))
    for customer, position, product, _ in sorted(
        rows, key=lambda row: (-row[3], row[2])
    ):
        recommendations[customer].append(product)
        assert (
            position == len(recommendations[customer])
            and product in buyer_counts
            and product not in history.get(customer)
        )
    assert all(
        len(set(recommendations[customer]))
        == min(10, len(buyer_counts) - len(purchased))
        for customer, purchased in history.items()
    )

    eval_customers = [
        customer
        for customer, purchased in history.items()
        if held_out[customer] - purchased
    ]
    baseline = {
        key: list(
            islice((item for item in best_sellers if item not in history[key]), 10)
        )
        for key in eval_customers
    }
    hits, baseline_hits = (
        sum(not held_out[key].isdisjoint(top_k[key]) for key in eval_customers)
        for top_k in (recommendations, baseline)
    )
    assert len(eval_customers) < 300 or hits > baseline_hits


def test_recommendation_partitions_scale_with_candidate_count(spark, monkeypatch):
    history_df = spark.range(2000).selectExpr(
        "id div 10 AS customer_key", "id % 97 AS product_key"
    )
    products_df = make_df(
        spark,
        [{"product_key": key, "pet_category": "ab"[key % 2]} for key in range(97)],
        PRODUCT.schema,
    )
    expected = collect_rows(recommend(history_df, products_df))
    monkeypatch.setattr("martwright.runtime._GROUPS_PER_TASK", 500)
    recommendations_df = recommend(history_df, products_df)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(customer_key#\w+, product_key#\w+, (\d+)\)",
        get_query_plan(recommendations_df),
    )
    assert int(num_partitions) * 500 >= 3 * history_df.count()
    assert_same_rows(collect_rows(recommendations_df), expected)


def test_recommends_all_unpurchased_products_when_few_remain(spark_at_scale):
    history_df = spark_at_scale.range(2500).selectExpr(
        "explode(array(1L, 2L)) AS customer_key", "id AS product_key"
    )
    history_df = history_df.filter(
        "customer_key = 1 OR product_key NOT IN (999, 1000, 2499)"
    )
    products = [
        {"product_key": key, "pet_category": "ab"[key % 2]} for key in range(2500)
    ]
    recommendations_df = recommend(
        history_df, make_df(spark_at_scale, products, PRODUCT.schema)
    )
    assert sorted(
        collect_rows(recommendations_df.select("customer_key", "product_key"))
    ) == [(2, 999), (2, 1000), (2, 2499)]


@pytest.mark.parametrize(
    "query",
    [
        queries.rating_demand_model,
        queries.customer_clusters,
        queries.repeat_purchase_model,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
