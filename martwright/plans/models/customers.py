"""Customer segmentation and repeat-purchase prediction with MLlib."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import total
from martwright.plans.analytics.customers import aggregate_customer_activity
from martwright.plans.star.stored import Star
from martwright.runtime import materialize_with_metrics
from martwright.schema import CUSTOMER

SEGMENT_FEATURES = {
    "x": "log1p(recency_days)",
    "y": "log1p(sales_count)",
    "z": "log1p(greatest(spend, 0))",
}

# Every fifth customer key is held out of training for model evaluation.
HOLDOUT_MODULUS = 5
REPEAT_PURCHASE_FEATURES = (
    "log1p(idle_days)",
    "idle_days / 365",
    "log1p(tenure_days)",
    "ln(visits)",
    "log1p(idle_days * visits / (tenure_days - idle_days + 30))",
)


def segment_customers(star: Star, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each customer's recency, sales count and spend (RFM) with a k-means `cluster`.

    The features are log-transformed and standardised before clustering.
    """
    customers_df, _ = aggregate_customer_activity(
        star,
        F.count("*").alias("sales_count"),
        F.zeroifnull(total("sale_total_price")).alias("spend"),
    )
    scaled_df = _standardise_features(customers_df, SEGMENT_FEATURES)
    centroids = _fit_centroids(scaled_df.select(*SEGMENT_FEATURES), num_segments, seed)
    return scaled_df.select(
        *customers_df.columns,
        _find_nearest_centroid(centroids)["cluster"].alias("cluster"),
    )


def predict_repeat_purchases(star: Star, horizon_days: int = 180) -> DataFrame:
    """Return each customer's `probability` of a repeat purchase within the horizon, with the `bought_again` label.

    Labels come from the last `horizon_days` of sales, and features only from earlier sales. The model is a logistic
    regression trained on the customers who are not `held_out`.
    """
    sales_df = star.dated_sales()
    visits_df, metrics = materialize_with_metrics(
        sales_df.select(CUSTOMER.key, F.unix_date("sale_date").alias("day")).distinct(),
        last=F.zeroifnull(F.max("day")),
    )
    days_before_cutoff = F.lit(metrics["last"] - horizon_days) - F.col("day")
    past_visit_age = F.when(days_before_cutoff >= 0, days_before_cutoff)
    customers_df = (
        visits_df.groupBy(CUSTOMER.key)
        .agg(
            F.min(past_visit_age).alias("idle_days"),
            F.max(past_visit_age).alias("tenure_days"),
            F.count(past_visit_age).alias("visits"),
            F.bool_or(days_before_cutoff < 0).alias("bought_again"),
        )
        .filter("visits > 0")
        .withColumn("held_out", F.col(CUSTOMER.key) % HOLDOUT_MODULUS == 0)
    )
    customers_df, metrics = materialize_with_metrics(
        customers_df, share=F.expr("avg(if(held_out, NULL, double(bought_again)))")
    )

    if metrics["share"] in (None, 0, 1):
        probability = F.lit(0.5 if metrics["share"] is None else metrics["share"])
    else:
        features = array_to_vector(
            F.expr(f"array({', '.join(REPEAT_PURCHASE_FEATURES)})")
        ).alias("features")
        training_df = customers_df.filter("NOT held_out").select(
            features, F.col("bought_again").cast("double").alias("label")
        )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        ).fit(training_df)
        terms = (
            weight * F.expr(feature)
            for weight, feature in zip(
                model.coefficients.tolist(), REPEAT_PURCHASE_FEATURES
            )
        )
        probability = 1 / (1 + F.exp(-sum(terms, start=F.lit(model.intercept))))
    return customers_df.select(
        CUSTOMER.key, "held_out", "bought_again", probability.alias("probability")
    )


def _standardise_features(df: DataFrame, feature_exprs: Mapping[str, str]) -> DataFrame:
    """Add the feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    df = df.withColumns({name: F.expr(expr) for name, expr in feature_exprs.items()})
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in feature_exprs
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(feature_exprs, stats)
        }
    )


def _fit_centroids(
    features_df: DataFrame, k: int, seed: int
) -> list[tuple[float, ...]]:
    """Return the centroids of `k` non-empty clusters, or fewer only if there are fewer than `k` distinct points."""
    if features_df.isEmpty():
        return [(0.0,) * len(features_df.columns)]
    vectors_df = features_df.select(
        array_to_vector(F.array(*features_df.columns)).alias("features")
    )
    model = KMeans(k=k, seed=seed, maxIter=200, tol=5e-3).fit(vectors_df)
    cluster_sizes = model.summary.clusterSizes
    centroids = [
        tuple(centroid.tolist())
        for centroid, size in zip(model.clusterCenters(), cluster_sizes)
        if size
    ]
    # Reinitialise each empty cluster at the point farthest from its nearest centroid.
    while len(centroids) < k:
        distance, *farthest_point = features_df.agg(
            F.max(
                F.struct(
                    _find_nearest_centroid(centroids)["distance"], *features_df.columns
                )
            )
        ).first()[0]
        centroids.append(tuple(farthest_point))
        cluster_means = (
            features_df.groupBy(_find_nearest_centroid(centroids)["cluster"])
            .avg(*features_df.columns)
            .collect()
        )
        if len(cluster_means) < len(centroids):
            return sorted(tuple(mean[1:]) for mean in cluster_means)
    return sorted(centroids)


def _find_nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `cluster` index."""
    candidate_exprs = []
    for cluster, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(SEGMENT_FEATURES, centroid)
        )
        candidate_exprs.append(
            f"struct({distance_sql} AS distance, {cluster} AS cluster)"
        )
    return F.expr(f"array_min(array({', '.join(candidate_exprs)}))")
