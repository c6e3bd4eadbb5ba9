"""Least-squares models fitted for all product categories at once from grouped aggregates."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import sales_revenue, total
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import PRODUCT

MIN_PRODUCTS = 10
# Predictors are treated as collinear when the determinant of their correlation matrix is below this threshold.
MIN_DETERMINANT = 1e-12

_PREDICTORS = {
    "rating_effect": "double(product_rating)",
    "price_effect": "ln(product_price)",
    "reviews_effect": "log1p(product_reviews)",
}


def forecast_revenue(star: Star) -> DataFrame:
    """Forecast each category's revenue for the next twelve months using a linear trend plus monthly seasonality.

    All categories are fitted on the same months: those with at least one sale in any category. A month in which a
    category has no sales counts as 0 and contributes nothing to the sums, so it needs no row.
    """
    month_index = F.expr("12 * year(sale_date) + month(sale_date) - 1 AS t")
    product_revenue_df = (
        star.dated_sales()
        .groupBy(PRODUCT.key, month_index)
        .agg(sales_revenue().alias("revenue"))
    )
    by_category = star.describe(
        product_revenue_df, PRODUCT, "product_category"
    ).groupBy("product_category", "t")
    monthly_revenue_df = materialize(
        by_category.agg(F.zeroifnull(total("revenue")).cast("double").alias("revenue"))
    )

    # There is only one row per observed month, so these window partitions stay small.
    season_window = Window.partitionBy("season")
    global_window = Window.partitionBy()
    observed_months_df = (
        monthly_revenue_df.selectExpr("t", "t % 12 AS season")
        .distinct()
        .withColumns(
            {
                "times": F.count("*").over(season_window),
                "middle": F.avg("t").over(season_window),
            }
        )
        .withColumn(
            "spread", F.sum(F.pow(F.col("t") - F.col("middle"), 2)).over(global_window)
        )
    )
    coefficients_df = (
        monthly_revenue_df.join(observed_months_df, "t")
        .groupBy("product_category")
        .agg(
            F.expr(
                "coalesce(sum(try_divide((t - middle) * revenue, spread)), 0) AS monthly_trend"
            ),
            F.expr(
                f"{_build_season_array_sql('sum(if(season = {}, revenue / times, 0))')} AS means"
            ),
        )
    )
    mean_month_indexes_sql = _build_season_array_sql(
        "max(if(season = {}, middle, NULL))"
    )
    calendar_df = observed_months_df.selectExpr(
        f"struct(max(t) AS last, {mean_month_indexes_sql} AS middles)"
    )
    horizon_df = coefficients_df.withColumn(
        "calendar", calendar_df.scalar()
    ).selectExpr("*", "explode(sequence(1, 12)) AS lead")
    return horizon_df.withColumn("t", F.expr("calendar.last + lead")).selectExpr(
        "product_category",
        "make_date(int(t div 12), t % 12 + 1, 1) AS forecast_month",
        "monthly_trend",
        "means[t % 12] + monthly_trend * (t - calendar.middles[t % 12]) AS forecast_revenue",
    )


def fit_rating_demand(star: Star) -> DataFrame:
    """Regress log units sold on product rating, log price and log review count for each category.

    The estimates are null if there are too few products, units are constant, or the solution is not unique.
    """
    units_df = star.fact.groupBy(PRODUCT.key).agg(F.sum("sale_quantity").alias("units"))
    products_df = star.describe(
        units_df,
        PRODUCT,
        "product_category",
        "product_price",
        "product_rating",
        "product_reviews",
    )
    valid_df = products_df.filter(
        "units > 0 AND product_price > 0 AND product_rating IS NOT NULL AND product_reviews >= 0"
    )

    # Variables 0 to 2 are the predictors and 3 is the response.
    variables = [*_PREDICTORS.values(), "ln(units)"]
    observations_df = valid_df.selectExpr(
        "product_category", *(f"{expr} AS v{i}" for i, expr in enumerate(variables))
    )
    moments_df = observations_df.groupBy("product_category").agg(
        F.count("*").alias("product_count"),
        F.expr(" AND ".join(f"min(v{i}) < max(v{i})" for i in range(4))).alias(
            "all_vary"
        ),
        *(F.expr(f"avg(v{i}) AS mean{i}") for i in range(4)),
        *(
            F.expr(f"covar_pop(v{i}, v{j}) AS c{i}{j}")
            for i, j in combinations_with_replacement(range(4), 2)
        ),
    )

    # Solve the normal equations with Cramer's rule.
    determinant_sql = _compute_determinant_sql([0, 1, 2])
    can_fit_sql = f"product_count >= {MIN_PRODUCTS} AND all_vary AND {determinant_sql} > {MIN_DETERMINANT} * c00 * c11 * c22"
    coefficient_exprs = [
        f"CASE WHEN {can_fit_sql} THEN try_divide({_compute_determinant_sql(numerator_indexes)}, {determinant_sql}) END AS {name}"
        for name, numerator_indexes in zip(
            _PREDICTORS, ([3, 1, 2], [0, 3, 2], [0, 1, 3])
        )
    ]
    return moments_df.selectExpr("*", *coefficient_exprs).selectExpr(
        "product_category",
        "product_count",
        f"mean3 - ({' + '.join(f'{name} * mean{i}' for i, name in enumerate(_PREDICTORS))}) AS intercept",
        *_PREDICTORS,
        f"try_divide({' + '.join(f'{name} * c{i}3' for i, name in enumerate(_PREDICTORS))}, c33) AS r_squared",
    )


def _build_season_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(season) for season in range(12))})"


def _compute_determinant_sql(variable_indexes: list[int]) -> str:
    """Return SQL for the determinant of the covariance matrix between the three predictors and three variables."""

    def get_covariance_name(row: int, column: int) -> str:
        return "c{}{}".format(*sorted((row, variable_indexes[column % 3])))

    terms = (
        f"{get_covariance_name(0, j)} * ({get_covariance_name(1, j + 1)} * {get_covariance_name(2, j + 2)} - {get_covariance_name(1, j + 2)} * {get_covariance_name(2, j + 1)})"
        for j in range(3)
    )
    return f"({' + '.join(terms)})"
