"""Customer analytics: RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import sales_revenue, total
from martwright.operators.ordering import running_total
from martwright.plans.star.stored import Star
from martwright.runtime import SizedDataFrame, materialize_with_metrics
from martwright.schema import CUSTOMER, TOTAL

NUM_RFM_BUCKETS = 5
# The metric behind each score, signed so that higher is better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def aggregate_customer_activity(star: Star, *measures: Column) -> SizedDataFrame:
    """Aggregate `measures` per customer and add `recency_days`, relative to the latest dated sale overall."""
    sales = star.dated_sales()
    customers = sales.groupBy(CUSTOMER.key).agg(
        F.max(F.unix_date("sale_date")).alias("last_day"), *measures
    )
    customers, metrics = materialize_with_metrics(
        customers, size=F.count("*"), today=F.zeroifnull(F.max("last_day"))
    )
    recency = (F.lit(metrics["today"]) - F.col("last_day")).alias("recency_days")
    return SizedDataFrame(
        customers.select(CUSTOMER.key, recency, *customers.columns[2:]), metrics["size"]
    )


def compute_rfm_scores(star: Star) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, by the exact share of customers ranked strictly lower.

    A customer outranks at least k others if and only if their value exceeds the k-th lowest. Four order statistics per
    metric therefore determine all scores, without sorting or joining the customer rows.
    """
    customers, num_customers = aggregate_customer_activity(
        star,
        F.count_distinct("sale_date").alias("frequency"),
        F.zeroifnull(sales_revenue()).alias("monetary"),
    )
    metrics = customers.select(
        *(
            F.expr(expr).cast(TOTAL).alias(score)
            for score, expr in _RFM_SCORE_EXPRS.items()
        )
    )
    histogram = (
        metrics.unpivot([], None, "score", "merit")
        .groupBy("score", "merit")
        .agg(F.count("*").alias("holders"))
    )
    # One running count spans all the histograms in sequence, and each sums to `num_customers`.
    cumulative = running_total(histogram, ["score", "merit"], "holders", "reached")
    cum_count = (F.col("reached") - 1) % num_customers + 1
    cutoff_exprs = [
        F.min(
            F.when(
                cum_count * NUM_RFM_BUCKETS >= bucket * num_customers, F.col("merit")
            )
        )
        for bucket in range(1, NUM_RFM_BUCKETS)
    ]
    cutoffs = {
        score: values
        for score, *values in cumulative.groupBy("score").agg(*cutoff_exprs).collect()
    }
    return customers.withColumns(
        {
            score: sum(
                (
                    (F.expr(expr) > cutoff).cast("int")
                    for cutoff in cutoffs.get(score, ())
                ),
                start=F.lit(1),
            )
            for score, expr in _RFM_SCORE_EXPRS.items()
        }
    )


def compute_cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by month of first purchase."""
    sales = star.dated_sales()
    activity = sales.groupBy(
        CUSTOMER.key, F.trunc("sale_date", "month").alias("month")
    ).agg(sales_revenue().alias("revenue"))
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER.key))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohorts = activity.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), total("revenue").alias("revenue")
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohorts = cohorts.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )
