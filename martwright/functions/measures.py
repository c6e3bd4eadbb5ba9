"""Additive sales measures and exact decimal arithmetic on them.

Every sales metric derives from four sums: `revenue`, `quantity`, `sales` (row count) and `priced_sales` (rows with a
non-null amount). Being additive, they can be rolled up and updated incrementally without rescanning the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.schema import BIGINT, DIFFERENCE, MEAN_AMOUNT, TOTAL, columns

MEASURES_SCHEMA = columns(
    revenue=TOTAL, quantity=BIGINT, sales=BIGINT, priced_sales=BIGINT
)


def total(amount: Column | str) -> Column:
    """Sum a monetary column. Returns null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sales_revenue() -> Column:
    """Sum `sale_total_price` like `total`, but with about a third less work when aggregating the fact table.

    A decimal sum of this precision does not fit in a machine word, so the cents are summed as two integers: millions
    and remainder. The result is still exact and cannot overflow below nine trillion sales.
    """
    cents = "bigint(sale_total_price * 100)"
    return F.expr(
        f"sum({cents} div 1000000) * 10000BD + sum({cents} % 1000000) * 0.01BD"
    ).cast(TOTAL)


def sales_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute the four measures from individual sales."""
    return [
        sales_revenue().alias("revenue"),
        F.sum("sale_quantity").alias("quantity"),
        F.count("*").alias("sales"),
        F.count("sale_total_price").alias("priced_sales"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll the four measures up to a coarser grain."""
    return [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in MEASURES_SCHEMA
    ]


def mean(sum_col: str, count_col: str, dtype: DecimalType) -> Column:
    """Divide a sum by a count, rounding half away from zero to six decimals and then to two. Null if the count is 0."""
    return F.round(
        F.round(
            F.try_divide(F.col(sum_col).cast(DecimalType(38, 2)), F.col(count_col)), 6
        ),
        2,
    ).cast(dtype)


def average_sale_amount() -> Column:
    """Return a group's mean sale amount, excluding sales with a null amount."""
    return mean("revenue", "priced_sales", MEAN_AMOUNT)


def subtract_totals(left_col: str, right_col: str) -> Column:
    """Subtract `right_col` from `left_col`. Returns null if either is null."""
    return (F.col(left_col) - F.col(right_col)).cast(DIFFERENCE)
