"""Statistical aggregates that return null on degenerate input instead of producing NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# HyperLogLog sketches of 2**14 buckets have a standard error of 0.8% and are nearly exact on small sets.
SKETCH_BITS = 14

_INTEGER_DECIMAL = DecimalType(38, 0)


def exact_correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of two integer columns over the rows where both are non-null.

    Returns null if there are fewer than two such rows or either column is constant. The moments are summed as
    decimals, so unlike the built-in aggregate the result does not depend on partitioning, and republishing a report
    produces identical output.
    """
    both_not_null = x.isNotNull() & y.isNotNull()
    x, y = (F.when(both_not_null, value).cast(_INTEGER_DECIMAL) for value in (x, y))
    count = F.count(x).cast(_INTEGER_DECIMAL)

    def scaled_covariance(a: Column, b: Column) -> Column:
        return (count * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")

    return F.try_divide(
        scaled_covariance(x, y),
        F.sqrt(scaled_covariance(x, x) * scaled_covariance(y, y)),
    )
