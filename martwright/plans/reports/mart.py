"""The sales mart, as a denormalized table and as aggregates per dimension member."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martwright.functions.measures import (
    MEASURES_SCHEMA,
    rollup_aggregates,
    sales_aggregates,
)
from martwright.operators.joins import spark_would_broadcast
from martwright.plans.star.stored import Star
from martwright.runtime import materialize
from martwright.schema import (
    CUSTOMER,
    DATE,
    FACT_KEY,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)

# The attributes the mart includes from each dimension, in addition to its key.
MART_ATTRIBUTES = {
    CUSTOMER: (
        "customer_id",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
    ),
    SELLER: (),
    STORE: ("store_name", "store_city", "store_country"),
    PRODUCT: (
        "product_id",
        "product_name",
        "product_category",
        "product_price",
        "product_rating",
        "product_reviews",
    ),
    SUPPLIER: ("supplier_name", "supplier_city", "supplier_country"),
    DATE: ("sale_date", "year", "month", "quarter"),
}


def build_flat_mart(star: Star) -> DataFrame:
    """Build the denormalized mart: one row per sale with valid foreign keys, joined to its dimension attributes.

    Dimensions that need a shuffle are joined first, ending with products, the widest. Broadcast joins follow, so their
    attributes are never shuffled. If the supplier dimension is too large to broadcast, it is pre-joined to products to
    avoid another shuffle of the sales.
    """
    dimension_dfs = {
        dim: star.dimension(dim, *MART_ATTRIBUTES[dim])
        for dim in (DATE, STORE, CUSTOMER)
    }
    products_df = star.dimension(PRODUCT, *MART_ATTRIBUTES[PRODUCT], SUPPLIER.key)
    suppliers_df = star.dimension(SUPPLIER, *MART_ATTRIBUTES[SUPPLIER])
    can_broadcast_suppliers = spark_would_broadcast(suppliers_df)
    dimension_dfs[PRODUCT] = (
        products_df
        if can_broadcast_suppliers
        else star.join_members(products_df, SUPPLIER, suppliers_df)
    )

    sales_df = star.known(star.fact, SELLER)
    for dimension in sorted(
        dimension_dfs, key=lambda dim: spark_would_broadcast(dimension_dfs[dim])
    ):
        sales_df = star.join_members(sales_df, dimension, dimension_dfs[dimension])
    if can_broadcast_suppliers:
        sales_df = sales_df.join(suppliers_df, SUPPLIER.key)
    dimension_columns = [
        name
        for dimension, attributes in MART_ATTRIBUTES.items()
        for name in (dimension.key, *attributes)
    ]
    return sales_df.select(
        FACT_KEY, "sale_quantity", "sale_total_price", *dimension_columns
    )


def aggregate_by_dimensions(
    sales_df: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Aggregate the fact measures by each dimension's key, using a single scan and a single shuffle."""
    keys = [dimension.key for dimension in dimensions]
    totals_df = materialize(
        sales_df.groupingSets([[key] for key in keys], *keys).agg(*sales_aggregates())
    )
    return {
        dim: totals_df.select(dim.key, *MEASURES_SCHEMA.names).dropna(subset=dim.key)
        for dim in dimensions
    }


class SalesTotals:
    """Additive measures per dimension member for sales with valid foreign keys. All reports are derived from these.

    Reports never read the flat mart. The fact table is aggregated by key alone, so map-side aggregation handles skewed
    keys, and attributes are then joined to the totals one-to-one. `precomputed` supplies existing totals to reuse.
    """

    def __init__(
        self, star: Star, precomputed: Mapping[Dimension, DataFrame] | None = None
    ) -> None:
        self.star = star
        self._given = precomputed or {}

    @classmethod
    def in_one_pass(cls, star: Star) -> SalesTotals:
        """Precompute product, customer, store and date totals in a single pass, for jobs that build several reports."""
        return cls(
            star,
            aggregate_by_dimensions(
                star.linked_sales(), (PRODUCT, CUSTOMER, STORE, DATE)
            ),
        )

    def by(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return the key, measures and requested attributes of every dimension member that has sales."""
        if dimension in self._given:
            totals_df = self._given[dimension]
        elif dimension is SUPPLIER:
            totals_df = self.rolled_up(PRODUCT, SUPPLIER.key)
        else:
            aggregated_df = (
                self.star.linked_sales(checked_later=[dimension])
                .groupBy(dimension.key)
                .agg(*sales_aggregates())
            )
            return aggregated_df.join(
                self.star.linked_members(dimension, *attributes), dimension.key
            )
        return (
            self.star.describe(totals_df, dimension, *attributes)
            if attributes
            else totals_df
        )

    def rolled_up(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Roll up the measures by the given dimension attributes."""
        return (
            self.by(dimension, *attributes)
            .groupBy(*attributes)
            .agg(*rollup_aggregates())
        )
