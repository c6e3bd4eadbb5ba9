"""DuckDB SQL equivalents of the star schema jobs, using plain window functions and joins on all attributes."""

from __future__ import annotations

from collections.abc import Sequence

from martwright.schema import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    PRODUCT,
    RAW_SCHEMA,
    SELLER,
    STORE,
    SUPPLIER,
    TEXT,
    Dimension,
)


def order_nulls_last_sql(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in column_names)


def null_safe_equals_sql(
    left_alias: str, right_alias: str, column_names: Sequence[str]
) -> str:
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in column_names
    )


def _build_dimension_sql(dimension: Dimension, source_sql: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {order_nulls_last_sql(dimension.identity)}) AS {dimension.key}, *
        FROM (SELECT DISTINCT {", ".join(dimension.identity)} FROM ({source_sql}))"""


def join_supplier_key_sql(supplier_sql: str) -> str:
    return f"""
        SELECT s.*, d.supplier_key
        FROM ({CONFORMED_SALES}) s JOIN ({supplier_sql}) d ON {null_safe_equals_sql("s", "d", SUPPLIER.attributes)}"""


def join_dimension_keys_sql(dimension_queries: dict[Dimension, str]) -> str:
    """Return SQL that left joins each dimension's surrogate key onto the conformed sales (null if unmatched)."""
    sales_sql = CONFORMED_SALES
    for dimension, query in dimension_queries.items():
        natural_key = ", ".join(dimension.identity)
        sales_sql = f"""
            SELECT s.*, d.{dimension.key}
            FROM ({sales_sql}) s
            LEFT JOIN (SELECT {natural_key}, min({dimension.key}) AS {dimension.key} FROM ({query}) GROUP BY ALL) d
                ON {null_safe_equals_sql("s", "d", dimension.identity)}"""
    return sales_sql


def build_fact_sql(dimension_queries: dict[Dimension, str], after: str = "0") -> str:
    cols = [
        "customer_key",
        "seller_key",
        "store_key",
        "product_key",
        "date_key",
        "sale_quantity",
        "sale_total_price",
    ]
    return f"""
        SELECT {after} + row_number() OVER (ORDER BY {order_nulls_last_sql(["original_id", *cols])}) AS sales_key,
               {", ".join(cols)}, original_id
        FROM ({join_dimension_keys_sql(dimension_queries)})
        WHERE sale_date IS NOT NULL"""


def _count_missing_keys_sql(label: str, dimension_queries: dict[Dimension, str]) -> str:
    missing_count_exprs = ", ".join(
        f"count(*) - count({d.key}) AS missing_{d.name}" for d in DIMENSIONS
    )
    any_key_is_null = " OR ".join(f"{d.key} IS NULL" for d in DIMENSIONS)
    return f"""
        SELECT '{label}' AS dimensions, count(*) AS total_rows, {missing_count_exprs},
               count(*) FILTER ({any_key_is_null}) AS missing_any, missing_any = 0 AS passed
        FROM ({join_dimension_keys_sql(dimension_queries)})"""


_TRIMMED_COLUMN_EXPRS = ", ".join(
    f"trim({c.name}, ' ') AS {c.name}" if c.dataType == TEXT else c.name
    for c in RAW_SCHEMA
)
CLEAN_SOURCE = f"SELECT {_TRIMMED_COLUMN_EXPRS} FROM raw_sales"

CONFORMED_SALES = f"""
    SELECT *, id AS original_id, sale_customer_id AS customer_id, sale_seller_id AS seller_id,
           sale_product_id AS product_id
    FROM ({CLEAN_SOURCE})"""

CUSTOMER_DIMENSION = _build_dimension_sql(CUSTOMER, CONFORMED_SALES)
SELLER_DIMENSION = _build_dimension_sql(SELLER, CONFORMED_SALES)
STORE_DIMENSION = _build_dimension_sql(STORE, CONFORMED_SALES)
SUPPLIER_DIMENSION = _build_dimension_sql(SUPPLIER, CONFORMED_SALES)
PRODUCT_DIMENSION = _build_dimension_sql(
    PRODUCT, join_supplier_key_sql(SUPPLIER_DIMENSION)
)

DATE_DIMENSION = """
    SELECT row_number() OVER (ORDER BY sale_date) AS date_key, sale_date, year(sale_date)::INT AS year,
           month(sale_date)::INT AS month, day(sale_date)::INT AS day, quarter(sale_date)::INT AS quarter,
           dayname(sale_date) AS day_of_week
    FROM (SELECT DISTINCT sale_date FROM raw_sales WHERE sale_date IS NOT NULL)"""

REBUILT_DIMENSIONS = {
    CUSTOMER: CUSTOMER_DIMENSION,
    SELLER: SELLER_DIMENSION,
    STORE: STORE_DIMENSION,
    SUPPLIER: SUPPLIER_DIMENSION,
    PRODUCT: PRODUCT_DIMENSION,
    DATE: DATE_DIMENSION,
}
STORED_DIMENSIONS = {
    dimension: f"SELECT * FROM {dimension.table}" for dimension in DIMENSIONS
}

FACT_SALES = build_fact_sql(REBUILT_DIMENSIONS)

BUILT_STAR_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "raw_sales": "FROM raw_sales",
        **{dimension.table: query for dimension, query in REBUILT_DIMENSIONS.items()},
        "fact_sales": "FROM raw_sales WHERE sale_date IS NOT NULL",
        "rejected_sales": "FROM raw_sales WHERE sale_date IS NULL",
    }.items()
)

MISSING_KEYS = f"{_count_missing_keys_sql('rebuilt', REBUILT_DIMENSIONS)} UNION ALL {_count_missing_keys_sql('stored', STORED_DIMENSIONS)}"

STORED_STAR_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "raw_sales",
        "fact_sales",
        *(dimension.table for dimension in DIMENSIONS),
    )
)
