"""DuckDB SQL equivalent of the end-to-end workflow, with the stages chained as CTEs."""

from __future__ import annotations

from martwright.plans.ingest.sql import LOADED_SALES
from martwright.plans.publish.sql import NUMBERED_ROWS
from martwright.plans.star.sql import (
    REBUILT_DIMENSIONS,
    STORED_DIMENSIONS,
    build_fact_sql,
)

_DIMENSION_CTES = ", ".join(
    f"{dimension.table} AS MATERIALIZED ({query})"
    for dimension, query in REBUILT_DIMENSIONS.items()
)

REPORTS_FROM_FILES = f"""
    WITH raw_sales AS MATERIALIZED ({LOADED_SALES}), {_DIMENSION_CTES},
         fact_sales AS MATERIALIZED ({build_fact_sql(STORED_DIMENSIONS)})
    SELECT report, record_no, entity_key, revenue FROM ({NUMBERED_ROWS})"""
