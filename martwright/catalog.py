"""Registry of named queries: every public function in the packages' `queries` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.analytics import queries as analytics
from martwright.plans.identity import queries as identity
from martwright.plans.incremental import queries as incremental
from martwright.plans.ingest import queries as ingest
from martwright.plans.models import queries as models
from martwright.plans.publish import queries as publish
from martwright.plans.quality import queries as quality
from martwright.plans.reports import queries as reports
from martwright.plans.star import queries as star
from martwright.plans.workflow import queries as workflow
from martwright.streaming import queries as streaming

# A query takes the session and a directory of Parquet tables.
Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    star,
    reports,
    publish,
    workflow,
    quality,
    incremental,
    analytics,
    identity,
    models,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
