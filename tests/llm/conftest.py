from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark_at_scale(spark_at_scale: SparkSession) -> SparkSession:
    """Extend the parent fixture with a small Arrow batch size, so partitions and groups span multiple batches."""
    session = spark_at_scale.newSession()
    for name, value in spark_at_scale.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    return session
