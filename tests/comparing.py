"""Helpers for comparing Spark results with DuckDB SQL over the same tables and for inspecting query plans."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.schema import SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` in DuckDB against the tables in `data_dir` and return the rows."""
    with _connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same columns, types and rows as the result of `sql`, ignoring column order."""
    with _connect_duckdb(data_dir) as conn:
        result = conn.sql(sql)
        types = {
            name: str(dtype).lower()
            for name, dtype in zip(result.columns, result.types)
        }
        assert dict(df.dtypes) == {
            name: _SPARK_TYPE_NAMES.get(dtype, dtype) for name, dtype in types.items()
        }
        column_indices = [result.columns.index(name) for name in df.columns]
        expected = [tuple(row[i] for i in column_indices) for row in result.fetchall()]
    assert_same_rows(collect_rows(df), expected, ordered)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""

    def get_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        latest = store.executionsList().takeRight(100)
        return [latest.apply(i) for i in range(latest.size())]

    plans = []
    last_execution_id = max(
        (execution.executionId() for execution in get_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_executions()
        if execution.executionId() > last_execution_id
    ]


@contextmanager
def rows_made(
    spark: SparkSession, node: str, counter: str = "number of output rows"
) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the `counter` metric of each plan node matching the `node` regex."""
    store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in to_list(store.executionsList().takeRight(100))
        }

    counts, previous_ids = [], get_execution_ids()
    yield counts
    for execution_id in get_execution_ids() - previous_ids:
        values = dict(
            re.findall(
                r"^(\d+) -> ([\d,]+)$",
                store.executionMetrics(execution_id).mkString("\n"),
                re.M,
            )
        )
        for plan_node in to_list(store.planGraph(execution_id).allNodes()):
            for metric in (
                to_list(plan_node.metrics())
                if re.search(node, plan_node.desc())
                else []
            ):
                if metric.name() == counter:
                    counts.append(
                        int(
                            values.get(str(metric.accumulatorId()), "0").replace(
                                ",", ""
                            )
                        )
                    )


def shuffled_columns(plans: list[str]) -> set[str]:
    """Return the input column names of all shuffle exchanges in the formatted plans."""
    return set(
        re.findall(
            r"(\w+)#", "".join(re.findall(r"\) Exchange\nInput (.*)", "".join(plans)))
        )
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def _connect_duckdb(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        yield conn


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
