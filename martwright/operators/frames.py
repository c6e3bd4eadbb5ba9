"""Helpers for building, casting and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.text import quoted


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, and cast them to its types."""
    types = {quoted(field.name): field.dataType.simpleString() for field in schema}
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_all`, adding a leading `label_col` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def strings_to_dataframe(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings."""
    return spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(values)).cast("array<string>")).alias(name)
    )


def literal_map(mapping: Mapping[str, int]) -> Column:
    """Create a constant map column from a small mapping."""
    return F.from_json(F.lit(json.dumps(dict(mapping))), "map<string, bigint>")


def row_counts(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per DataFrame with its `row_count`, which is 0 if it is empty."""
    return union_labelled(
        label_col,
        {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()},
    )
