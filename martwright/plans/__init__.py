"""Job definitions, with one package per subject area.

In each package, `queries.py` runs the jobs on a directory of Parquet tables, as functions of `(spark, data_dir)`, and
`sql.py` holds the equivalent DuckDB SQL used by the tests. The other modules work on DataFrames from any source.
"""
