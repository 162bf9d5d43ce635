"""Batch jobs, organized into one package per topic.

Each package defines its jobs as functions of DataFrames and tables. Its `queries` module binds them
to a directory of input tables as functions of `(spark, data_dir)`. Queries for jobs that write are
dry runs: they run against a copy-on-write clone in scratch space and return the data read back from
it. Each query has a `<query>.sql` file alongside it with the equivalent DuckDB SQL.
"""
