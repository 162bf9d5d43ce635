"""Comparing a query's result with the result of its SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratebook import schemas


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of `sql` over the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Both have the same columns, types and rows, in any order. Doubles agree to nine digits."""
    actual, expected = result.toArrow(), run_sql(sql, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    doubles = [column.name for column in actual.schema if column.type == pa.float64()]
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=doubles.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if name in doubles:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-14, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
