"""Helpers for building small test inputs and inspecting results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook import schemas
from ratebook.session import session_settings
from ratebook.sources.filesystem import Folder

FIRST_DAY = date(2019, 1, 1)


def day(offset: int) -> date:
    """Return the date `offset` days after `FIRST_DAY`."""
    return FIRST_DAY + timedelta(days=int(offset))


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to `data_dir` and return its path. Omitted tables are empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def rate_rows(currency: str, rates: Iterable[float], start: int = 0) -> list[tuple]:
    """Build vendor rate rows for one currency on consecutive days."""
    return [
        (currency, day(n), float(rate), 1 / float(rate))
        for n, rate in enumerate(rates, start)
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of `df`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def scans_of(spark: SparkSession, file_name: str) -> Iterator[list[str]]:
    """Capture the physical plan of each query in the block that scans `file_name`.

    The yielded list is populated only after the block exits.
    """

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_id = max((run.executionId() for run in list_executions()), default=-1)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    new_plans = (
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    )
    plans += [plan for plan in new_plans if file_name in plan]


@contextmanager
def dying_before_commit(after: int = 0) -> Iterator[None]:
    """Inject a failure between writing data and committing it, and expect the block to raise.

    The first `after` commits succeed.
    """
    original_publish = Folder.publish_text
    commit_counter = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) >= after:
            raise OSError("the job died")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises((OSError, StreamingQueryException), match="the job died"):
            yield
