"""Build small DataFrames from literal values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratebook.functions.literals import typed_literal


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, nulls allowed, with the exact types of `schema`.

    Unlike `createDataFrame`, this starts no Python worker and the optimizer knows it is small.
    """
    row_structs = [
        F.struct(
            *(
                typed_literal(value, field.dataType).alias(field.name)
                for value, field in zip(row, schema, strict=True)
            )
        )
        for row in rows
    ]
    if not row_structs:
        return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*row_structs)))
