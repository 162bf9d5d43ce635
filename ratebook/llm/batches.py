"""Apply a Python function to a text column in size-bounded batches using an Arrow UDF."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BYTES_PER_BATCH = 1 << 20

TextBatchFn = Callable[[list[str]], list]


def map_texts(
    text: Column, batch_fn_factory: Callable[[], TextBatchFn], return_type: str
) -> Column:
    """Map each text to one value of `return_type`, given as a DDL string.

    Each task calls `batch_fn_factory` once, then applies the returned function to batches of about
    1 MB. Texts are never split. Nulls are passed as empty strings, and invalid UTF-8 as U+FFFD.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for texts in _iter_text_batches(batch):
                yield pa.array(batch_fn(texts), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(text)


def _iter_text_batches(batch: pa.Array) -> Iterator[list[str]]:
    texts, num_bytes = [], 0
    for value in batch.cast(pa.large_binary()):
        encoded = value.as_py() or b""
        texts.append(encoded.decode(errors="replace"))
        num_bytes += len(encoded)
        if num_bytes >= _BYTES_PER_BATCH:
            yield texts
            texts, num_bytes = [], 0
    if texts:
        yield texts
