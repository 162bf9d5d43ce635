"""Load values that the vendor has revised since they were stored."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import FX_INDEX, RateIndex
from ratebook.operators.versions import with_load_timestamp
from ratebook.plans.loads.audit import reconcile
from ratebook.sources.store import Target, read_indexes


def load_revised_values(
    rates: DataFrame,
    items: DataFrame,
    target: Target,
    index: RateIndex = FX_INDEX,
    *,
    loaded_at: datetime | None = None,
) -> Target:
    """Append the vendor's value as a new version wherever it differs from the stored value.

    Previous versions are retained for point-in-time reads. The load is idempotent provided that
    `loaded_at` is later than their load timestamps.
    """
    mismatches_df = reconcile(
        rates, items, read_indexes(target, [index.index_id]), index
    )
    revised_df = mismatches_df.filter(F.col("status") == "different").select(
        F.lit(index.index_id).cast("bigint").alias("index_id"),
        "granularity_item_id",
        "data_timestamp",
        F.col("source_value").alias("data_value"),
    )
    return target.append(with_load_timestamp(revised_df, loaded_at))
