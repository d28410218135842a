"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def newest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``; nulls sort first.

    Uses an aggregation rather than a window, so each map task shuffles only one row per key,
    regardless of skew.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in order_by
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_newest")
    )
    return latest_df.select(
        *(
            name if name in keys else col("_newest")[name].alias(name)
            for name in rows.columns
        )
    )
