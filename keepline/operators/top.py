"""Ranked top-N queries. Each map task keeps only its local top rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based row number in the leading column ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), so even a skewed group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)
