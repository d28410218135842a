"""Exact distributed quantiles. Unlike ``percentile``, these don't collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sort_array,
    struct,
)

from keepline.functions.numbers import is_finite
from keepline.operators.ordered import group_sum, running_sum, scan_groups
from keepline.runtime import checkpoint


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and double ``value``, keeping only finite values."""
    doubles_df = df.select(*(col(name).cast("double") for name in columns))
    return doubles_df.unpivot([], list(columns), "column_name", "value").filter(
        is_finite(col("value"))
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, probabilities: Sequence[float]
) -> DataFrame:
    """Compute a ``quantiles`` array per key for the non-null ``value_col`` at the ascending ``probabilities``.

    The quantile for p is interpolated linearly at index p * (n - 1) of the n sorted values.
    """
    return compute_quantiles_from_counts(
        checkpoint(df.groupBy(*keys, value_col).count()), keys, value_col, probabilities
    )


def compute_quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Like ``compute_exact_quantiles``, but from a checkpoint with one ``count`` row per key and ``value_col``."""
    count = col("count")
    ranked_df = scan_groups(
        counts, keys, [value_col], up_to=running_sum(count), n=group_sum(count)
    )

    def quantile_index(probability: Column) -> Column:
        return probability * (col("n") - 1)

    def is_interpolation_bound(probability: Column) -> Column:
        return (ceil(quantile_index(probability)) >= col("up_to") - count) & (
            floor(quantile_index(probability)) < col("up_to")
        )

    matching_probabilities = F.filter(
        lit([float(probability) for probability in probabilities]),
        is_interpolation_bound,
    )
    bounds_df = ranked_df.withColumn("p", explode(matching_probabilities)).withColumn(
        "fraction", quantile_index(col("p")) % 1
    )
    interpolated = F.min(value_col) + (F.max(value_col) - F.min(value_col)) * F.max(
        "fraction"
    )
    return (
        bounds_df.groupBy(*keys, "p")
        .agg(interpolated.alias("quantile"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(struct("p", "quantile")))["quantile"].alias(
                "quantiles"
            )
        )
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column's finite values, or an empty list if it has none."""
    quantiles = dict(
        compute_exact_quantiles(
            unpivot_finite_values(df, columns), ["column_name"], "value", probabilities
        ).collect()
    )
    return {name: quantiles.get(name, []) for name in columns}
