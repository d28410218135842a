"""Statistics for exploratory charts: histograms, kernel density estimates and correlations."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from keepline.functions.numbers import finite_or_null, is_finite
from keepline.operators.reshape import aggregate_to_rows, explode_rows
from keepline.runtime import create_local_dataframe

_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 9.0


def compute_histograms(
    customers: DataFrame, columns: Sequence[str], n_bins: int = 50
) -> DataFrame:
    """Count customers and churners in equal-width bins over each column's finite range, including empty bins."""
    values = {name: finite_or_null(col(name)) for name in columns}
    range_aggs = (
        {"name": name, "low": F.min(value), "high": F.max(value)}
        for name, value in values.items()
    )
    ranges = {
        name: (low, high)
        for name, low, high in aggregate_to_rows(customers, range_aggs)
        .dropna()
        .collect()
    }

    def assign_bin(name: str) -> Column:
        low, high = ranges.get(name, (0.0, 0.0))
        index = (
            least(floor(n_bins * (values[name] - low) / (high - low)), lit(n_bins - 1))
            if high > low
            else 0
        )
        return when(values[name].isNotNull(), index).cast("int")

    counts = (
        customers.select(
            "churn",
            explode_rows(
                {"column_name": name, "bin": assign_bin(name)} for name in columns
            ),
        )
        .groupBy("column_name", "bin")
        .agg(
            count("*").alias("n_customers"),
            count_if(col("churn") == 1).alias("n_churned"),
        )
    )
    edges = (
        (
            name,
            index,
            low + index * (high - low) / n_bins,
            low + (index + 1) * (high - low) / n_bins,
        )
        for name, (low, high) in ranges.items()
        for index in range(n_bins if high > low else 1)
    )
    bins = create_local_dataframe(
        customers.sparkSession,
        edges,
        "column_name string, bin int, bin_start double, bin_end double",
    )
    return bins.join(counts, ["column_name", "bin"], "left").fillna(
        {"n_customers": 0, "n_churned": 0}
    )


def estimate_kernel_density(
    df: DataFrame, column: str, n_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth on a uniform grid over the column's finite range.

    Values are first binned into cells of 1/64 bandwidth, each represented by its mean, so kernels are
    evaluated per cell rather than per row. The approximation error is below 0.1% of the peak density.
    """
    spark = df.sparkSession
    values = df.select(col(column).cast("double").alias("value")).filter(
        is_finite(col("value"))
    )
    n, stddev, low, high = values.agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    ).first()
    if low == high:
        return create_local_dataframe(
            spark, [], "point int, x double, bandwidth double, density double"
        )
    bandwidth = stddev * n**-0.2
    step = (high - low) / (n_points - 1)

    cells = values.groupBy(
        floor((col("value") - low) / bandwidth * _CELLS_PER_BANDWIDTH)
    ).agg(count("*").alias("weight"), avg("value").alias("centre"))
    offset = (col("centre") - low) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    first = greatest(floor(offset - radius), lit(0))
    last = least(ceil(offset + radius), lit(n_points - 1))
    x = when(col("point") == n_points - 1, high).otherwise(low + col("point") * step)
    kernel = exp(-0.5 * ((x - col("centre")) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    densities = (
        cells.withColumn("point", explode(sequence(first, last)))
        .groupBy("point")
        .agg((F.sum(col("weight") * kernel) / n).alias("density"))
    )
    points = create_local_dataframe(spark, zip(range(n_points)), "point int")
    return points.join(densities, "point", "left").select(
        "point",
        x.alias("x"),
        lit(bandwidth).alias("bandwidth"),
        coalesce("density", lit(0.0)).alias("density"),
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, using rows where both are finite."""

    def build_pair_aggs(column_a: str, column_b: str) -> dict:
        # Sort the pair so (a, b) and (b, a) share their aggregates and the matrix is exactly symmetric.
        first, second = (col(name) for name in sorted((column_a, column_b)))
        x = when(second.isNotNull(), first)
        y = when(first.isNotNull(), second)
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        return {
            "column_a": column_a,
            "column_b": column_b,
            "n_pairs": count(x),
            "correlation": when(both_vary, 1.0 if column_a == column_b else pearson),
        }

    finite = df.select(*(finite_or_null(col(name)).alias(name) for name in columns))
    return aggregate_to_rows(
        finite,
        (build_pair_aggs(col_a, col_b) for col_a in columns for col_b in columns),
    )
