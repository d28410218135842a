"""Measure feature drift between new records and a model's training baseline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    struct,
    when,
)

from keepline.functions.numbers import finite_or_null, sum_or_zero
from keepline.runtime import checkpoint

_MIN_SHARE = 0.0001


def _psi_contribution(expected: Column, actual: Column) -> Column:
    """Return one bucket's PSI contribution, treating a null share as an empty bucket."""
    p, q = (greatest(share, lit(_MIN_SHARE)) for share in (expected, actual))
    return (q - p) * log(q / p)


def compute_population_stability(
    baseline: DataFrame,
    current: DataFrame,
    period_col: str,
    category_cols: Sequence[str],
    widths: Mapping[str, float],
) -> DataFrame:
    """Compute the population stability index (PSI) of ``current`` against ``baseline`` per period and feature.

    Categorical features are bucketed by value and numeric features by their ``widths``; missing values get
    their own bucket. ``unseen_share`` is the share of rows in buckets absent from the baseline.

    Baseline buckets missing from a period also contribute. To avoid cross joining periods and buckets,
    the PSI is first computed as if every bucket were empty, then corrected for the observed buckets.
    """
    buckets = {name: col(name) for name in category_cols}
    buckets |= {
        name: floor(finite_or_null(col(name)) / width).cast("string")
        for name, width in widths.items()
    }

    def count_by_bucket(df: DataFrame, *keys: str) -> DataFrame:
        long_df = df.withColumns(buckets).unpivot(
            list(keys), list(buckets), "feature", "bucket"
        )
        # Wrap the bucket in a struct to make the join key null-safe.
        return checkpoint(
            long_df.groupBy(*keys, "feature", "bucket")
            .count()
            .withColumn("bucket", struct("bucket"))
        )

    expected = count_by_bucket(baseline).select(
        "feature",
        "bucket",
        (col("count") / baseline.agg(count("*")).scalar()).alias("p"),
    )
    empty_psi = _psi_contribution(col("p"), lit(0.0))
    empty_psi_totals = expected.groupBy("feature").agg(
        F.sum(empty_psi).alias("all_lacking")
    )

    observed = count_by_bucket(current, period_col)
    period_totals = observed.groupBy(period_col, "feature").agg(
        F.sum("count").alias("n_rows")
    )
    corrections = (
        observed.join(period_totals, [period_col, "feature"])
        .join(expected, ["feature", "bucket"], "left")
        .groupBy(period_col, "feature", "n_rows")
        .agg(
            F.sum(
                _psi_contribution(col("p"), col("count") / col("n_rows")) - empty_psi
            ).alias("correction"),
            sum_or_zero(when(col("p").isNull(), col("count"))).alias("n_unseen"),
        )
    )
    psi = greatest(coalesce("all_lacking", lit(0.0)) + col("correction"), lit(0.0))
    return corrections.join(empty_psi_totals, "feature", "left").select(
        period_col,
        "feature",
        "n_rows",
        psi.alias("stability_index"),
        (col("n_unseen") / col("n_rows")).alias("unseen_share"),
    )
