"""Churn breakdowns: rates by attribute, association measures and survival curves.

Inputs are cleaned customer records with ``churn`` 0 or 1. Null is treated as its own category.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    log2,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from keepline.functions.numbers import finite_or_null, sum_or_zero
from keepline.operators.top import get_top_n


def _count_aggregates() -> list[Column]:
    return [
        count("*").alias("n_customers"),
        count_if(col("churn") == 1).alias("n_churned"),
    ]


def _churn_rate() -> Column:
    return col("n_churned") / col("n_customers")


def compute_churn_rates(
    customers: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_customers``, ``n_churned`` and ``churn_rate`` per key, followed by any ``extra_aggs``."""
    return customers.groupBy(*keys).agg(
        *_count_aggregates(), avg("churn").alias("churn_rate"), *extra_aggs
    )


def build_churn_cube(customers: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute churn for every subset of ``dimensions``; ``open_filters`` is a bitmask of the rolled-up dimensions.

    The cube is built from pre-aggregated groups, so each customer row is processed only once.
    """
    return (
        compute_churn_rates(customers, dimensions)
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("open_filters"),
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_churned").alias("n_churned"),
        )
        .select(
            "open_filters",
            *dimensions,
            "n_customers",
            "n_churned",
            _churn_rate().alias("churn_rate")
        )
    )


def compute_churn_by_attribute(
    customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Compute churn, lift over the overall rate, and lost monthly charges per ``attribute`` and ``value``."""
    lost_charges = sum_or_zero(
        when(col("churn") == 1, finite_or_null(col("monthlycharges")))
    )
    unpivoted = customers.unpivot(
        ["churn", "monthlycharges"], list(attributes), "attribute", "value"
    )
    rates = compute_churn_rates(
        unpivoted, ["attribute", "value"], lost_charges.alias("lost_monthly_charges")
    )
    lift = try_divide("churn_rate", customers.agg(avg("churn")).scalar())
    return rates.select(*rates.columns[:-1], lift.alias("lift"), "lost_monthly_charges")


def rank_by_association(customers: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Rank attributes by Pearson's chi-square against churn, also reporting Cramér's V and mutual information."""
    n, n_churned = customers.agg(*_count_aggregates()).first()
    group_size = col("n_customers")
    group_churned = col("n_churned")
    chi_square = lit(0.0)
    mutual_information = lit(0.0)
    for observed, class_size in (
        (group_churned, n_churned),
        (group_size - group_churned, n - n_churned),
    ):
        if class_size:
            expected = group_size / n * class_size if class_size < n else group_size
            chi_square += (observed - expected) ** 2 / expected
            mutual_information += when(
                observed > 0, observed / n * log2(observed / expected)
            ).otherwise(0.0)

    unpivoted = customers.unpivot("churn", list(attributes), "attribute", "value")
    associations = (
        compute_churn_rates(unpivoted, ["attribute", "value"])
        .groupBy("attribute")
        .agg(
            count("*").alias("n_values"),
            F.sum(chi_square).alias("chi_square"),
            sqrt(F.sum(chi_square) / F.sum(group_size)).alias("cramers_v"),
            F.sum(mutual_information).alias("mutual_information"),
        )
    )
    ranked = get_top_n(
        associations,
        [F.round("chi_square", 6).desc(), "attribute"],
        len(attributes),
        "driver_rank",
    )
    return ranked.select(*associations.columns, "driver_rank")


def compute_odds_ratios(
    customers: DataFrame, attributes: Sequence[str], strata: Sequence[Column]
) -> DataFrame:
    """Compute crude and adjusted churn odds ratios for each ``value`` of an ``attribute`` against all other values.

    The adjusted ratio (Mantel and Haenszel, 1959) only compares customers within the same stratum. A
    ratio with a zero denominator is null.
    """

    def cross_products(
        churned: Column, size: Column, total_churned: Column, total: Column
    ) -> tuple[Column, Column]:
        other_churned = total_churned - churned
        return (
            churned / total * (total - size - other_churned),
            (size - churned) / total * other_churned,
        )

    # Wrap the strata in a struct to make the join key null-safe.
    stratified = customers.withColumn("stratum", struct(*strata))
    cells = compute_churn_rates(
        stratified.unpivot(
            ["stratum", "churn"], list(attributes), "attribute", "value"
        ),
        ["attribute", "value", "stratum"],
    )
    totals = stratified.groupBy("stratum").agg(
        F.sum("churn").alias("all_churned"), count("*").alias("all_customers")
    )
    stratum_terms = cross_products(
        *map(col, ("n_churned", "n_customers", "all_churned", "all_customers"))
    )
    n, n_churned = customers.agg(*_count_aggregates()).first()
    crude_terms = cross_products(
        F.sum("n_churned"), F.sum("n_customers"), lit(n_churned), lit(n)
    )
    return (
        cells.join(totals, "stratum")
        .groupBy("attribute", "value")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            try_divide(*crude_terms).alias("crude_odds_ratio"),
            try_divide(*map(F.sum, stratum_terms)).alias("adjusted_odds_ratio"),
        )
    )


def estimate_survival_curves(customers: DataFrame, group_col: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per group and tenure month. Windows run over one aggregated row per month."""
    monthly_counts = (
        customers.filter(col("tenure") >= 0)
        .groupBy(group_col, "tenure")
        .agg(*_count_aggregates())
        .withColumn(
            "n_at_risk",
            F.sum("n_customers").over(
                Window.partitionBy(group_col).orderBy(desc("tenure"))
            ),
        )
    )
    hazard = col("n_churned") / col("n_at_risk")
    return monthly_counts.select(
        group_col,
        "tenure",
        "n_at_risk",
        "n_churned",
        (col("n_customers") - col("n_churned")).alias("n_censored"),
        hazard.alias("hazard"),
        product(1 - hazard)
        .over(Window.partitionBy(group_col).orderBy("tenure"))
        .alias("survival"),
    )
