"""Confusion counts and the classification metrics derived from them.

Inputs have a ``score`` in [0, 1] and a ground-truth ``churn`` label, 0 or 1. A ratio with a zero denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
)

from keepline.functions.numbers import safe_divide
from keepline.operators.reshape import aggregate_to_rows, explode_rows
from keepline.policy import CHURN_THRESHOLD

_CLASS_METRICS = ("precision", "recall", "f1")


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the logged scores that have a valid probability and a known label."""
    return scores.filter(col("score").between(0.0, 1.0) & col("churn").isin(0, 1))


def confusion_aggregates(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``. Rows where either condition is null are excluded."""
    return {
        "tp": count_if(actual & predicted),
        "fp": count_if(~actual & predicted),
        "fn": count_if(actual & ~predicted),
        "tn": count_if(~actual & ~predicted),
    }


def compute_confusion_counts(
    scores: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = (CHURN_THRESHOLD,),
) -> DataFrame:
    """Compute confusion counts per key and ``threshold`` in a single pass."""
    row_specs = (
        {
            "threshold": threshold,
            **confusion_aggregates(col("churn") == 1, col("score") >= threshold),
        }
        for threshold in thresholds
    )
    return aggregate_to_rows(scores, row_specs, keys)


def class_measures(label: int = 1) -> dict[str, Column]:
    """Derive one class's counts, precision, recall and F1 from the confusion count columns."""
    tp, fp, fn = map(col, ("tp", "fp", "fn") if label == 1 else ("tn", "fn", "fp"))
    return {
        "support": tp + fn,
        "n_predicted": tp + fp,
        "n_correct": tp,
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def weighted_metric(name: str) -> Column:
    """Return the support-weighted average of a metric over both classes."""
    return safe_divide(
        sum(
            metrics[name] * metrics["support"]
            for metrics in map(class_measures, (0, 1))
        ),
        _n_rows(),
    )


def with_metrics(counts: DataFrame, *names: str) -> DataFrame:
    """Add the named metrics: any of ``accuracy`` and the churn class's ``precision``, ``recall`` and ``f1``."""
    metrics = {"accuracy": safe_divide(_n_correct(), _n_rows()), **class_measures()}
    return counts.withColumns({name: metrics[name] for name in names})


def build_confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, ``actual`` and ``predicted`` class, with its count and share of the actual class."""
    cells = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}
    row_specs = (
        {
            "actual": actual,
            "predicted": predicted,
            "n_rows": col(cell),
            "share_of_actual": safe_divide(cell, class_measures(actual)["support"]),
        }
        for (actual, predicted), cell in cells.items()
    )
    return counts.select(*keys, explode_rows(row_specs))


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return report rows ``0``, ``1``, ``macro`` and ``weighted`` per key, with accuracy rounded to four decimals."""
    negative = class_measures(0)
    positive = class_measures(1)
    report_rows = {
        "0": negative,
        "1": positive,
        "macro": {
            **{name: (negative[name] + positive[name]) / 2 for name in _CLASS_METRICS},
            "support": _n_rows(),
        },
        "weighted": {
            **{name: weighted_metric(name) for name in _CLASS_METRICS},
            "support": _n_rows(),
        },
    }
    # Divide as decimals so that halfway values round correctly; a double may not represent them exactly.
    accuracy = F.round(
        try_divide(_n_correct().cast("decimal(18,0)"), _n_rows().cast("decimal(18,0)")),
        4,
    )
    return counts.select(
        *keys,
        explode_rows(
            {
                "line": row_name,
                **{name: metrics[name] for name in (*_CLASS_METRICS, "support")},
            }
            for row_name, metrics in report_rows.items()
        ),
        coalesce(accuracy.cast("double"), lit(0.0)).alias("accuracy"),
    )


def compute_calibration_bins(
    scores: DataFrame, keys: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed churn rate and Brier score per key and equal-width score bin."""
    score_bin = least(floor(n_bins * col("score")), lit(n_bins - 1)).cast("int")
    return scores.groupBy(*keys, score_bin.alias("bin")).agg(
        count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("churn").alias("churn_rate"),
        avg((col("score") - col("churn")) ** 2).alias("brier_score"),
    )


def _n_correct() -> Column:
    return col("tp") + col("tn")


def _n_rows() -> Column:
    return _n_correct() + col("fp") + col("fn")
