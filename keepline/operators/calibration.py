"""Calibrate each model run's scores to observed churn rates using isotonic regression.

The pool adjacent violators algorithm gives the same result in any merge order, so each slice of a run's scores is
pooled independently. Only the pools, which have distinct rates and are far fewer than the scores, go to a single task.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from keepline.operators.lookups import join_lookup_table
from keepline.operators.ordered import group_size, position, scan_groups, slice_groups
from keepline.policy import HOLD_OUT_SHARE
from keepline.runtime import checkpoint, register_modules_by_value

register_modules_by_value(__name__)

_POOL_SCHEMA = "run_id bigint, low double, high double, n_rows bigint, n_churned bigint"
_N_BANDS = 128


def _has_score_and_label() -> Column:
    return col("score").isNotNull() & col("churn").isNotNull()


def hold_out_latest(scores: DataFrame, share: float = HOLD_OUT_SHARE) -> DataFrame:
    """Flag the latest ``share`` (rounded down) of each run's scored and labelled rows as ``held_out``."""
    numerator, denominator = Fraction(str(share)).as_integer_ratio()
    eligible = scores.filter(_has_score_and_label())
    ranked = scan_groups(
        eligible,
        ["run_id"],
        ["scored_at", "score_id"],
        place=position(),
        n=group_size(),
    )
    is_held_out = (col("n") - col("place") + 1) * denominator <= col("n") * numerator
    ineligible = scores.filter(~_has_score_and_label()).withColumn(
        "held_out", lit(False)
    )
    return ranked.select(*scores.columns, is_held_out.alias("held_out")).union(
        ineligible
    )


def fit_isotonic(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression to ``churn`` per run and return its knots (``score``, ``calibrated_score``)."""
    score_counts = checkpoint(
        scores.filter(_has_score_and_label())
        .groupBy("run_id", col("score").alias("low"))
        .agg(
            F.max("score").alias("high"),
            count("*").alias("n_rows"),
            F.sum("churn").alias("n_churned"),
        )
    )
    pools = slice_groups(score_counts, ["run_id"], ["low"])
    if "_slice" in pools.columns:
        pools = pools.groupBy("run_id", "_slice").applyInArrow(
            _pool_adjacent_violators, _POOL_SCHEMA
        )
    return (
        pools.groupBy("run_id")
        .applyInArrow(_pool_adjacent_violators, _POOL_SCHEMA)
        .withColumn("score", explode(array_distinct(array("low", "high"))))
        .select(
            "run_id",
            "score",
            (col("n_churned") / col("n_rows")).alias("calibrated_score"),
        )
    )


def calibrate(scores: DataFrame, knots: DataFrame) -> DataFrame:
    """Add ``calibrated_score`` by linear interpolation between each run's ``knots``.

    The result is clamped outside the knot range and null for runs without knots. The range from 0 to 1 is
    bucketed into bands, so each row is joined only to the few segments that overlap its band.
    """

    def band_index(score: Column) -> Column:
        return floor(score * _N_BANDS)

    knot = struct("score", col("calibrated_score").alias("rate"))
    run_window = Window.partitionBy("run_id").orderBy("score")
    segments = knots.select(
        "run_id",
        struct(knot.alias("start"), lead(knot).over(run_window).alias("end")).alias(
            "segment"
        ),
        when(row_number().over(run_window) > 1, col("score"))
        .otherwise(0.0)
        .alias("lowest"),
    )
    band_range = sequence(
        band_index(col("lowest")), band_index(coalesce("segment.end.score", lit(1.0)))
    )
    bands = (
        segments.withColumn("band", explode(band_range))
        .groupBy(struct("run_id", "band").alias("_band"))
        .agg(sort_array(collect_list("segment")).alias("_segments"))
    )

    score = col("score")
    banded = join_lookup_table(
        scores.withColumn("_band", struct("run_id", band_index(score).alias("band"))),
        bands,
        "_band",
    )
    n_segments_started = size(
        F.filter("_segments", lambda segment: segment.start.score <= score)
    )
    with_segment = banded.withColumn(
        "_segment", get("_segments", greatest(n_segments_started - 1, lit(0)))
    )
    start = col("_segment.start")
    end = col("_segment.end")
    rate_delta = (end.rate - start.rate) * (
        greatest(score - start.score, lit(0.0)) / (end.score - start.score)
    )
    return with_segment.select(
        *scores.columns, (start.rate + zeroifnull(rate_delta)).alias("calibrated_score")
    )


def compute_brier_scores(calibrated: DataFrame) -> DataFrame:
    """Compute each run's Brier score (mean squared error against ``churn``) before and after calibration."""
    before, after = (
        avg((col(name) - col("churn")) ** 2) for name in ("score", "calibrated_score")
    )
    return calibrated.groupBy("run_id").agg(
        count("*").alias("n_rows"),
        before.alias("brier_before"),
        after.alias("brier_after"),
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a run's adjacent pools until their churn rates are strictly increasing. Rates are compared exactly."""
    table = (
        pa.Table.from_batches(batches)
        .select(["run_id", "low", "high", "n_rows", "n_churned"])
        .sort_by("low")
    )
    pools = []
    for run_id, low, high, n_rows, n_churned in zip(
        *table.to_pydict().values(), strict=True
    ):
        while pools and pools[-1][-1] * n_rows >= n_churned * pools[-1][-2]:
            _, low, _, prev_n_rows, prev_n_churned = pools.pop()
            n_rows = n_rows + prev_n_rows
            n_churned = n_churned + prev_n_churned
        pools.append((run_id, low, high, n_rows, n_churned))
    yield pa.record_batch(
        [list(column) for column in zip(*pools, strict=True)], table.schema
    )
