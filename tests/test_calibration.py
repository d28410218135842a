"""Test score recalibration against the max-min formula for isotonic regression."""

import numpy as np
import pytest

from keepline.plans.evaluation.jobs import recalibrate_scores
from tests.support import to_pandas, read_arrow_table


def reference_isotonic_fit(train_rows):
    """Fit each score as the max over starts of the min over ends of the mean label of intervals containing it."""
    score_stats = train_rows.groupby("score").churn.agg(["size", "sum"])
    cum_count, cum_churned = np.vstack([[0, 0], score_stats.cumsum()]).T
    with np.errstate(invalid="ignore"):
        interval_means = (cum_churned[1:] - cum_churned[:-1, None]) / (
            cum_count[1:] - cum_count[:-1, None]
        )
    suffix_min = np.fmin.accumulate(interval_means[:, ::-1], axis=1)[:, ::-1]
    return score_stats.index, np.triu(suffix_min).max(axis=0)


@pytest.mark.parametrize(
    ("tables", "rows_per_piece"),
    [("small_dir", 10**6), ("awkward_dir", 10), ("empty_dir", 10)],
)
def test_scores_are_calibrated_on_earlier_outcomes_per_run(
    spark, request, configure, tables, rows_per_piece
):
    configure("spark.keepline.minRowsPerPiece", rows_per_piece)
    data_dir = request.getfixturevalue(tables)
    risk_scores = (
        read_arrow_table(data_dir, "risk_scores")
        .to_pandas()
        .sort_values(["scored_at", "score_id"])
    )
    actual = risk_scores.merge(
        to_pandas(recalibrate_scores(spark, data_dir)), validate="one_to_one"
    )
    assert len(actual) == len(risk_scores)
    for _, run in actual.groupby("run_id"):
        labeled_rows = run.dropna(subset=["score", "churn"])
        n_train = len(labeled_rows) - len(labeled_rows) // 5
        assert list(run.score_id[run.held_out]) == list(labeled_rows.score_id)[n_train:]
        expected = (
            np.interp(run.score, *reference_isotonic_fit(labeled_rows[:n_train]))
            if n_train
            else np.nan
        )
        assert np.allclose(
            run.calibrated_score,
            np.where(run.score.isna(), np.nan, expected),
            equal_nan=True,
        )


def test_recalibration_lowers_holdout_brier_score(spark, medium_dir, workspace):
    holdout = to_pandas(recalibrate_scores(spark, medium_dir).where("held_out"))
    brier_before, brier_after = (
        ((holdout[name] - holdout.churn) ** 2).mean()
        for name in ("score", "calibrated_score")
    )
    assert brier_after < brier_before
    report = to_pandas(workspace.read("reports/recalibration/brier_scores"))
    assert np.average(
        report[["brier_before", "brier_after"]], 0, report.n_rows
    ) == pytest.approx([brier_before, brier_after])
