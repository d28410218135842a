"""Tests for evaluation metrics: accuracy rounding and approximate versus exact ROC AUC."""

import pytest

from keepline.operators import metrics
from keepline.plans.evaluation.jobs import approx_roc_area
from keepline.runtime import create_local_dataframe
from keepline.sources.tables import read_table
from tests.support import roc_area, read_arrow_table


def test_accuracy_rounds_half_up(spark):
    counts_df = create_local_dataframe(
        spark, [(3, 19_997, 0, 0)], "tp long, fp long, fn long, tn long"
    )
    assert {
        row.accuracy
        for row in metrics.build_classification_report(counts_df, []).collect()
    } == {0.0002}


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_monthly_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows_by_run_month = {
        (row.run_id, f"{row.month_start}"): row
        for row in approx_roc_area(spark, data_dir).collect()
    }
    scores = read_arrow_table(data_dir, "risk_scores").to_pandas().dropna()
    for key, group in scores.groupby(
        ["run_id", scores.scored_at.dt.strftime("%Y-%m-01")]
    ):
        row = rows_by_run_month.pop(key)
        assert (row.n_rows, row.n_churned) == (len(group), group.churn.sum())
        exact_auc = (
            roc_area(group.churn, group.score) if group.churn.nunique() == 2 else None
        )
        assert row.roc_area == pytest.approx(exact_auc, abs=0.005)
    assert not rows_by_run_month
