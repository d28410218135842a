"""Tests that physical plans prune columns, push down filters and avoid unnecessary shuffles."""

import re

import pytest

from keepline.catalog import JOBS
from keepline.operators.feed import build_scd2_history
from keepline.sources.tables import read_table
from tests.support import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("threshold_sweep", "run_id:bigint,score:double,churn:int"),
        ("class_balance_weights", "churn:int"),
        ("tenure_survival_curves", "tenure:int,contract:string,churn:int"),
        (
            "correlation_matrix",
            "tenure:int,monthlycharges:double,totalcharges:double,churn:int",
        ),
    ],
)
def test_job_uses_single_scan_with_column_pruning(spark, small_dir, name, columns):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(JOBS[name](spark, small_dir))
    ) == [columns]


def test_score_and_label_filters_are_pushed_down(spark, small_dir):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)",
        get_physical_plan(JOBS["confusion_matrix"](spark, small_dir)),
    )
    assert "IsNotNull(score)" in pushed_filters and "In(churn" in pushed_filters


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("standardise_text_values", 0),
        ("encode_new_records", 0),
        ("random_train_test_split", 0),
        ("preview_first_rows", 0),
        ("describe_columns", 1),
        ("threshold_sweep", 1),
    ],
)
def test_shuffle_count(spark, small_dir, name, expected):
    assert count_shuffles(get_physical_plan(JOBS[name](spark, small_dir))) == expected


def test_hot_key_slice_boundaries_are_constant_folded(spark, awkward_dir, as_if_large):
    plan = get_physical_plan(
        build_scd2_history(
            read_table(spark, awkward_dir, "subscriber_updates"), ["contract"]
        )
    )
    assert "_slice" in plan and "from_json" not in plan
