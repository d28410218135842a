"""Tests for the tables and reports that the data quality jobs write alongside their results."""

import pytest
from pyspark.sql.functions import size
from keepline.plans.quality import jobs
from keepline.schemas import RECORD_FIELDS
from tests.support import assert_same_rows, to_pandas, read_arrow_table


def test_union_of_valid_and_quarantined_records_equals_input(
    spark, awkward_dir, workspace
):
    jobs.validate_records(spark, awkward_dir)
    valid_df = workspace.read("valid_records")
    quarantined_df = workspace.read("quarantined_records")
    assert not valid_df.isEmpty()
    assert quarantined_df.where(size("broken_rules") == 0).isEmpty()
    assert_same_rows(
        valid_df.union(quarantined_df.drop("broken_rules")).toArrow(),
        read_arrow_table(awkward_dir, "subscriber_bronze"),
    )


def test_audit_writes_profiling_reports(spark, small_dir, workspace):
    n_rows = jobs.audit_raw_records(spark, small_dir).first().n_rows
    for report in ("schema", "missing_values", "statistics"):
        assert set(
            to_pandas(workspace.read(f"reports/audit/{report}")).column_name
        ) == set(RECORD_FIELDS)
    assert (
        to_pandas(workspace.read("reports/audit/category_values")).n_rows.sum()
        == 16 * n_rows
    )
    assert (
        to_pandas(workspace.read("reports/audit/class_balance")).n_rows.sum() == n_rows
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    distinct_values = {("all", name): set() for name in RECORD_FIELDS}
    for update in read_arrow_table(data_dir, "subscriber_updates").to_pylist():
        for period in ("all", f"{update['changed_at']:%Y-%m}"):
            for name in RECORD_FIELDS:
                distinct_values.setdefault((period, name), set()).add(
                    repr(update[name])
                )
    estimates = {
        (period, name): n
        for period, name, n in jobs.approx_distinct_counts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {key: len(values - {"None"}) for key, values in distinct_values.items()},
        rel=0.03,
    )
