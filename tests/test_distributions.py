"""Tests for approximate distributions against exact results, and for degenerate columns."""

import math

import numpy as np
import pytest

from keepline.operators import distributions, outliers
from keepline.plans.exploration import jobs
from keepline.runtime import create_local_dataframe
from tests.support import to_pandas, read_usable_customers


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_values_df(spark, values):
    return create_local_dataframe(
        spark,
        ((index, value, 1) for index, value in enumerate(values)),
        "id int, x double, churn int",
    )


def assert_matches_reference_density(curve, values):
    curve = to_pandas(curve).sort_values("point")
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert curve.x.tolist() == pytest.approx(grid)
    assert curve.bandwidth.tolist() == pytest.approx([bandwidth] * 200)
    assert (
        np.abs(curve.density - kernels.mean(axis=1)).max()
        < 0.001 * kernels.mean(axis=1).max()
    )


def test_monthly_charge_density_matches_exact_kde(spark, data_dir):
    charges = read_usable_customers(
        data_dir, ["monthlycharges"]
    ).monthlycharges.to_numpy()
    assert_matches_reference_density(
        jobs.monthly_charge_density(spark, data_dir), charges
    )


def test_density_matches_exact_kde_when_outliers_put_peak_between_grid_points(spark):
    values = np.append(np.random.default_rng(1).normal(size=20_000), [-1e6, 1e6])
    assert_matches_reference_density(
        distributions.estimate_kernel_density(
            make_values_df(spark, values.tolist()), "x"
        ),
        values,
    )


def test_approx_fences_use_quartiles_within_tolerance(spark, data_dir):
    for row in jobs.approx_outlier_fences(spark, data_dir).collect():
        values = read_usable_customers(data_dir, [row.column_name])[
            row.column_name
        ].to_numpy()
        for quartile, probability in ((row.q1, 0.25), (row.q3, 0.75)):
            assert quartile in values
            assert (
                (values < quartile).mean() - 0.02
                <= probability
                <= (values <= quartile).mean() + 0.02
            )
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.n_values == len(values)
        assert (
            row.n_outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_empty_input_returns_null_fences_and_empty_density(spark, empty_dir):
    assert {
        row[1:] for row in jobs.approx_outlier_fences(spark, empty_dir).collect()
    } == {(0, *[None] * 4, 0)}
    assert jobs.monthly_charge_density(spark, empty_dir).isEmpty()


def test_constant_column_has_one_bin_and_no_density_or_correlation(spark):
    df = make_values_df(spark, [0.1, 0.1, 0.1, None])
    assert distributions.compute_histograms(df, ["x"]).collect() == [
        ("x", 0, 0.1, 0.1, 3, 3)
    ]
    assert distributions.estimate_kernel_density(df, "x").isEmpty()
    assert distributions.compute_correlations(df, ["x"]).collect() == [
        ("x", "x", 3, None)
    ]


def test_capping_preserves_null_nan_and_boundary_values(spark):
    df = make_values_df(spark, [None, math.nan, -math.inf, -2.0, 6.0, 6.5])
    fences = {"x": outliers.Fences(q1=1.0, q3=3.0)}
    capped = outliers.cap_outliers(df, fences).orderBy("id").collect()
    assert [repr(row.x) for row in capped] == [
        "None",
        "nan",
        "-2.0",
        "-2.0",
        "6.0",
        "6.0",
    ]
    assert outliers.list_outliers(df, "id", fences).collect() == [
        (5, "x", 6.5, "high", 6.0)
    ]


def test_zero_iqr_flags_all_other_values_as_outliers(spark):
    df = make_values_df(spark, [5.0] * 8 + [4.9, 5.1])
    assert (
        outliers.count_outliers(df, outliers.compute_exact_fences(df, ["x"]))
        .first()
        .n_outliers
        == 2
    )
