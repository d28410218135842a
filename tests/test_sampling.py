"""Tests that samples and splits are correctly sized, unbiased and independent of row order and file layout."""

import math

import pytest
from pyspark.sql.functions import col, floor, lit, nullif, when

from keepline.functions.draws import random_uniform_by_key
from keepline.operators.sampling import (
    with_exact_sample_flag,
    grouped_hold_out,
    with_row_key,
)
from keepline.plans.exploration.jobs import sample_for_plots
from keepline.plans.preparation.jobs import random_train_test_split, stratified_split
from tests.support import assert_same_rows, to_pandas, read_arrow_table, write_tables


@pytest.mark.parametrize(
    ("job", "share"),
    [(sample_for_plots, 0.1), (random_train_test_split, 0.2), (stratified_split, 0.2)],
)
def test_sampling_rate_is_uniform_across_customer_segments(
    spark, medium_dir, job, share
):
    result = to_pandas(job(spark, medium_dir))
    sampled_ids = (
        result.customerid[result.split == "test"]
        if "split" in result
        else result.customerid
    )
    customers = read_arrow_table(medium_dir, "subscriber_silver").to_pandas()
    lower_half_masks = [
        customers[name].rank(method="first") <= len(customers) / 2
        for name in ("customerid", "totalcharges")
    ]
    for mask in (customers.churn == 1, *lower_half_masks):
        for ids in (customers.customerid[mask], customers.customerid[~mask]):
            assert abs(ids.isin(sampled_ids).sum() - share * len(ids)) <= 4 * math.sqrt(
                len(ids) * share * (1 - share)
            )


@pytest.mark.parametrize(
    "job", [sample_for_plots, random_train_test_split, stratified_split]
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, small_dir, tmp_path, configure, job
):
    expected = job(spark, small_dir).toArrow()
    configure("spark.keepline.minRowsPerPiece", 10)
    reversed_rows = read_arrow_table(small_dir, "subscriber_silver").to_pylist()[::-1]
    assert_same_rows(
        job(
            spark, write_tables(tmp_path, n_files=5, subscriber_silver=reversed_rows)
        ).toArrow(),
        expected,
    )


@pytest.mark.parametrize(("n_stayers", "n_churners"), [(15, 1), (301, 34), (0, 5)])
def test_stratified_split_holds_out_20_percent_per_class_rounded_up(
    spark, tmp_path, as_if_large, n_stayers, n_churners
):
    customers = [
        dict(customerid=str(n), churn=int(n < n_churners))
        for n in range(n_stayers + n_churners)
    ]
    splits = to_pandas(
        stratified_split(spark, write_tables(tmp_path, subscriber_silver=customers))
    )
    test_labels = splits.churn[splits.split == "test"]
    assert len(splits) == len(customers)
    assert [(test_labels == 0).sum(), (test_labels == 1).sum()] == [
        math.ceil(n_stayers / 5),
        math.ceil(n_churners / 5),
    ]


def test_grouped_hold_out_keeps_target_fraction_with_skewed_groups(spark):
    df = spark.range(9000).withColumn(
        "group", when(col("id") < 3000, -1).otherwise(floor(col("id") / 2))
    )
    splits = to_pandas(df.withColumn("held_out", grouped_hold_out(df, col("group"))))
    assert splits.held_out.mean() == pytest.approx(0.2, abs=0.002)
    assert splits.groupby("group").held_out.nunique().max() == 1


def test_row_keys_are_unique_and_deterministic(spark, as_if_large):
    df = spark.range(600).select(when(col("id") > 300, col("id") % 7).alias("value"))
    keyed = with_row_key(df, "key").toArrow()
    assert len(set(keyed["key"].to_pylist())) == 600
    assert_same_rows(with_row_key(df.repartition(3), "key").toArrow(), keyed)


@pytest.mark.parametrize("n", [0, 1, 2501, 6000])
def test_exact_sample_selects_lowest_random_values_with_duplicate_and_null_keys(
    spark, n
):
    df = spark.range(6000).select(
        nullif(col("id") % 3000, lit(7)).cast("string").alias("key")
    )
    sample_flags = to_pandas(
        with_exact_sample_flag(df, "key", n, "prize").orderBy(
            random_uniform_by_key("prize", "key"), ~col("drawn")
        )
    ).drawn
    assert sample_flags.tolist() == [True] * n + [False] * (6000 - n)
