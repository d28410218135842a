"""Tests that skew-aware operators spread hot keys across tasks and match their standard equivalents."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_add,
    when,
    xxhash64,
)

from keepline.operators import ordered
from keepline.operators.lookups import ValueMap, join_lookup_table, map_values
from keepline.operators.quantiles import compute_exact_quantiles
from keepline.runtime import create_local_dataframe
from tests.support import assert_same_rows, to_pandas, get_physical_plan

N_ROWS = 6000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share a hot key, a sixth have a null key, the rest form small groups."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 500).cast("string")
    )
    value = when(row_id % 11 != 0, pmod(xxhash64("id"), lit(1000)))
    return spark.range(0, N_ROWS, 1, 16).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.mark.parametrize("rows_per_piece", [10, 2500, 10**9])
@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_window_functions(rows, configure, rows_per_piece, keys):
    configure("spark.keepline.minRowsPerPiece", rows_per_piece)
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("id")
    cases = {
        "place": (ordered.position(), count("*").over(ordered_window)),
        "size": (ordered.group_size(), count("*").over(group_window)),
        "so_far": (ordered.running_sum(col("id")), F.sum("id").over(ordered_window)),
        "total": (ordered.group_sum(col("value")), F.sum("value").over(group_window)),
        "record": (
            ordered.running_max(col("value")),
            F.max("value").over(ordered_window),
        ),
        "before": (
            ordered.previous_row("value"),
            lag(struct("value")).over(ordered_window),
        ),
        "after": (
            ordered.next_row("value"),
            lead(struct("value")).over(ordered_window),
        ),
    }
    scanned_df = ordered.scan_groups(
        rows, keys, ["id"], **{name: scan for name, (scan, _) in cases.items()}
    )
    expected_df = rows.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    assert_same_rows(scanned_df.toArrow(), expected_df.toArrow())


def test_hot_groups_are_split_into_bounded_slices(rows, as_if_large):
    sliced = to_pandas(ordered.slice_groups(rows, ["key"], ["id"]))
    assert sliced.groupby(["key", "_slice"], dropna=False).size().max() < N_ROWS / 12
    hot_rows = sliced.dropna(subset="_slice")
    assert set(hot_rows.key) == {"hot", None}
    assert len(hot_rows.groupby(["key", "_slice"], dropna=False).size()) <= 2 * 32


def test_small_groups_are_not_sliced(rows, as_if_large):
    assert "_slice" not in ordered.slice_groups(rows, ["id"], ["value"]).columns


def test_slices_timestamps_at_microsecond_precision(spark, as_if_large):
    timestamp = timestamp_add(
        "MICROSECOND", col("id"), lit("2024-03-31 02:30:00").cast("timestamp_ntz")
    )
    sliced = to_pandas(
        ordered.slice_groups(spark.range(900).select(timestamp.alias("at")), [], ["at"])
    ).sort_values("at")
    assert sliced["_slice"].is_monotonic_increasing and sliced["_slice"].nunique() > 20


def test_plan_size_is_bounded_with_many_shuffle_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 2000)
    df = spark.range(200_000).withColumn("key", col("id") % 3)
    scanned_df = ordered.scan_groups(df, ["key"], ["id"], place=ordered.position())
    assert len(get_physical_plan(scanned_df)) < 2_000_000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_matches_standard_join_and_spreads_hot_keys(
    spark, rows, as_if_large, configure, how
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = (
        rows.where(col("key") != "7").groupBy("key").agg(F.max("id").alias("last"))
    )
    joined_df = join_lookup_table(rows, lookup_df, "key", how)
    assert_same_rows(joined_df.toArrow(), rows.join(lookup_df, "key", how).toArrow())
    partition_ids = to_pandas(joined_df.withColumn("task", spark_partition_id())).task
    assert partition_ids.value_counts().max() < N_ROWS / 6


def test_joined_mapping_matches_inlined_mapping(spark, rows):
    entries = [("key", "hot", 1), ("key", "8", 2), ("other", "8", 3)]
    mapping_df = create_local_dataframe(
        spark, entries, "column_name string, value string, mapped int"
    )
    values = {"key": col("key"), "unmapped": col("key")}
    inlined_df, joined_df = (
        ValueMap.of(mapping_df, max_inline=n).apply(rows, values, "_code")
        for n in (2, 1)
    )
    assert_same_rows(joined_df.toArrow(), inlined_df.toArrow())
    assert dict(
        inlined_df.dropna(subset="key_code").select("key", "key_code").collect()
    ) == {"hot": 1, "8": 2}


def test_hot_value_does_not_skew_large_mapping_join(
    spark, rows, as_if_large, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 64)
    monkeypatch.setattr("keepline.operators.lookups._MAX_BROADCAST_BYTES", 0)
    entries = [("key", value, 1) for value in (*map(str, range(500)), "hot")]
    mapping_df = create_local_dataframe(
        spark, entries, "column_name string, value string, mapped int"
    )
    mapped_df = map_values(
        rows.repartition(32), mapping_df, {"key": col("key")}, "_code"
    )
    result = to_pandas(mapped_df.withColumn("task", spark_partition_id()))
    assert result.task.value_counts().max() < N_ROWS / 6 and set(
        result.key_code[result.key == "hot"]
    ) == {1}


def test_exact_quantiles_match_numpy(rows, as_if_large):
    probabilities = [0.0, 0.25, 1 / 3, 0.5, 0.95, 1.0]
    non_null_df = rows.dropna()
    quantiles_by_key = dict(
        compute_exact_quantiles(non_null_df, ["key"], "value", probabilities).collect()
    )
    for key, group in to_pandas(non_null_df).groupby("key"):
        assert quantiles_by_key.pop(key) == pytest.approx(
            np.quantile(group.value, probabilities)
        )
    assert not quantiles_by_key
