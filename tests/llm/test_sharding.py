"""Test sharding against a greedy reference implementation that assigns one group at a time."""

import heapq
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit, zeroifnull

from keepline.llm.jobs import shard_assignments
from keepline.llm.sharding import assign_shards, plan_shard_allocation, write_shards
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import to_pandas, read_arrow_table


def reference_shard_loads(sizes, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


def assert_contiguous_slots(assignments):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.dictionaries(st.integers(0, 500), st.integers(1, 200), max_size=6),
    st.integers(1, 9),
)
def test_histogram_allocation_matches_per_group_allocation(histogram, n_shards):
    loads = Counter()
    for size, groups_per_shard in plan_shard_allocation(histogram.items(), n_shards):
        assert groups_per_shard.total() == histogram[size]
        loads += Counter(
            {shard: size * count for shard, count in groups_per_shard.items()}
        )
    assert loads == reference_shard_loads(Counter(histogram).elements(), n_shards)


def test_allocation_scales_to_a_trillion_groups():
    assert list(plan_shard_allocation([(3, 10**12), (9 * 10**11, 1)], 2))[1] == (
        3,
        {0: 35 * 10**10, 1: 65 * 10**10},
    )


def test_colocates_groups_with_edge_case_rows_and_skew(spark, configure, as_if_large):
    configure("spark.keepline.maxBroadcastBytes", 1)
    rows = [
        *make_edge_case_rows(300),
        *((n, "copy" if n % 3 == 0 else prose(n, 400)) for n in range(100, 400)),
    ]
    documents_df = make_documents(spark, rows, clashing=True)
    assigned_df = assign_shards(documents_df, 5, group=col("text"), size=length("text"))
    passthrough_columns = [
        name for name in documents_df.columns if name not in ("shard", "slot")
    ]
    assert assigned_df.columns == documents_df.columns and collect_sorted_rows(
        assigned_df, *passthrough_columns
    ) == collect_sorted_rows(documents_df, *passthrough_columns)

    actual = to_pandas(assigned_df.withColumn("size", zeroifnull(length("text"))))
    assert actual.groupby("text", dropna=False).shard.nunique().max() == 1
    assert actual.groupby("shard")["size"].sum().to_dict() == reference_shard_loads(
        actual.groupby("text")["size"].sum(), 5
    )
    assert_contiguous_slots(actual)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), 3, col("text"), lit(1)).count() == 0
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents(spark, []), 0, col("text"), lit(1))


def test_shards_are_written_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(
        make_documents(spark, map(prose, range(40))), 3, col("text"), length("text")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, rows in to_pandas(assigned_df).sort_values("slot").groupby("shard"):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            text
            for part_file in part_files
            for text in pq.read_table(part_file)["text"].to_pylist()
        ] == list(rows.text)


def test_job_balances_shards_by_byte_size(spark, medium_dir):
    documents = read_arrow_table(medium_dir, "documents").to_pandas()
    actual = documents.merge(
        to_pandas(shard_assignments(spark, medium_dir)),
        how="outer",
        validate="one_to_one",
    )
    assert list(actual["size"]) == [len(text.encode()) + 1 for text in actual.text]
    assert list(actual.text_crc32) == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    assert set(actual.law) == {"bytes"} and actual.grown_shard.isna().all()
    assert actual.groupby("text").shard.nunique().max() == 1
    assert actual.groupby("shard")["size"].sum().to_dict() == reference_shard_loads(
        actual.groupby("text")["size"].sum(), 8
    )
    assert_contiguous_slots(actual)
