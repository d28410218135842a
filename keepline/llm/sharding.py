"""Assign rows to size-balanced shards, keeping each group in a single shard.

Uses longest-processing-time (LPT) scheduling: groups are assigned, largest first, to the least-loaded shard.
Groups of equal size are interchangeable, so the schedule is computed from a size histogram and the groups
themselves stay distributed. ``k`` distinct sizes sum to at least ``k * k / 2`` bytes, so the number of
histogram entries is bounded by ``sqrt(2 * corpus size)``.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, greatest, lit, struct, xxhash64

from keepline.llm.frames import SideTable, content_hash, add_row_numbers
from keepline.operators.lookups import join_lookup_table
from keepline.runtime import checkpoint, create_local_dataframe


def assign_shards(
    df: DataFrame, n_shards: int, group: Column, size: Column
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards - 1``) and ``slot``, a zero-based row number per shard in pseudorandom order.

    Rows with the same ``group`` value, including null, share a shard. Total ``size`` differs between shards by at
    most the size of the largest group. Null or negative sizes count as 0, and load ties go to the lowest shard id.
    Every row is assigned, including duplicates. Existing ``shard`` and ``slot`` columns are overwritten; all
    others pass through.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = greatest(size.cast("long"), lit(0))
    wrapped_df = df.select(
        xxhash64(group).alias("group"), weight.alias("size"), struct("*").alias("row")
    )
    hashed_df = checkpoint(
        wrapped_df.withColumn("identity", content_hash(wrapped_df, "row"))
    )
    groups_df = checkpoint(hashed_df.groupBy("group").agg(F.sum("size").alias("size")))
    sharded_df = checkpoint(
        join_lookup_table(
            hashed_df, _assign_groups_to_shards(groups_df, n_shards), "group"
        )
    )
    assigned_df = add_row_numbers(sharded_df, "shard", "identity", "slot")
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard and sorted by slot. ``path`` must not exist."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def plan_shard_allocation(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield the size and per-shard group counts for each ``(size, n_groups)`` entry in ``histogram``."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, n_groups in sorted(histogram, reverse=True):
        allocation: Counter[int] = Counter()
        if size == 0:
            allocation[heap[0][1]] = n_groups
        elif n_groups > 4 * n_shards:
            allocation = _bulk_fill_shards(heap, size, n_groups)
            heap = sorted(
                (load + allocation[shard] * size, shard) for load, shard in heap
            )
        for _ in range(n_groups - allocation.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            allocation[shard] += 1
        yield size, allocation


def _bulk_fill_shards(
    heap: list[tuple[int, int]], size: int, n_groups: int
) -> Counter[int]:
    """Allocate equal-sized groups in bulk by filling underloaded shards to a common target load.

    Equivalent to assigning them one at a time from the heap. A few groups may be left for the caller to assign.
    """

    def allocate_to_load(target_load: int) -> Counter[int]:
        return Counter(
            {
                shard: -((load - target_load) // size)
                for load, shard in heap
                if load < target_load
            }
        )

    target_loads = range(heap[0][0], heap[0][0] + n_groups * size + 1)
    return allocate_to_load(
        target_loads[
            bisect_right(
                target_loads, n_groups, key=lambda load: allocate_to_load(load).total()
            )
            - 1
        ]
    )


def _assign_groups_to_shards(groups_df: DataFrame, n_shards: int) -> DataFrame:
    histogram = groups_df.groupBy("size").count().toArrow()
    allocations = plan_shard_allocation(
        zip(*histogram.to_pydict().values(), strict=True), n_shards
    )
    plan_rows = (
        (size, list(allocation), list(accumulate(allocation.values())))
        for size, allocation in allocations
    )
    plan_df = create_local_dataframe(
        groups_df.sparkSession,
        plan_rows,
        "size bigint, shards array<int>, ends array<bigint>",
    )
    ranked_df = add_row_numbers(groups_df, "size", "group", "rank")
    shard = get("shards", F.size(F.filter("ends", lambda end: end <= col("rank"))))
    return (
        SideTable(plan_df, "size", row_bytes=64 + 12 * n_shards)
        .attach_to(ranked_df)
        .select("group", shard.alias("shard"))
    )
