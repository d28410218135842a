"""Frequent itemset mining for high-churn profiles (combinations of attribute values).

Uses Apriori with distributed counting (Agrawal and Shafer, 1996). One scan builds bitmaps with a bit
per customer and frequent item. Each later pass counts profiles with one more item in every bitmap
block, and only the counts are shuffled. Parallel FP-growth would instead send all customers that
share a frequent item to one task.

Each level of profiles is kept as a DataFrame. Its candidate extensions pass through the driver in batches
of bounded size, since every task needs the list of profiles to count.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    size,
    transform,
    try_divide,
)

from keepline.operators.breakdowns import compute_churn_rates
from keepline.runtime import checkpoint, create_local_dataframe

# Ascending indices into the list of frequent items.
Profile = list[int]

_PROFILES_PER_CHUNK = 1024
_PROFILES_PER_PASS = 50_000
_PROFILE_COUNTS_SCHEMA = "profile array<int>, n_customers bigint, n_churned bigint"


def mine_high_churn_profiles(
    customers: DataFrame,
    attributes: Sequence[str],
    min_support: float = 0.05,
    min_lift: float = 2.0,
) -> DataFrame:
    """Find all sets of ``attribute=value`` items that meet ``min_support`` (a fraction of customers) and ``min_lift``.

    Such a profile also covers at least ``min_support * min_lift`` of churned customers. Neither count can
    increase as items are added, so profiles below either count threshold are pruned.
    """
    n_customers, n_churned = customers.agg(
        count("*"), count_if(col("churn") == 1)
    ).first()
    support = Fraction(str(min_support))
    lift = Fraction(str(min_lift))
    is_frequent = col("n_customers") >= math.ceil(support * n_customers)
    meets_min_counts = is_frequent & (
        col("n_churned") >= max(1, math.ceil(support * lift * n_churned))
    )

    long_df = customers.unpivot("churn", list(attributes), "attribute", "value").dropna(
        subset="value"
    )
    frequent_items_df = compute_churn_rates(long_df, ["attribute", "value"]).filter(
        meets_min_counts
    )
    items = sorted(frequent_items_df.select("attribute", "value").collect())
    bitmaps = checkpoint(_build_bitmaps(customers, items))

    levels = [
        create_local_dataframe(customers.sparkSession, [], _PROFILE_COUNTS_SCHEMA)
    ]
    candidates = iter([index] for index in range(len(items)))
    while batch_counts := [
        checkpoint(_count_matches(bitmaps, batch).filter(meets_min_counts))
        for batch in _batch_candidates(candidates)
    ]:
        levels.append(reduce(DataFrame.union, batch_counts))
        candidates_df = _generate_candidates(levels[-1], [name for name, _ in items])
        candidates = (
            row.profile
            for row in candidates_df.toLocalIterator(prefetchPartitions=True)
        )

    customer_count, churn_count = (
        col(name).cast("decimal(19,0)") for name in ("n_customers", "n_churned")
    )
    meets_min_lift = (
        churn_count * n_customers * lift.denominator
        >= customer_count * n_churned * lift.numerator
    )
    item_labels = lit(["=".join(item) for item in items]).cast("array<string>")
    churn_rate = col("n_churned") / col("n_customers")
    return (
        reduce(DataFrame.union, levels)
        .filter(meets_min_lift)
        .withColumn("profile", transform("profile", lambda index: item_labels[index]))
        .withColumns(
            {
                "churn_rate": churn_rate,
                "lift": churn_rate / try_divide(lit(n_churned), lit(n_customers)),
            }
        )
    )


def _batch_candidates(candidates: Iterator[Profile]) -> Iterator[list[Profile]]:
    return iter(lambda: list(islice(candidates, _PROFILES_PER_PASS)), [])


def _generate_candidates(
    level_df: DataFrame, item_attributes: Sequence[str]
) -> DataFrame:
    """Merge each pair of profiles that differ only in their last items, if those have different attributes."""
    attributes = lit(list(item_attributes))
    prefix_groups = level_df.groupBy(
        F.slice("profile", 1, size("profile") - 1).alias("shared")
    ).agg(collect_list(element_at("profile", -1)).alias("endings"))
    later_items = F.filter(
        "endings", lambda item: attributes[item] > attributes[col("first")]
    )
    pairs = prefix_groups.withColumn("first", explode("endings")).withColumn(
        "second", explode(later_items)
    )
    return pairs.select(concat("shared", array("first", "second")).alias("profile"))


def _build_bitmaps(customers: DataFrame, items: Sequence[tuple[str, str]]) -> DataFrame:
    """Build a ``bitmaps`` array per block of customers: one bitmap of 64-bit words per item, then one for churn."""

    def pack_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            words = np.packbits(np.pad(flags, [(0, 0), (0, -len(batch) % 64)])).view(
                np.int64
            )
            yield pa.record_batch({"bitmaps": [list(words.reshape(len(flags), -1))]})

    conditions = [col(name).eqNullSafe(value) for name, value in (*items, ("churn", 1))]
    flags_df = customers.select(
        *(condition.alias(str(index)) for index, condition in enumerate(conditions))
    )
    return flags_df.mapInArrow(pack_bits, "bitmaps array<array<bigint>>")


def _count_matches(bitmaps: DataFrame, candidates: Sequence[Profile]) -> DataFrame:
    """Count ``n_customers`` and ``n_churned`` per candidate ``profile``. All candidates must have the same length."""
    profiles = np.array(candidates, dtype=np.int32)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        customer_counts, churn_counts = np.zeros((2, len(profiles)), dtype=np.int64)
        for block in (block for batch in batches for block in batch["bitmaps"]):
            words = (
                block.values.flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(block), -1)
            )
            for start in range(0, len(profiles), _PROFILES_PER_CHUNK):
                chunk = slice(start, start + _PROFILES_PER_CHUNK)
                matches = np.bitwise_and.reduce(words[profiles[chunk].T])
                customer_counts[chunk] += np.bitwise_count(matches).sum(
                    axis=1, dtype=np.int64
                )
                churn_counts[chunk] += np.bitwise_count(matches & words[-1]).sum(
                    axis=1, dtype=np.int64
                )
        profile_lists = pa.FixedSizeListArray.from_arrays(
            profiles.ravel(), profiles.shape[1]
        ).cast(pa.list_(pa.int32()))
        yield pa.record_batch(
            {
                "profile": profile_lists,
                "n_customers": customer_counts,
                "n_churned": churn_counts,
            }
        )

    return (
        bitmaps.mapInArrow(count_partition, _PROFILE_COUNTS_SCHEMA)
        .groupBy("profile")
        .agg(
            F.sum("n_customers").alias("n_customers"),
            F.sum("n_churned").alias("n_churned"),
        )
    )
