"""Multi-index hashing: link 64-bit fingerprints within a small Hamming distance without an all-pairs comparison.

Fingerprints are split into segments, each indexed in its own hash table. The search radii are chosen so that
two fingerprints that differ by more than the radius in every segment exceed the maximum distance. Probing each
table with the Hamming ball around a fingerprint's segment therefore finds every neighbour (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from keepline.llm.arrays import batch_by_size, lengths_to_offsets, concat_ranges
from keepline.llm.components import EDGE_SCHEMA, contract_edges
from keepline.llm.frames import SideTable
from keepline.runtime import checkpoint

_BITS = 64
_MAX_SEGMENT_BITS = 32
_COMPARISONS_PER_BATCH = 1 << 20


class Segment(NamedTuple):
    shift: int
    n_bits: int
    radius: int

    @property
    def ball(self) -> list[int]:
        """The Hamming ball as XOR masks, each flipping at most ``radius`` of the segment's bits."""
        bits = [1 << bit for bit in range(self.n_bits)]
        return [
            sum(flipped)
            for n_flipped in range(self.radius + 1)
            for flipped in combinations(bits, n_flipped)
        ]

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint as the number of probes plus expected random collisions."""
        n_probes = sum(
            math.comb(self.n_bits, n_flipped) for n_flipped in range(self.radius + 1)
        )
        return n_probes * (1 + n_fingerprints / 2**self.n_bits)


def split_into_segments(n_segments: int, max_distance: int) -> list[Segment]:
    """Return segments of near-equal width such that the sum of ``radius + 1`` exceeds ``max_distance``."""
    if not _BITS // _MAX_SEGMENT_BITS <= n_segments <= _BITS:
        raise ValueError(f"a fingerprint can't be cut into {n_segments} segments")

    def allocate_evenly(total: int, index: int) -> int:
        return total // n_segments + (index < total % n_segments)

    widths = [allocate_evenly(_BITS, index) for index in range(n_segments)]
    return [
        Segment(
            sum(widths[:index]), width, allocate_evenly(max_distance + 1, index) - 1
        )
        for index, width in enumerate(widths[: max_distance + 1])
    ]


def choose_optimal_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheaper of a three-segment and a two-segment split.

    Three segments need fewer probes, but two wider ones cost less beyond a few tens of millions of fingerprints.
    """
    options = [split_into_segments(n_segments, max_distance) for n_segments in (3, 2)]
    return min(
        options,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return edges (``EDGE_SCHEMA``) that transitively connect ``fingerprint`` values within ``max_distance`` bits.

    Each hash bucket is split into blocks of up to roughly ``block_size`` fingerprints, and each block probes once
    for all its members. This spreads a skewed bucket over many tasks, and each task emits only a spanning forest
    of its verified pairs. Neither ``n_segments`` nor ``block_size`` affects the connected components.
    """
    unique_fingerprints = checkpoint(fingerprints.select("fingerprint").distinct())
    if n_segments is None:
        segments = choose_optimal_segments(unique_fingerprints.count(), max_distance)
    else:
        segments = split_into_segments(n_segments, max_distance)

    bucket_keys = array(
        *(
            _bucket_key(table_index, segment)
            for table_index, segment in enumerate(segments)
        )
    )
    entries = unique_fingerprints.withColumn("bucket", explode(bucket_keys))
    block_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    hot_buckets = SideTable(block_counts.filter(col("n_blocks") > 1), "bucket")
    n_blocks = coalesce("n_blocks", lit(1))
    blocks = checkpoint(
        hot_buckets.attach_to(entries)
        .groupBy("bucket", pmod(xxhash64("fingerprint"), n_blocks).alias("block"))
        .agg(collect_list("fingerprint").alias("members"))
    )

    # Probe only from the lower block to the higher one, so each pair of blocks is compared once.
    probe_masks = array(
        *(lit(np.array(segment.ball, np.int64)) for segment in segments)
    )
    is_same_bucket = col("bucket") == col("home")
    first_block = when(
        is_same_bucket, col("home_block") + (size("seekers") == 1).cast("int")
    ).otherwise(0)
    probes = (
        blocks.toDF("home", "home_block", "seekers")
        .withColumn(
            "flips",
            explode(
                get(probe_masks, shiftright("home", _MAX_SEGMENT_BITS).cast("int"))
            ),
        )
        .withColumn("bucket", col("home").bitwiseXOR(col("flips")))
        .filter(col("bucket") >= col("home"))
    )
    block_probes = (
        hot_buckets.attach_to(probes)
        .filter(first_block < n_blocks)
        .select(
            "seekers",
            "bucket",
            explode(sequence(first_block, n_blocks - 1)).alias("block"),
        )
    )
    candidates = block_probes.join(blocks, ["bucket", "block"]).select(
        "seekers", "members"
    )
    return candidates.mapInArrow(
        lambda batches: contract_edges(_verify_candidate_pairs(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _bucket_key(table_index: int, segment: Segment) -> Column:
    value = shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
        lit((1 << segment.n_bits) - 1)
    )
    return value + (table_index << _MAX_SEGMENT_BITS)


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each row's (query, member) pairs whose full Hamming distance is at most ``max_distance``."""
    for batch in batches:
        queries, members = (column.flatten().to_numpy() for column in batch.columns)
        n_queries, n_members = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        query_offsets = lengths_to_offsets(n_queries)
        member_offsets = lengths_to_offsets(n_members)
        for rows in batch_by_size(n_queries * n_members, _COMPARISONS_PER_BATCH):
            n_candidates = np.repeat(n_members[rows], n_queries[rows])
            left = np.repeat(
                queries[query_offsets[rows.start] : query_offsets[rows.stop]],
                n_candidates,
            )
            right = members[
                concat_ranges(
                    np.repeat(member_offsets[rows], n_queries[rows]), n_candidates
                )
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield np.stack([left[is_match], right[is_match]])
