"""Exact nearest neighbours of encoded rows, computed as a spatial join.

1. Only k + 1 of the rows with identical features are searched; the rest take their neighbours from those.
2. The feature space is partitioned into blocks from a sample, first by categorical and then by numeric
   features, and each row's nearest neighbours are found within its home block.
3. Each row then queries only the other blocks whose bounds are closer than its current k-th neighbour.

Pairs are never materialised and no candidate is dropped. Distance ties are broken by key, so the
result doesn't depend on the block boundaries.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from keepline.learning.blocks import BlockBounds, BlockPartitioner
from keepline.learning.kd_tree import nearest
from keepline.operators.lookups import join_lookup_table
from keepline.operators.sampling import sample
from keepline.operators.top import get_top_n_per_group
from keepline.policy import N_NEIGHBOURS
from keepline.runtime import checkpoint, choose_split_count, register_modules_by_value

register_modules_by_value(__name__, BlockPartitioner.__module__, nearest.__module__)

_RELATIVE_ROW_COST = 10
_MAX_BLOCK_ROWS = 500_000
_MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 32
_CANDIDATES_SCHEMA = "found array<struct<squared_distance: double, id: string>>"


def find_nearest_neighbours(
    encoded_df: DataFrame, key: str, n_codes: int, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Return up to ``k`` ``neighbours`` (``neighbour_id``, ``distance``) per unique string ``key``, nearest first."""
    points_df = encoded_df.select(
        col(key).alias("id"), concat("codes", "numbers").alias("point")
    )
    hashed_df = _hashed(points_df)
    dedup_keys = ["point_hash", "point"]
    search_df = checkpoint(
        get_top_n_per_group(hashed_df, dedup_keys, ["id"], k + 1, "copy").select(
            "id",
            "point",
            (count("*").over(Window.partitionBy(*dedup_keys)) > k).alias("crowded"),
        )
    )
    n_points, n_duplicates = search_df.agg(count("*"), count_if("crowded")).first()
    result_df = _search_neighbours(search_df, n_points, n_codes, k)
    if n_duplicates:
        result_df = result_df.unionByName(
            _find_duplicate_neighbours(
                hashed_df, _hashed(search_df.filter("crowded")), k
            )
        )
    neighbours = transform(
        "found",
        lambda x: struct(
            x.id.alias("neighbour_id"), sqrt(x.squared_distance).alias("distance")
        ),
    )
    return result_df.select(col("id").alias(key), neighbours.alias("neighbours"))


def _hashed(points_df: DataFrame) -> DataFrame:
    """Add ``point_hash``. Spark sorts by a leading numeric key many times faster than by an array."""
    return points_df.withColumn("point_hash", xxhash64("point"))


def _find_duplicate_neighbours(
    points_df: DataFrame, duplicates_df: DataFrame, k: int
) -> DataFrame:
    """Return the neighbours of rows that have at least ``k`` exact duplicates."""
    groups_df = duplicates_df.groupBy("point_hash", "point").agg(
        sort_array(collect_list("id")).alias("twins")
    )
    candidates_df = join_lookup_table(
        points_df, groups_df.withColumnRenamed("point", "shared"), "point_hash", "inner"
    )
    # Avoid an equality filter: Spark would add it to the join key and sort by the array anyway.
    matched_df = candidates_df.filter(
        col("point").between(col("shared"), col("shared"))
    )
    neighbour_ids = F.slice(array_remove("twins", col("id")), 1, k)
    neighbours = transform(
        neighbour_ids,
        lambda x: struct(lit(0.0).alias("squared_distance"), x.alias("id")),
    )
    return matched_df.select("id", neighbours.alias("found"))


def _search_neighbours(
    points_df: DataFrame, n_points: int, n_codes: int, k: int
) -> DataFrame:
    """Return the neighbours of rows that have fewer than ``k`` exact duplicates (``crowded`` is false)."""
    target_tasks = choose_split_count(
        points_df.sparkSession, _RELATIVE_ROW_COST * n_points
    )
    n_tasks = min(max(target_tasks, math.ceil(n_points / _MAX_BLOCK_ROWS)), _MAX_BLOCKS)
    home_df = checkpoint(search_home_blocks(points_df, n_points, n_tasks, n_codes, k))
    queries_df = home_df.filter(~col("crowded"))
    if n_tasks == 1:
        return queries_df.select("id", "found")

    probes_df = queries_df.select(
        "id", "point", "reach", explode("visits").alias("block")
    )
    # Salt heavily queried blocks to limit skew: each salt value (``shift``) is processed separately.
    salt_counts_df = checkpoint(
        probes_df.groupBy("block").agg(
            ceil(count("*") / _MAX_BLOCK_ROWS).alias("n_shifts")
        )
    )
    salted_df = probes_df.join(salt_counts_df, "block").withColumn(
        "shift", pmod(xxhash64("id"), "n_shifts")
    )
    reference_df = (
        home_df.select(
            "id",
            "point",
            explode(array_append("side_blocks", col("block"))).alias("block"),
        )
        .join(salt_counts_df, "block")
        .withColumn("shift", explode(sequence(lit(0), col("n_shifts") - 1)))
    )
    cross_block_df = _repartition_and_group(
        salted_df.unionByName(reference_df, allowMissingColumns=True),
        n_tasks,
        "block",
        "shift",
    ).applyInArrow(
        lambda group: _search_neighbouring_block(group, n_codes, k + 1),
        f"id string, {_CANDIDATES_SCHEMA}",
    )
    # In a side block a row matches itself, and may match rows already found in other blocks.
    candidates = F.filter(
        array_distinct(flatten(collect_list("found"))), lambda x: x.id != col("id")
    )
    is_cross_block = size("visits") > 0
    merged_df = (
        cross_block_df.unionByName(
            queries_df.filter(is_cross_block).select("id", "found")
        )
        .groupBy("id")
        .agg(F.slice(sort_array(candidates), 1, k).alias("found"))
    )
    return merged_df.unionByName(
        queries_df.filter(~is_cross_block).select("id", "found")
    )


def search_home_blocks(
    points_df: DataFrame, n_points: int, n_tasks: int, n_codes: int, k: int
) -> DataFrame:
    """Assign each row to a home ``block`` and find its nearest neighbours within that block.

    Also adds ``found`` (candidate neighbours), ``reach`` (squared search radius), ``visits`` (other blocks
    to query) and ``side_blocks``. ``n_tasks`` bounds the partitioning sample size and the number of blocks.
    """
    if n_tasks == 1:
        assigned_df, bounds = points_df.withColumn("block", lit(0)), None
    else:
        sampled = (
            sample(points_df, "id", n_tasks * _SAMPLES_PER_BLOCK / n_points)
            .select("point")
            .toArrow()
        )
        blocks = BlockPartitioner(
            _to_matrix(sampled),
            n_codes,
            leaf_size=max(1, math.ceil(len(sampled) / n_tasks)),
        )
        schema = f"{points_df.schema.toDDL()}, block int, routed array<double>"
        routed_df = points_df.mapInArrow(partial(_assign_blocks, blocks), schema)
        assigned_df, bounds = routed_df.drop("routed"), _compute_block_bounds(
            routed_df, blocks, _to_matrix(sampled).shape[1]
        )
    return _repartition_and_group(assigned_df, n_tasks, "block").applyInArrow(
        lambda block: _search_home_block(block, bounds, n_codes, k),
        f"{assigned_df.schema.toDDL()}, {_CANDIDATES_SCHEMA}, reach double, visits array<int>, side_blocks array<int>",
    )


def _compute_block_bounds(
    routed_df: DataFrame, blocks: BlockPartitioner, n_dimensions: int
) -> BlockBounds:
    coordinates = [col("routed")[dimension] for dimension in range(n_dimensions)]
    corners = array(*map(F.min, coordinates)).alias("lower"), array(
        *map(F.max, coordinates)
    ).alias("upper")
    boxes = routed_df.groupBy("block").agg(*corners).toArrow()
    return BlockBounds(
        blocks,
        boxes["block"].to_numpy(),
        _to_matrix(boxes, "lower"),
        _to_matrix(boxes, "upper"),
    )


def _repartition_and_group(rows: DataFrame, n_tasks: int, *keys: str) -> GroupedData:
    """Group with a fixed partition count: blocks are small in bytes, so Spark would otherwise coalesce them."""
    return rows.repartition(n_tasks, *keys).groupBy(*keys)


def _to_matrix(rows: pa.Table, column: str = "point") -> np.ndarray:
    return (
        rows[column]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _to_list_array(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _build_candidate_lists(
    distances: np.ndarray, indices: np.ndarray, keep: np.ndarray, block: pa.Table
) -> pa.ListArray:
    fields = {
        "squared_distance": pa.array(distances[keep]),
        "id": block["id"].take(indices[keep]).combine_chunks(),
    }
    return _to_list_array(
        keep.sum(axis=1), pa.StructArray.from_arrays(fields.values(), list(fields))
    )


def _group_blocks_by_row(pairs: np.ndarray, n_rows: int) -> pa.ListArray:
    rows, blocks = pairs.T
    return _to_list_array(
        np.bincount(rows, minlength=n_rows),
        pa.array(blocks[np.argsort(rows)], pa.int32()),
    )


def _assign_blocks(
    blocks: BlockPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        routed = blocks.routed(_to_matrix(pa.table(batch)))
        routed_lists = _to_list_array(
            np.full(len(routed), routed.shape[1]), pa.array(routed.ravel())
        )
        yield batch.append_column(
            "block", pa.array(blocks.homes(routed))
        ).append_column("routed", routed_lists)


def _search_home_block(
    block: pa.Table, bounds: BlockBounds | None, n_codes: int, k: int
) -> pa.Table:
    block = block.sort_by("id")
    points, n = _to_matrix(block), len(block)
    distances, indices = nearest(points, points, n_codes, k + 1)
    is_neighbour = (indices < n) & (indices != np.arange(n)[:, None])
    is_neighbour &= is_neighbour.cumsum(axis=1) <= k

    squared_radii = distances[:, -1]
    probes = side_blocks = np.empty((0, 2), np.int64)
    if bounds:
        squared_radii = bounds.blocks.tightened(points, squared_radii, k)
        side_blocks = bounds.blocks.side_blocks(points)
        probes = np.concatenate(
            [
                bounds.in_reach(points, squared_radii, block["block"][0].as_py()),
                side_blocks,
            ]
        )
    return (
        block.append_column(
            "found", _build_candidate_lists(distances, indices, is_neighbour, block)
        )
        .append_column("reach", pa.array(np.ascontiguousarray(squared_radii)))
        .append_column("visits", _group_blocks_by_row(probes, n))
        .append_column("side_blocks", _group_blocks_by_row(side_blocks, n))
    )


def _search_neighbouring_block(group: pa.Table, n_codes: int, k: int) -> pa.Table:
    """Return the block's candidates for each query row (non-null ``reach``), omitting queries with no match."""
    queries = group.filter(group["reach"].is_valid())
    block = group.filter(group["reach"].is_null()).sort_by("id")
    distances, indices = nearest(
        _to_matrix(queries), _to_matrix(block), n_codes, k, queries["reach"].to_numpy()
    )
    hits = indices < len(block)
    return pa.table(
        {
            "id": queries["id"],
            "found": _build_candidate_lists(distances, indices, hits, block),
        }
    ).filter(hits[:, 0])
