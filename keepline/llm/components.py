"""Distributed connected components, for graphs that need not fit on a single machine.

Edges point from a larger node, the child, to a smaller one, its parent. Two steps alternate until every
component is a star rooted at its smallest node. Each task contracts the edges in its partition, which merges the
parents of a child; then pointer jumping redirects every edge to its grandparent, which halves long chains.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from keepline.llm.frames import SideTable
from keepline.runtime import checkpoint

EDGE_SCHEMA = "child bigint, parent bigint"
_EDGES_PER_BATCH = 1 << 20


def contract_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edge arrays of shape (2, n) to ``EDGE_SCHEMA`` rows linking each node to its component's smallest node.

    Edges are contracted incrementally, so memory scales with the number of nodes regardless of graph density.
    """
    buffer = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for batch in edge_batches:
        buffer.append(batch)
        n_pending += batch.shape[1]
        if n_pending > max(_EDGES_PER_BATCH, buffer[0].shape[1]):
            buffer = [_contract_to_stars(np.hstack(buffer))]
            n_pending = 0
    yield pa.record_batch(
        list(_contract_to_stars(np.hstack(buffer))), ["child", "parent"]
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given ``EDGE_SCHEMA`` rows, return one row per non-root node with its component's smallest node as ``parent``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            np.stack([batch["child"], batch["parent"]]) for batch in batches
        )

    while True:
        stars_df = checkpoint(
            edges_df.repartition("child").mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        grandparents_df = stars_df.groupBy(col("child").alias("node")).agg(
            F.min("parent").alias("grandparent")
        )
        joined_df = SideTable(
            grandparents_df.withColumnRenamed("node", "parent"), "parent"
        ).attach_to(stars_df)
        edges_df = joined_df.select(
            "child", coalesce("grandparent", "parent").alias("parent")
        )


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge, counting both endpoints."""
    endpoints_df = stars_df.select(
        posexplode(array("parent", "child")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n_links")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("n_links") > 1)).count() == 0


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparents := root[root]):
            root = grandparents
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[root[children]]])
