"""Load the leaves of saved Spark ML tree models, along with their decision paths."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Row, SparkSession


class PathStep(NamedTuple):
    """One split on a decision path. ``share`` is the fraction of the node's training weight that took this branch."""

    slot: int
    threshold: float
    at_most: bool
    share: float


class Leaf(NamedTuple):
    value: float
    path: tuple[PathStep, ...]


def _iter_leaves(
    nodes: dict[int, Row], node_id: int = 0, path: tuple[PathStep, ...] = ()
) -> Iterator[Leaf]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(node.prediction, path)
        return
    for child_id, is_left in ((node.leftChild, True), (node.rightChild, False)):
        # The first impurity statistic of a regression node is its total weight.
        weight_fraction = nodes[child_id].impurityStats[0] / node.impurityStats[0]
        step = PathStep(
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            is_left,
            weight_fraction,
        )
        yield from _iter_leaves(nodes, child_id, (*path, step))


def load_tree_leaves(spark: SparkSession, path: str) -> list[Leaf]:
    """Load the leaves of the regression tree saved at ``path``."""
    return list(
        _iter_leaves(
            {node.id: node for node in spark.read.parquet(f"{path}/data").collect()}
        )
    )


def load_ensemble_leaves(
    spark: SparkSession, path: str, tree_weights: list[float]
) -> list[Leaf]:
    """Load the leaves of all boosted trees saved at ``path``, scaling each value by its tree's weight."""
    trees = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    ):
        trees[tree_id][node.id] = node
    return [
        Leaf(weight * leaf.value, leaf.path)
        for tree_id, weight in enumerate(tree_weights)
        for leaf in _iter_leaves(trees[tree_id])
    ]
