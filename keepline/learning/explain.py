"""Explain gradient-boosted tree predictions with exact Shapley (SHAP) values per attribute.

When an attribute is excluded from a coalition, the branches of its splits are weighted by their share
of the training rows (Lundberg et al., 2020). A customer's contributions sum to their log-odds of churn
minus the mean log-odds of the training rows.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from keepline.learning.model import ChurnModel, classifier_path
from keepline.learning.trees import Leaf, load_ensemble_leaves
from keepline.operators.newest import newest

# The margin of Spark's gradient-boosted classifier is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2.0
_ROUNDING_TOLERANCE = 1e-12
_MAX_TESTS_PER_TABLE = 8

# A split condition (slot, threshold), true when the slot's value is at most the threshold.
Test = tuple[int, float]


def _build_leaf_shap_table(
    leaf: Leaf, attribute_by_slot: dict[int, int], n_attributes: int
) -> np.ndarray:
    """Compute a leaf's contribution to each attribute's SHAP value, one row per combination of split outcomes on its path."""
    attributes = [attribute_by_slot[step.slot] for step in leaf.path]
    players = set(attributes)

    def product_by_player(factors: Iterable[float]) -> dict[int, float]:
        products = dict.fromkeys(players, 1.0)
        for attribute, factor in zip(attributes, factors, strict=True):
            products[attribute] *= factor
        return products

    zero_fractions = product_by_player(step.share for step in leaf.path)
    table = np.zeros((2 ** len(leaf.path), n_attributes))
    for pattern, outcomes in enumerate(product((0.0, 1.0), repeat=len(leaf.path))):
        one_fractions = product_by_player(outcomes)
        for player, size in product(players, range(len(players))):
            others = players - {player}
            weight = 1 / (len(players) * math.comb(len(others), size))
            for coalition in combinations(others, size):
                path_probability = math.prod(
                    (
                        one_fractions[other]
                        if other in coalition
                        else zero_fractions[other]
                    )
                    for other in others
                )
                table[pattern, player] += (
                    weight
                    * path_probability
                    * (one_fractions[player] - zero_fractions[player])
                )
    return _LOG_ODDS_PER_MARGIN * leaf.value * table


def _group_adjacent_leaves(
    leaves: list[Leaf],
) -> Iterator[tuple[list[Test], list[Leaf]]]:
    """Group adjacent leaves, limiting the distinct splits per group, and yield (splits, leaves) for each group."""
    splits, group = set(), []
    for leaf in leaves:
        leaf_splits = {(step.slot, step.threshold) for step in leaf.path}
        if group and len(splits | leaf_splits) > _MAX_TESTS_PER_TABLE:
            yield sorted(splits), group
            splits, group = set(), []
        splits |= leaf_splits
        group.append(leaf)
    yield sorted(splits), group


def _build_merged_shap_tables(
    leaves: list[Leaf], attribute_by_slot: dict[int, int], n_attributes: int
) -> Iterator[tuple[list[Test], np.ndarray]]:
    """Sum the leaf SHAP tables by group, so that a shallow tree needs only one lookup per customer.

    Bit i of a row index is the outcome of the group's split i.
    """
    for splits, group in _group_adjacent_leaves(leaves):
        outcomes = np.arange(2 ** len(splits))
        table = np.zeros((len(outcomes), n_attributes))
        for leaf in group:
            pattern = np.zeros_like(outcomes)
            for step in leaf.path:
                pattern = 2 * pattern + (
                    ((outcomes >> splits.index((step.slot, step.threshold))) & 1)
                    == step.at_most
                )
            table += _build_leaf_shap_table(leaf, attribute_by_slot, n_attributes)[
                pattern
            ]
        yield splits, table


def _shap_values(model: ChurnModel, leaves: list[Leaf]) -> Column:
    """Compute per-attribute SHAP values from ``codes`` and ``numbers``. A one-hot slot is active if the row has its code."""
    encoder = model.encoder
    names = encoder.columns.names
    first_slots = encoder.first_slots
    column_by_slot = {
        step.slot: encoder.column_of(step.slot) for leaf in leaves for step in leaf.path
    }
    attribute_by_slot = {
        slot: names.index(name) for slot, name in column_by_slot.items()
    }
    code_by_slot = {
        slot: slot - first_slots[name]
        for slot, name in column_by_slot.items()
        if name in encoder.widths
    }
    tables = list(_build_merged_shap_tables(leaves, attribute_by_slot, len(names)))

    @arrow_udf("array<double>")
    def shapley_values(points: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            points.flatten().to_numpy().reshape(-1, len(names)).T
        )
        slot_values = {
            slot: columns[attribute] for slot, attribute in attribute_by_slot.items()
        }
        slot_values |= {
            slot: slot_values[slot] == code for slot, code in code_by_slot.items()
        }
        totals = np.zeros((len(points), len(names)))
        for splits, table in tables:
            outcomes = np.zeros(len(points), dtype=np.min_scalar_type(len(table) - 1))
            for slot, threshold in reversed(splits):
                outcomes = 2 * outcomes + (slot_values[slot] <= threshold)
            totals += table.take(outcomes, axis=0)
        return pa.FixedSizeListArray.from_arrays(totals.ravel(), len(names)).cast(
            pa.list_(pa.float64())
        )

    return shapley_values(concat("codes", "numbers"))


def with_contributions(
    customers: DataFrame, model: ChurnModel, model_path: str
) -> DataFrame:
    """Return usable customers with ``contributions``: each ``attribute``, its ``value`` and its log-odds contribution."""
    leaves = load_ensemble_leaves(
        customers.sparkSession,
        classifier_path(model_path),
        model.classifier.treeWeights,
    )
    vectors_df = model.vectors(customers).filter("usable")
    explained_df = vectors_df.select(
        "customer.*", _shap_values(model, leaves).alias("contributions")
    )
    contribution_structs = (
        struct(
            col("contributions")[index].alias("contribution"),
            lit(name).alias("attribute"),
            col(name).cast("string").alias("value"),
        )
        for index, name in enumerate(model.encoder.columns.names)
    )
    return explained_df.withColumn("contributions", array(*contribution_structs))


def get_top_churn_reasons(
    customers: DataFrame, model: ChurnModel, model_path: str, n_reasons: int = 3
) -> DataFrame:
    """Return the attributes with the largest positive contributions for each predicted churner, ranked largest first.

    Customers with multiple records are deduplicated to the one with the highest churn probability. Records
    without a customer id are dropped, since the customer cannot be contacted.
    """
    identified_df = customers.filter(col("customerid").isNotNull()).select(
        "customerid", *model.encoder.columns.names
    )
    # Spark would push a plain filter down below the scoring step and score the matching records twice.
    churners_df = model.score(identified_df).select(
        inline(when(col("churn_prediction") == 1, array(struct("*"))))
    )
    explained_df = with_contributions(
        newest(churners_df, ["customerid"], ["churn_probability"]), model, model_path
    )
    # Filter rows after exploding to keep codegen: an array filter, and the sort inside it, would be interpreted.
    top_contributions = F.slice(sort_array("contributions", asc=False), 1, n_reasons)
    reasons_df = explained_df.select(
        "*", posexplode(top_contributions).alias("index", "reason")
    )
    return reasons_df.filter(col("reason.contribution") > _ROUNDING_TOLERANCE).select(
        "customerid",
        "churn_probability",
        (col("index") + 1).alias("reason_rank"),
        "reason.attribute",
        "reason.value",
        "reason.contribution",
    )
