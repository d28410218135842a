"""Interpretable customer segments derived from the leaves of a shallow decision tree."""

from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from keepline.learning.features import PRODUCTION_FEATURES, Encoder, FeatureColumns
from keepline.learning.learners import build_training_table
from keepline.learning.training_set import TrainingSet
from keepline.learning.trees import PathStep, load_tree_leaves
from keepline.operators.breakdowns import compute_churn_rates
from keepline.operators.top import get_top_n
from keepline.policy import SEED
from keepline.runtime import new_scratch_path, create_local_dataframe

_MAX_BINS = 256


class Condition(NamedTuple):
    column_name: str
    comparison: str
    value: str

    def holds(self) -> Column:
        column = col(self.column_name)
        predicate = (
            column.eqNullSafe(self.value)
            if self.comparison in ("=", "!=")
            else column <= float(self.value)
        )
        return predicate if self.comparison in ("=", "<=") else ~predicate


def _step_to_condition(step: PathStep, name: str, value: str | None) -> Condition:
    if value is None:
        return Condition(
            name,
            "<=" if step.at_most else ">",
            np.format_float_positional(step.threshold, trim="0"),
        )
    return Condition(name, "!=" if step.at_most else "=", value)


def learn_segments(
    customers_df: DataFrame,
    columns: FeatureColumns = PRODUCTION_FEATURES,
    max_depth: int = 3,
) -> DataFrame:
    """Split valid customers into segments of at most ``max_depth`` conditions, highest churn rate first."""
    spark = customers_df.sparkSession
    valid_df = customers_df.filter(columns.usable())
    training_set = TrainingSet.of(valid_df, columns, Encoder.unscaled)
    # The variance of a 0/1 label is half its Gini impurity, so a regression tree makes the same
    # splits as a classifier, but doesn't prune sibling leaves that have the same majority class.
    tree = DecisionTreeRegressor(maxDepth=max_depth, maxBins=_MAX_BINS, seed=SEED).fit(
        build_training_table(training_set)
    )
    model_path = new_scratch_path(spark, "segment-tree")
    tree.write().save(model_path)
    leaf_paths = [leaf.path for leaf in load_tree_leaves(spark, model_path)]
    slots_df = training_set.encoder.slots().filter(
        col("slot").isin([step.slot for steps in leaf_paths for step in steps])
    )
    features_by_slot = {slot: (name, value) for slot, name, value in slots_df.collect()}
    segments = [
        [_step_to_condition(step, *features_by_slot[step.slot]) for step in steps]
        for steps in leaf_paths
    ]

    predicates = (
        reduce(and_, (condition.holds() for condition in conditions), lit(True))
        for conditions in segments
    )
    segment_id = coalesce(
        *(when(predicate, index) for index, predicate in enumerate(predicates))
    )
    segments_df = create_local_dataframe(
        spark,
        enumerate(segments),
        "segment int, conditions array<struct<column_name: string, comparison: string, value: string>>",
    )
    rates_df = segments_df.join(
        compute_churn_rates(valid_df.withColumn("segment", segment_id), ["segment"]),
        "segment",
    )
    return get_top_n(
        rates_df, [desc("churn_rate"), "segment"], len(segments), "segment_rank"
    ).drop("segment")
