"""Learners that wrap a Spark ML estimator with its hyperparameters and training data preparation."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, concat, lit, when, xxhash64

from keepline.learning.bins import NEARLY_ZERO, Bins
from keepline.learning.training_set import TrainingSet
from keepline.policy import SEED
from keepline.runtime import checkpoint, map_concurrently

_MIN_TASK_ROWS = 20_000
_MAX_TASK_ROWS = 500_000
_MAX_TASK_CELLS = 100_000
# Trees cache a bin for every slot of a row, active or not, so higher cardinality means fewer cells fit in a task.
_MAX_TASK_SLOTS = 6_000_000
# Below this row count, too few rows share a cell for aggregation to pay off.
_MIN_ROWS_FOR_CELLS = 200_000
_MAX_BINS = 32
_QUANTILE_ERROR = 0.05
_MIN_WEIGHT_FRACTION = 1e-15
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Fitting trees individually costs more per row, so aggregation must reduce the row count by at least this factor.
_MIN_ROWS_PER_CELL = 3
_MAX_CONCURRENT_TREES = 4


class NoTrainingRowsError(ValueError):
    """Raised when there are no valid customer rows to train on."""


def build_training_table(training_set: TrainingSet, n_fits: int = 1) -> DataFrame:
    """Return ``features``, ``label`` and ``weight`` for all training rows, partitioned for one of ``n_fits`` concurrent fits."""
    return _checkpoint_table(
        training_set.with_features(
            _repartition_for_training(training_set.rows, training_set.n_rows, n_fits)
        )
    )


def _checkpoint_table(table: DataFrame) -> DataFrame:
    """Truncate the lineage so the feature plan is not shipped with every task of every training pass."""
    return checkpoint(table.select("features", "label", "weight"))


def _repartition_for_training(
    rows: DataFrame, n_rows: int, n_fits: int, max_task_rows: int = _MAX_TASK_ROWS
) -> DataFrame:
    """Add ``label`` and repartition. A fit makes hundreds of passes, so partitions must fit in memory without being tiny.

    Rows are partitioned and sorted by content hash, which makes the estimator's seeded sampling reproducible.
    """
    if not n_rows:
        raise NoTrainingRowsError("there are no rows with finite numbers to learn from")
    cores_per_fit = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / n_fits
    )
    n_partitions = max(
        min(cores_per_fit, math.ceil(n_rows / _MIN_TASK_ROWS)),
        math.ceil(n_rows / max_task_rows),
    )
    return (
        rows.withColumn("content", xxhash64(*rows.columns))
        .repartition(n_partitions, "content")
        .sortWithinPartitions("content")
        .withColumn("label", col("churn").cast("double"))
    )


def _build_binned_table(
    training_set: TrainingSet, n_bins: int, n_fits: int
) -> tuple[DataFrame, dict]:
    """Return one row per ``Bins`` cell, plus the tree params that make training on cells equivalent to training on rows."""
    bins = Bins.of(training_set, n_bins)
    cells_df = checkpoint(bins.cells())
    n_cells = cells_df.count()
    max_task_cells = min(
        _MAX_TASK_CELLS, math.ceil(_MAX_TASK_SLOTS / training_set.encoder.n_slots)
    )
    train_df = _repartition_for_training(
        bins.with_markers(cells_df), n_cells, n_fits, max_task_cells
    )
    params = {
        # Spark samples maxBins squared rows to find splits. Cover every row and leave room for the marker values.
        "maxBins": math.isqrt(n_cells) + 2 * (n_bins + 2),
        # Prevent nodes that contain only marker rows.
        "minWeightFractionPerNode": _MIN_WEIGHT_FRACTION,
    }
    return train_df, params


def _build_quantized_table(
    training_set: TrainingSet, n_levels: int, n_fits: int
) -> DataFrame:
    """Build estimator input by rounding numeric features to the nearest of ``n_levels`` quantiles and aggregating duplicates."""
    numeric_cols = {
        name: col("numbers")[index]
        for index, name in enumerate(training_set.encoder.columns.numbers)
    }
    original_df = training_set.rows.filter(col("copy_no") == 0).withColumns(
        numeric_cols
    )
    bin_centres = [(index + 0.5) / n_levels for index in range(n_levels)]
    levels = original_df.approxQuantile(
        list(numeric_cols), bin_centres, _QUANTILE_ERROR / n_levels
    )
    grouped = training_set.rows.groupBy(
        "churn",
        "codes",
        "other_codes",
        when(col("other_codes").isNotNull(), col("gap")).alias("gap"),
        array(*map(_round_to_nearest_level, numeric_cols.values(), levels)).alias(
            "numbers"
        ),
    )
    aggregated_df = checkpoint(grouped.agg(F.sum("weight").alias("weight")))
    features = array_to_vector(concat(training_set.one_hot(off=NEARLY_ZERO), "numbers"))
    return _checkpoint_table(
        _repartition_for_training(
            aggregated_df, aggregated_df.count(), n_fits
        ).withColumn("features", features)
    )


def _round_to_nearest_level(number: Column, levels: list[float]) -> Column:
    levels = sorted(set(levels)) or [0.0]
    level_index = sum(
        ((number > (low + high) / 2).cast("int") for low, high in pairwise(levels)),
        lit(0),
    )
    return lit([level or NEARLY_ZERO for level in levels])[level_index]


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees. The defaults match the production model, which uses the training rows unmodified.

    Two options preprocess the rows. ``round_categories`` assigns each synthetic row the categories of its nearer
    parent, so splits cannot isolate it by fractional values that real customers never have. ``n_levels`` rounds
    each numeric feature to the nearest of that many quantiles and aggregates duplicate rows. Boosting then iterates
    over distinct feature combinations, whose count plateaus as the number of customers grows.
    """

    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    round_categories: bool = False
    n_levels: int | None = None

    def table(self, training_set: TrainingSet, n_fits: int = 1) -> DataFrame:
        """Build the training table for one of ``n_fits`` concurrent fits sharing the cluster's cores."""
        if self.round_categories:
            training_set = training_set.with_whole_categories()
        return (
            _build_quantized_table(training_set, self.n_levels, n_fits)
            if self.n_levels
            else build_training_table(training_set, n_fits)
        )

    def prepare(
        self, training_set: TrainingSet, n_fits: int = 1
    ) -> tuple[DataFrame, dict]:
        """Return the estimator input and required params, using ``table`` or a much smaller binned table for large inputs."""
        if self.n_levels or training_set.n_rows < _MIN_ROWS_FOR_CELLS:
            return self.table(training_set, n_fits), {}
        if self.round_categories:
            training_set = training_set.with_whole_categories()
        cells_df, params = _build_binned_table(training_set, _MAX_BINS + 1, n_fits)
        return (
            _checkpoint_table(
                cells_df.withColumn("weight", col("weight") * col("n_rows"))
            ),
            params,
        )

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=(self.n_levels or _MAX_BINS) + 1,
            weightCol="weight",
            seed=SEED,
        )

    def fit(self, training_set: TrainingSet) -> GBTClassificationModel:
        train_df, params = self.prepare(training_set)
        return self.estimator().setParams(**params).fit(train_df)


@dataclass(frozen=True)
class RandomForest:
    """A random forest. Spark limits tree depth to 30; use ``deep_forest`` for unlimited depth."""

    n_trees: int = 100
    max_depth: int = 8

    def fit(self, training_set: TrainingSet) -> RandomForestClassificationModel:
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            weightCol="weight",
            seed=SEED,
        )
        if training_set.n_rows >= _MIN_ROWS_FOR_CELLS:
            bins = Bins.of(training_set, forest.getMaxBins())
            cells_df = checkpoint(bins.cells())
            if (
                n_cells := cells_df.count()
            ) * _MIN_ROWS_PER_CELL <= training_set.n_rows:
                train_df = _repartition_for_training(
                    bins.with_repeated_markers(cells_df, n_cells),
                    n_cells,
                    _MAX_CONCURRENT_TREES,
                    _MAX_TASK_CELLS,
                )
                return _fit_trees_individually(forest, train_df)
        return forest.fit(
            build_training_table(training_set).withMetadata(
                "label", _BINARY_LABEL_METADATA
            )
        )


def _bootstrap_draws(n_trees: int) -> Column:
    """Sample per-tree bootstrap counts for each repartitioned cell. Spark uses Poisson(1) per row, so n rows use Poisson(n)."""

    @arrow_udf("array<bigint>")
    def sample_counts(n_rows: pa.Array, content_hashes: pa.Array) -> pa.Array:
        rng = np.random.default_rng(
            [SEED, *content_hashes.to_numpy()[:1].view(np.uint64)]
        )
        counts = rng.poisson(np.repeat(n_rows.to_numpy(), n_trees))
        return pa.FixedSizeListArray.from_arrays(counts, n_trees).cast(
            pa.list_(pa.int64())
        )

    return sample_counts.asNondeterministic()("n_rows", "content")


def _fit_trees_individually(
    forest: RandomForestClassifier, cells_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit a random forest one tree at a time on ``cells_df``, which must already be repartitioned for training.

    Spark's built-in bootstrap would sample each cell as a single unit. Each tree is therefore fitted separately,
    weighting every cell by how many times its rows appear in that tree's bootstrap sample.
    """
    spark = cells_df.sparkSession
    tree_ids = range(forest.getNumTrees())
    bootstrap_df = checkpoint(
        cells_df.select(
            "features",
            "label",
            "weight",
            _bootstrap_draws(len(tree_ids)).alias("draws"),
        )
    )
    # The cache is columnar, so each tree reads only its own weight column.
    weights = (
        (col("weight") * col("draws")[tree_id]).alias(f"weight{tree_id}")
        for tree_id in tree_ids
    )
    train_df = bootstrap_df.select(
        "features",
        col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        *weights,
    ).cache()
    jvm_classification = spark._jvm.org.apache.spark.ml.classification
    trees = spark.sparkContext._gateway.new_array(
        jvm_classification.DecisionTreeClassificationModel, len(tree_ids)
    )

    def fit_batch(batch_tree_ids: range) -> None:
        for tree_id in batch_tree_ids:
            tree_estimator = RandomForestClassifier(
                numTrees=1,
                bootstrap=False,
                featureSubsetStrategy="sqrt" if len(tree_ids) > 1 else "all",
                maxDepth=forest.getMaxDepth(),
                maxBins=2 * (forest.getMaxBins() + 2),
                minWeightFractionPerNode=_MIN_WEIGHT_FRACTION,
                weightCol=f"weight{tree_id}",
                seed=SEED + tree_id,
            )
            trees[tree_id] = tree_estimator.fit(
                train_df.select("features", "label", tree_estimator.getWeightCol())
            )._java_obj.trees()[0]

    try:
        map_concurrently(
            spark,
            fit_batch,
            (
                tree_ids[offset::_MAX_CONCURRENT_TREES]
                for offset in range(_MAX_CONCURRENT_TREES)
            ),
        )
    finally:
        train_df.unpersist()
    java_model = jvm_classification.RandomForestClassificationModel(
        forest.uid, trees, trees[0].numFeatures(), 2
    )
    return RandomForestClassificationModel(java_model)


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression minimising the summed log loss plus ``penalty / 2`` times the squared coefficients.

    The tolerance is tight because only the L2 penalty constrains the coefficients of rare category values.
    """

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-9

    def fit(self, training_set: TrainingSet) -> LogisticRegressionModel:
        train_df = build_training_table(training_set)
        # Spark averages the loss, so divide the penalty by the total weight, which equals the row count.
        return LogisticRegression(
            regParam=self.penalty / training_set.n_rows,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
        ).fit(train_df)


Learner = BoostedTrees | RandomForest | LogisticLearner
