"""Cross-validated grid search over the depth and number of gradient-boosted trees."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, when

from keepline.functions.draws import random_int_by_key
from keepline.learning.features import PRODUCTION_FEATURES
from keepline.learning.learners import BoostedTrees
from keepline.learning.model import ChurnModel, add_probability
from keepline.learning.training_set import TrainingSet
from keepline.operators.ranking import roc_areas
from keepline.operators.reshape import explode_rows
from keepline.operators.top import get_top_n
from keepline.runtime import map_concurrently

_BASELINE_AUC = 0.5


def truncate_ensemble(
    spark: SparkSession, model: GBTClassificationModel, n_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``n_trees`` trees. Only the JVM class exposes the required constructor."""
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    java_model = model._java_obj
    return GBTClassificationModel(
        java_class(
            model.uid, java_model.trees()[:n_trees], java_model.treeWeights()[:n_trees]
        )
    )


def _score_fold(
    train_df: DataFrame,
    test_df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Fit on ``train_df`` and return ``churn``, ``max_depth``, ``n_trees`` and ``score`` rows for ``test_df``."""
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df)
    prepared_df, params = BoostedTrees().prepare(
        training_set, n_fits=n_folds * len(depths)
    )

    def score_depth(depth: int) -> DataFrame:
        full_model = (
            BoostedTrees(max(tree_counts), depth)
            .estimator()
            .setParams(**params)
            .fit(prepared_df)
        )
        scored_df = ChurnModel.of(full_model, training_set).vectors(test_df)
        for n in tree_counts:
            scored_df = add_probability(
                truncate_ensemble(spark, full_model, n), scored_df, f"after_{n}"
            )
        score_rows = (
            {"max_depth": depth, "n_trees": n, "score": col(f"after_{n}")}
            for n in tree_counts
        )
        return scored_df.select("customer.churn", explode_rows(score_rows))

    return reduce(DataFrame.unionByName, map_concurrently(spark, score_depth, depths))


def cross_validate(
    customers_df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
    n_folds: int = 3,
) -> DataFrame:
    """Return the per-fold and mean ROC AUC for every depth and tree count, flagging the best combination.

    A smaller ensemble is a prefix of a larger one, so one fit per fold and depth covers all
    tree counts. Fits run concurrently. Ties go to fewer, then shallower trees.
    """
    valid_df = customers_df.filter(PRODUCTION_FEATURES.usable())
    folds = range(n_folds)
    fold_col = random_int_by_key("fold", n_folds, "customerid")

    def run_fold(fold: int) -> DataFrame:
        train_df = valid_df.filter(fold_col != fold)
        test_df = valid_df.filter(fold_col == fold)
        return _score_fold(train_df, test_df, depths, tree_counts, n_folds).withColumn(
            "fold", lit(fold)
        )

    scores_df = reduce(
        DataFrame.unionByName,
        map_concurrently(customers_df.sparkSession, run_fold, folds),
    )
    aucs = [
        coalesce(F.max(when(col("fold") == fold, col("roc_area"))), lit(_BASELINE_AUC))
        for fold in folds
    ]
    metrics_df = (
        roc_areas(scores_df, ["max_depth", "n_trees", "fold"])
        .groupBy("max_depth", "n_trees")
        .agg(
            F.sum("n_rows").alias("n_scored"),
            array(*aucs).alias("fold_roc_areas"),
            (sum(aucs) / n_folds).alias("mean_roc_area"),
        )
    )
    order_by = [desc("mean_roc_area"), "n_trees", "max_depth"]
    ranked_df = get_top_n(metrics_df, order_by, len(depths) * len(tree_counts), "rank")
    return ranked_df.select(*metrics_df.columns, (col("rank") == 1).alias("is_best"))
