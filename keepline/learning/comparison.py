"""Train multiple models and evaluate them on the same holdout set."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.learning.learners import Learner
from keepline.learning.model import ChurnModel
from keepline.learning.training_set import TrainingSet
from keepline.operators.metrics import compute_confusion_counts
from keepline.operators.ranking import roc_areas
from keepline.policy import CHURN_THRESHOLD
from keepline.runtime import checkpoint, map_concurrently


def fit_models(
    spark: SparkSession, candidates: Mapping[str, tuple[Learner, TrainingSet]]
) -> dict[str, ChurnModel]:
    """Fit the learners concurrently, each on its own training set, and return the models by name."""
    models = map_concurrently(
        spark, lambda candidate: ChurnModel.fit(*candidate), candidates.values()
    )
    return dict(zip(candidates, models, strict=True))


def score_models(
    models: Mapping[str, ChurnModel], customers: DataFrame, model_col: str
) -> DataFrame:
    """Score customers with each model, returning its name in ``model_col``, ``churn`` and ``score``, checkpointed for reuse."""
    scored_dfs = (
        model.score(customers).select(
            lit(name).alias(model_col), "churn", col("churn_probability").alias("score")
        )
        for name, model in models.items()
    )
    return checkpoint(reduce(DataFrame.unionByName, scored_dfs))


def compute_classification_metrics(
    scores: DataFrame, keys: Sequence[str], threshold: float = CHURN_THRESHOLD
) -> DataFrame:
    """Compute the row count, churner count, ROC AUC and confusion counts at ``threshold`` for each non-null key."""
    return roc_areas(scores, keys).join(
        compute_confusion_counts(scores, keys, [threshold]).drop("threshold"),
        list(keys),
    )
