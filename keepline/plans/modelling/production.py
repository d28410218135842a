"""Jobs that train, register and serve the boosted-tree model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from keepline.learning.comparison import fit_models, score_models
from keepline.learning.explain import get_top_churn_reasons
from keepline.learning.features import PRODUCTION_FEATURES
from keepline.learning.learners import BoostedTrees
from keepline.learning.model import fit_production_model
from keepline.learning.registry import (
    BATCH_SCORING_ROLE,
    REFRESH_ROLE,
    RETRAINING_ROLE,
    ModelRegistry,
)
from keepline.learning.training_set import TrainingSet
from keepline.operators.cleaning import clean_records
from keepline.operators.feed import get_latest_updates
from keepline.operators.metrics import compute_confusion_counts, with_metrics
from keepline.operators.outliers import compute_exact_fences
from keepline.operators.ranking import roc_areas
from keepline.operators.sampling import (
    grouped_hold_out,
    is_held_out,
    split,
    with_row_key,
)
from keepline.plans import stages
from keepline.runtime import checkpoint, create_local_dataframe
from keepline.sources.tables import read_table
from keepline.sources.workspace import Workspace


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_silver")


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_table(spark, data_dir, "subscriber_bronze"))


def _ensure_serving_version(registry: ModelRegistry, data_dir: str) -> int:
    return registry.ensure_serving(
        lambda: fit_production_model(
            _read_customers(registry.spark, data_dir), key="customerid"
        )
    )


def train_and_publish_predictions(
    spark: SparkSession, data_dir: str, learner: BoostedTrees = BoostedTrees()
) -> DataFrame:
    """Train the production model on 80% of the customers and publish predictions for the holdout set.

    The training rows are capped, encoded and balanced with SMOTE before fitting 100 boosted trees.
    Predictions overwrite the warehouse table, metrics are written to ``reports/training``, and
    the model is saved to the registry.
    """
    return stages.train(
        Workspace.configured(spark),
        _read_customers(spark, data_dir),
        is_held_out(),
        learner=learner,
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every current record with the saved serving model and overwrite the ``scores`` table.

    If there is no serving model yet, the production model is first trained on all cleaned customers and saved.
    """
    workspace = Workspace.configured(spark)
    registry = ModelRegistry.of(workspace, BATCH_SCORING_ROLE)
    model = registry.load(_ensure_serving_version(registry, data_dir))
    scored = model.score(_read_cleaned_records(spark, data_dir))
    return workspace.overwrite(
        "scores",
        scored.select("customerid", "churn", "churn_probability", "churn_prediction"),
    )


def refresh_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update feed, retrain and promote the production model, and rescore all customers.

    Recall and accuracy on a 20% customer holdout are saved with the new version. The version is promoted
    only once it is fully written, and ``current_scores`` is computed with the model reloaded from its artifacts.
    """
    workspace = Workspace.configured(spark)
    registry = ModelRegistry.of(workspace, REFRESH_ROLE)
    current = clean_records(stages.merge_feed(workspace, data_dir)).filter(
        PRODUCTION_FEATURES.usable()
    )
    keyed = checkpoint(
        with_row_key(
            current.select(
                "customerid", "update_id", "churn", *PRODUCTION_FEATURES.names
            ),
            "row_key",
        )
    )
    customers = keyed.withColumn(
        "held_out", grouped_hold_out(keyed, coalesce("customerid", "row_key"))
    )

    fences = compute_exact_fences(keyed, PRODUCTION_FEATURES.numbers)
    model = fit_production_model(customers.filter(~col("held_out")), fences, "row_key")
    test_scores = model.score(customers.filter("held_out")).withColumnRenamed(
        "churn_probability", "score"
    )
    metrics = with_metrics(
        compute_confusion_counts(test_scores, [], [model.threshold]),
        "recall",
        "accuracy",
    ).first()
    version = registry.register(
        model, n_train=model.n_real, recall=metrics.recall, accuracy=metrics.accuracy
    )
    registry.promote(version)

    scored = (
        registry.load(version)
        .score(customers)
        .withColumn("model_version", lit(version).cast("long"))
    )
    columns = (
        "customerid",
        "update_id",
        "churn",
        "held_out",
        "model_version",
        "churn_probability",
        "churn_prediction",
    )
    return workspace.overwrite("current_scores", scored.select(*columns))


def explain_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three churn reasons per high-risk customer, for use in retention calls.

    Each reason consists of a feature, the customer's value for it, and its exact Shapley contribution to
    the serving model's log-odds of churn.
    """
    registry = ModelRegistry.of(Workspace.configured(spark), BATCH_SCORING_ROLE)
    version = _ensure_serving_version(registry, data_dir)
    return get_top_churn_reasons(
        _read_cleaned_records(spark, data_dir),
        registry.load(version),
        registry.version_path(version),
    )


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a candidate on each customer's latest update and promote it only if it outperforms the incumbent.

    Both are evaluated by ROC AUC on the same 20% holdout of the latest records, which neither was trained on.
    The incumbent is this job's serving model; if there is none, one is trained on the cleaned customers.
    Both are trained without class balancing, so neither ever replaces a production model.
    """
    registry = ModelRegistry.of(Workspace.configured(spark), RETRAINING_ROLE)
    updates = clean_records(read_table(spark, data_dir, "subscriber_updates"))
    latest = checkpoint(
        get_latest_updates(updates, [*PRODUCTION_FEATURES.names, "churn"]).filter(
            PRODUCTION_FEATURES.usable()
        )
    )
    train, test = split(latest)

    incumbent_version = registry.serving_version()
    training_sets = {"candidate": TrainingSet.of(train)}
    if incumbent_version is None:
        training_sets["incumbent"] = TrainingSet.of(_read_customers(spark, data_dir))
    models = fit_models(
        spark,
        {
            role: (BoostedTrees(), training_set)
            for role, training_set in training_sets.items()
        },
    )
    if incumbent_version is not None:
        models["incumbent"] = registry.load(incumbent_version)

    metrics = roc_areas(score_models(models, test, "model_role"), ["model_role"])
    auc_by_role = dict.fromkeys(models) | dict(
        metrics.select("model_role", "roc_area").collect()
    )
    n_latest, n_test = latest.agg(count("*"), count_if(is_held_out())).first()
    if incumbent_version is None:
        registry.promote(
            registry.register(
                models["incumbent"], n_test=n_test, roc_area=auc_by_role["incumbent"]
            )
        )
    candidate_version = registry.register(
        models["candidate"],
        n_test=n_test,
        roc_area=auc_by_role["candidate"],
        incumbent_roc_area=auc_by_role["incumbent"],
    )
    best_role = (
        "candidate"
        if (auc_by_role["candidate"] or 0) > (auc_by_role["incumbent"] or 0)
        else "incumbent"
    )
    if best_role == "candidate":
        registry.promote(candidate_version)
    return create_local_dataframe(
        spark,
        (
            (role, n_latest, model.n_real, n_test, auc_by_role[role], role == best_role)
            for role, model in models.items()
        ),
        "model_role string, n_fresh bigint, n_train bigint, n_test bigint, roc_area double, serving boolean",
    )
