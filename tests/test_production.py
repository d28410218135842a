"""Tests for training, saving, serving and explaining the gradient-boosted model."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, concat
from keepline.learning import explain
from keepline.learning.explain import with_contributions
from keepline.learning.features import PRODUCTION_FEATURES
from keepline.learning.learners import BoostedTrees, build_training_table
from keepline.learning.model import (
    ChurnModel,
    add_probability,
    classifier_path,
    fit_production_model,
)
from keepline.learning.registry import (
    BATCH_SCORING_ROLE,
    PIPELINE_ROLE,
    REFRESH_ROLE,
    RETRAINING_ROLE,
    STREAM_SCORING_ROLE,
    ModelRegistry,
)
from keepline.learning.training_set import TrainingSet
from keepline.learning.trees import load_ensemble_leaves
from keepline.operators.cleaning import clean_records
from keepline.operators.outliers import cap_outliers, compute_exact_fences
from keepline.plans.modelling import production
from keepline.sources import files
from keepline.sources.tables import read_table
from keepline.sources.warehouse import PREDICTION_TABLE
from keepline.streaming.jobs import stream_score_updates
from tests.support import (
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    roc_area,
    read_arrow_table,
    read_usable_customers,
)


@pytest.fixture(scope="module")
def customers(spark, awkward_dir):
    return read_table(spark, awkward_dir, "subscriber_silver")


@pytest.fixture(scope="module")
def fences(customers):
    return compute_exact_fences(
        customers.where(PRODUCTION_FEATURES.usable()), PRODUCTION_FEATURES.numbers
    )


@pytest.fixture(scope="module")
def balanced(customers, fences):
    return TrainingSet.of(
        cap_outliers(customers.where(PRODUCTION_FEATURES.usable()), fences)
    ).oversampled()


@pytest.fixture(scope="module")
def quick_model(balanced, fences):
    return ChurnModel.fit(BoostedTrees(n_trees=4), balanced, fences)


@pytest.fixture
def few_trees(monkeypatch):
    """Limit every job to five boosting iterations instead of the default 100."""
    original_estimator = BoostedTrees.estimator
    monkeypatch.setattr(
        BoostedTrees,
        "estimator",
        lambda learner: original_estimator(learner).setMaxIter(5),
    )


@pytest.fixture
def registry(workspace, quick_model):
    """Return a model registry with ``quick_model`` promoted to serving as version 1."""
    registry = ModelRegistry.of(workspace, BATCH_SCORING_ROLE)
    registry.promote(registry.register(quick_model))
    return registry


@pytest.mark.parametrize(
    ("learner", "least_recall"),
    [(BoostedTrees(round_categories=True, n_levels=32), 0.8), (BoostedTrees(), 0.75)],
)
def test_held_out_predictions_are_published_and_beat_tenure_baseline(
    spark, medium_dir, workspace, learner, least_recall
):
    predictions_df = production.train_and_publish_predictions(
        spark, medium_dir, learner
    )
    usable_customers = read_usable_customers(medium_dir)
    result = to_pandas(predictions_df).merge(
        usable_customers, on=["customerid", "churn"], validate="one_to_one"
    )
    assert (
        len(result)
        == predictions_df.count()
        == pytest.approx(0.2 * len(usable_customers), rel=0.1)
    )
    assert roc_area(result.churn, result.churn_probability) > roc_area(
        result.churn, -result.tenure
    )
    assert (result.churn_prediction == (result.churn_probability >= 0.4)).all()
    assert result.churn_prediction[result.churn == 1].mean() > least_recall
    published_df = workspace.warehouse.read(PREDICTION_TABLE)
    assert_same_rows(
        published_df.toArrow(), predictions_df.drop("churn_probability").toArrow()
    )
    registry = ModelRegistry.of(workspace, PIPELINE_ROLE)
    assert registry.load(registry.serving_version()).n_real == len(
        usable_customers
    ) - len(result)


def test_first_scoring_run_saves_model_and_second_reuses_it(
    spark, awkward_dir, workspace
):
    scores = production.score_with_saved_model(spark, awkward_dir).toArrow()
    assert len(scores) == len(read_arrow_table(awkward_dir, "subscriber_bronze"))
    scored = scores.to_pandas().dropna(subset="churn_probability")
    assert len(scored) == len(
        read_usable_customers(awkward_dir, table="subscriber_bronze")
    )
    assert roc_area(scored.churn, scored.churn_probability) > 0.7
    assert_same_rows(
        production.score_with_saved_model(spark, awkward_dir).toArrow(), scores
    )
    assert ModelRegistry.of(workspace, BATCH_SCORING_ROLE).serving_version() == 1


def test_classes_are_balanced_exactly_with_duplicate_and_null_ids(spark, awkward_dir):
    cleaned_df = clean_records(read_table(spark, awkward_dir, "subscriber_bronze"))
    model = fit_production_model(cleaned_df, learner=BoostedTrees(n_trees=2))
    churned = (
        read_usable_customers(awkward_dir, table="subscriber_bronze").churn == "Yes"
    )
    assert (model.n_train, model.n_real) == (
        2 * churned.value_counts().max(),
        len(churned),
    )


def test_fractional_one_hot_values_from_smote_are_passed_to_estimator(balanced):
    train_df = BoostedTrees().table(balanced)
    assert not train_df.schema["features"].metadata["ml_attr"].get("attrs")
    estimator_input = train_df.select(
        vector_to_array(col("features")).alias("features")
    ).toArrow()
    assert_same_rows(
        estimator_input,
        balanced.rows.select(
            concat(balanced.one_hot(), "numbers").alias("features")
        ).toArrow(),
    )
    assert any(
        0 < value < 1
        for features in estimator_input["features"].to_pylist()
        for value in features[:-2]
    )


def test_quantisation_merges_rows_and_preserves_total_weight(balanced):
    weights = to_pandas(
        BoostedTrees(n_levels=2).table(balanced).select("weight")
    ).weight
    assert len(weights) < 0.9 * balanced.n_rows and weights.sum() == balanced.n_rows


@pytest.mark.parametrize("n_levels", [None, 32])
def test_category_rounding_prevents_splits_that_isolate_synthetic_rows(
    spark, balanced, tmp_path, n_levels
):
    model = ChurnModel.fit(
        BoostedTrees(n_trees=5, round_categories=True, n_levels=n_levels), balanced
    )
    model.save(spark, str(tmp_path))
    leaves = load_ensemble_leaves(
        spark, classifier_path(str(tmp_path)), model.classifier.treeWeights
    )
    one_hot_splits = [
        split
        for leaf in leaves
        for split in leaf.path
        if split.slot < model.encoder.first_slots["tenure"]
    ]
    assert one_hot_splits and np.allclose(
        [split.threshold for split in one_hot_splits], 0.5
    )


def test_loaded_model_scores_match_original(registry, quick_model, customers):
    loaded = registry.load(1)
    assert (loaded.encoder, loaded.fences, loaded.threshold) == (
        quick_model.encoder,
        quick_model.fences,
        0.4,
    )
    scored_df = loaded.score(customers)
    assert_same_rows(scored_df.toArrow(), quick_model.score(customers).toArrow())
    assert_same_rows(scored_df.select(customers.columns).toArrow(), customers.toArrow())


def test_failed_save_leaves_serving_model_unchanged(registry, quick_model, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_json", lambda *_: 1 / 0)
        registry.register(quick_model)
    with pytest.raises(ValueError, match="no complete version 2"):
        registry.promote(2)
    assert registry.load(registry.serving_version()).encoder == quick_model.encoder
    assert registry.register(quick_model) == 3


def test_retraining_records_metrics_for_both_models_and_serves_the_best(
    spark, small_dir, workspace
):
    result = to_pandas(
        production.retrain_and_promote_model(spark, small_dir)
    ).set_index("model_role")
    updates = (
        read_arrow_table(small_dir, "subscriber_updates")
        .to_pandas()
        .dropna(subset="customerid")
    )
    latest = updates.sort_values(["changed_at", "update_id"]).drop_duplicates(
        "customerid", keep="last"
    )
    n_fresh = (
        ~latest.is_delete
        & np.isfinite(latest.tenure)
        & np.isfinite(latest.monthlycharges)
    ).sum()
    assert (
        set(result.n_fresh)
        == {n_fresh}
        == {result.n_train["candidate"] + result.n_test["candidate"]}
    )
    assert result.n_train["incumbent"] == len(read_usable_customers(small_dir))
    assert result.index[result.serving].tolist() == [result.roc_area.idxmax()]

    registry = ModelRegistry.of(workspace, RETRAINING_ROLE)
    auc_scores = [registry.measures(version)["roc_area"] for version in (1, 2)]
    assert auc_scores == result.roc_area[["incumbent", "candidate"]].tolist()
    assert registry.measures(registry.serving_version())["roc_area"] == max(auc_scores)


def test_candidate_is_promoted_only_if_strictly_better(
    spark, small_dir, workspace, few_trees
):
    registry = ModelRegistry.of(workspace, RETRAINING_ROLE)
    flipped_labels_df = read_table(spark, small_dir, "subscriber_silver").withColumn(
        "churn", 1 - col("churn")
    )
    registry.promote(
        registry.register(
            ChurnModel.fit(BoostedTrees(n_trees=2), TrainingSet.of(flipped_labels_df))
        )
    )
    for expected_role in ("candidate", "incumbent"):
        assert (
            production.retrain_and_promote_model(spark, small_dir)
            .where("serving")
            .first()
            .model_role
            == expected_role
        )
        assert registry.serving_version() == 2


def test_jobs_sharing_a_registry_keep_separate_training_recipes(
    spark, small_dir, workspace, few_trees
):
    scores = production.score_with_saved_model(spark, small_dir).toArrow()
    retrained = to_pandas(
        production.retrain_and_promote_model(spark, small_dir)
    ).set_index("model_role")
    assert retrained.n_train["incumbent"] == len(read_usable_customers(small_dir))
    stream_score_updates(spark, small_dir)
    assert_same_rows(
        production.score_with_saved_model(spark, small_dir).toArrow(), scores
    )

    registries = [
        ModelRegistry.of(workspace, role)
        for role in (BATCH_SCORING_ROLE, RETRAINING_ROLE, STREAM_SCORING_ROLE)
    ]
    assert all(
        registry.load(registry.serving_version()).recipe == registry.role.recipe
        for registry in registries
    )
    with pytest.raises(ValueError, match="batch_scoring needs"):
        registries[0].promote(registries[1].serving_version())


def test_each_refresh_promotes_new_version_unless_save_fails(
    spark, awkward_dir, registry, few_trees, monkeypatch
):
    def refresh():
        return (
            production.refresh_serving_model(spark, awkward_dir)
            .select("model_version")
            .distinct()
            .collect()
        )

    refresh_registry = ModelRegistry(spark, registry.path, REFRESH_ROLE)
    assert refresh() == [(2,)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "create_json", lambda *_: 1 / 0)
        refresh()
    assert refresh_registry.serving_version() == 2
    assert refresh() == [(4,)]
    assert (refresh_registry.serving_version(), registry.serving_version()) == (4, 1)


def reference_shapley_values(vector, leaves, encoder, feature_names):
    columns = [encoder.column_of(slot) for slot in range(encoder.n_slots)]

    def evaluate_coalition(coalition):
        def get_branch_weight(split):
            in_coalition = columns[split.slot] in coalition
            return (
                (vector[split.slot] <= split.threshold) == split.at_most
                if in_coalition
                else split.share
            )

        return sum(
            2 * leaf.value * math.prod(map(get_branch_weight, leaf.path))
            for leaf in leaves
        )

    n = len(feature_names)
    coalition_values = {
        frozenset(coalition): evaluate_coalition(coalition)
        for size in range(n + 1)
        for coalition in itertools.combinations(feature_names, size)
    }
    return [
        sum(
            (coalition_values[coalition | {feature}] - value_without_feature)
            / (n * math.comb(n - 1, len(coalition)))
            for coalition, value_without_feature in coalition_values.items()
            if feature not in coalition
        )
        for feature in feature_names
    ]


def test_contributions_match_shapley_values_and_are_additive(
    spark, registry, quick_model, customers, balanced
):
    path = registry.version_path(1)
    explained = to_pandas(
        with_contributions(quick_model.score(customers), quick_model, path)
    ).set_index("customerid")
    shap_values = explained.contributions.map(
        lambda contributions: [entry["contribution"] for entry in contributions]
    )
    train_probabilities = to_pandas(
        add_probability(
            quick_model.classifier, build_training_table(balanced), "p"
        ).select("p")
    ).p
    log_odds, train_log_odds = (
        np.log(p / (1 - p)) for p in (explained.churn_probability, train_probabilities)
    )
    assert np.allclose(shap_values.map(sum), log_odds - train_log_odds.mean())

    leaves = load_ensemble_leaves(
        spark, classifier_path(path), quick_model.classifier.treeWeights
    )
    vectors_df = quick_model.vectors(customers).where("usable")
    for customer_id, vector in vectors_df.select(
        "customer.customerid", vector_to_array(col("features"))
    ).take(5):
        expected = reference_shapley_values(
            vector, leaves, quick_model.encoder, PRODUCTION_FEATURES.names
        )
        assert shap_values[customer_id] == pytest.approx(expected, abs=1e-9)


def test_shap_uses_at_most_one_lookup_table_per_tree(spark, registry, quick_model):
    leaves = load_ensemble_leaves(
        spark,
        classifier_path(registry.version_path(1)),
        quick_model.classifier.treeWeights,
    )
    attribute_by_slot = {split.slot: 0 for leaf in leaves for split in leaf.path}
    assert len(
        list(explain._build_merged_shap_tables(leaves, attribute_by_slot, 1))
    ) <= len(quick_model.classifier.trees)


def test_contributions_are_independent_of_shap_table_merging(
    registry, quick_model, customers, monkeypatch
):
    def compute_contributions(max_splits):
        monkeypatch.setattr(explain, "_MAX_TESTS_PER_TABLE", max_splits)
        explained_df = with_contributions(
            customers, quick_model, registry.version_path(1)
        )
        return np.stack(
            to_pandas(
                explained_df.orderBy("customerid").select("contributions.contribution")
            ).contribution
        )

    assert np.allclose(
        compute_contributions(0), compute_contributions(12), rtol=0, atol=1e-12
    )


def test_only_flagged_records_are_deduplicated_by_customer(
    spark, awkward_dir, registry, monkeypatch
):
    captured_inputs = []
    original_newest = explain.newest
    monkeypatch.setattr(
        explain,
        "newest",
        lambda df, *args: captured_inputs.append(to_pandas(df))
        or original_newest(df, *args),
    )
    production.explain_boosted_predictions(spark, awkward_dir)
    assert set(captured_inputs[0].churn_prediction) == {1}


def test_every_flagged_customer_gets_ranked_reasons(spark, awkward_dir, registry):
    reasons = to_pandas(
        production.explain_boosted_predictions(spark, awkward_dir)
    ).sort_values("reason_rank")
    scores = to_pandas(production.score_with_saved_model(spark, awkward_dir))
    max_probability = scores.groupby("customerid").churn_probability.max()
    assert (
        reasons.groupby("customerid")
        .churn_probability.max()
        .equals(max_probability[max_probability >= 0.4])
    )
    for _, customer_reasons in reasons.groupby("customerid"):
        assert (
            customer_reasons.reason_rank.tolist() == [1, 2, 3][: len(customer_reasons)]
        )
        assert (
            customer_reasons.contribution.is_monotonic_decreasing
            and customer_reasons.contribution.min() > 0
        )
    assert reasons[reasons.reason_rank == 1].value_counts(
        ["attribute", "value"]
    ).idxmax() == ("contract", "Monthly")


def test_dense_scoring_avoids_per_category_vectors_and_matches_sparse_scoring_exactly(
    quick_model, customers, monkeypatch
):
    dense_scored_df = quick_model.score(customers).orderBy("customerid")
    # Expect three UDF calls: build the feature vector, run the model and extract the probability.
    assert get_physical_plan(dense_scored_df).count("UDF(") == 3
    monkeypatch.setattr("keepline.learning.features._MAX_DENSE_SLOTS", 0)
    sparse_scored_df = quick_model.score(customers).orderBy("customerid")
    assert to_pandas(dense_scored_df).churn_probability.equals(
        to_pandas(sparse_scored_df).churn_probability
    )


@pytest.mark.parametrize("n_reasons", [3, 20])
def test_reasons_are_top_positive_contributions_ranked_without_higher_order_functions(
    registry, quick_model, customers, n_reasons
):
    path = registry.version_path(1)
    reasons_df = explain.get_top_churn_reasons(customers, quick_model, path, n_reasons)
    assert "lambdafunction" not in get_physical_plan(reasons_df)
    expected = [
        (row.customerid, row.churn_probability, rank, attribute, value, contribution)
        for row in with_contributions(
            quick_model.score(customers), quick_model, path
        ).collect()
        for rank, (contribution, attribute, value) in enumerate(
            sorted(row.contributions, reverse=True), 1
        )
        if row.churn_prediction == 1 and rank <= n_reasons and contribution > 1e-12
    ]
    assert expected and sorted(reasons_df.collect()) == sorted(expected)
