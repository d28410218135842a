"""Tests for the model experiments, using exact optima where available and held-out customers otherwise."""

import numpy as np
import pandas as pd
import pytest
from keepline.learning.learners import (
    BoostedTrees,
    RandomForest,
    LogisticLearner,
    NoTrainingRowsError,
)
from keepline.learning.model import ChurnModel
from keepline.learning.training_set import TrainingSet
from keepline.learning.tuning import cross_validate, truncate_ensemble
from keepline.plans.preparation.jobs import random_train_test_split
from keepline.sources.tables import read_table
from tests.support import to_pandas, roc_area, read_usable_customers


@pytest.fixture(scope="module")
def test_ids(spark, medium_dir):
    return set(
        to_pandas(
            random_train_test_split(spark, medium_dir).where("split = 'test'")
        ).customerid
    )


@pytest.fixture(scope="module")
def held_out(medium_dir, test_ids):
    customers = read_usable_customers(medium_dir)
    return customers[customers.customerid.isin(test_ids)]


def tenure_baseline_auc(customers):
    return roc_area(customers.churn, -customers.tenure)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def regularised_log_loss(features, labels, weights):
    margin = features @ weights[:-1] + weights[-1]
    return (np.logaddexp(0, margin) - labels * margin).sum() + (
        weights[:-1] ** 2
    ).sum() / 2


def fit_logistic_newton(features, labels):
    """Minimise ``regularised_log_loss`` with Newton's method and return the coefficients, then the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        probability = sigmoid(design @ weights)
        hessian = (design.T * (probability * (1 - probability))) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probability - labels) + penalty @ weights
        )
    return weights


def gini_after_best_split(customers, feature, columns):
    counts = customers.groupby(feature).churn.agg(["size", "sum"])
    n_left, left_churned = (
        (counts.cumsum() if feature in columns.numbers else counts).to_numpy().T
    )
    n_right = np.maximum(len(customers) - n_left, 1)
    right_churned = customers.churn.sum() - left_churned
    return (
        2
        * (
            left_churned * (1 - left_churned / n_left)
            + right_churned * (1 - right_churned / n_right)
        )
    ).min() / len(customers)


def test_cross_validation_scores_each_customer_once_and_selects_best_params(
    spark, medium_dir
):
    customers = read_usable_customers(medium_dir)
    result = to_pandas(
        cross_validate(
            read_table(spark, medium_dir, "subscriber_silver"), (1, 3), (1, 10)
        )
    )
    assert len(result) == 4 and set(result.n_scored) == {len(customers)}
    assert np.allclose(
        np.stack(result.fold_roc_areas).mean(axis=1), result.mean_roc_area
    )
    assert result[result.is_best][["max_depth", "n_trees"]].values.tolist() == [[3, 10]]
    assert (
        result.mean_roc_area[result.is_best].item()
        == result.mean_roc_area.max()
        > tenure_baseline_auc(customers)
    )


def test_truncated_ensemble_matches_ensemble_trained_with_fewer_trees(spark, small_dir):
    customers = read_table(spark, small_dir, "subscriber_silver")
    training_set = TrainingSet.of(customers)
    small_model = ChurnModel.fit(BoostedTrees(n_trees=3), training_set)
    truncated_model = ChurnModel.of(
        truncate_ensemble(spark, BoostedTrees(n_trees=6).fit(training_set), 3),
        training_set,
    )
    scores = [
        to_pandas(model.score(customers)).churn_probability
        for model in (small_model, truncated_model)
    ]
    assert np.allclose(*scores, equal_nan=True)


@pytest.mark.parametrize(
    "learner", [BoostedTrees(n_trees=2), RandomForest(n_trees=2), LogisticLearner()]
)
def test_training_accepts_single_class_and_rejects_empty_input(
    spark, small_dir, learner
):
    customers = read_table(spark, small_dir, "subscriber_silver")
    model = ChurnModel.fit(
        learner,
        TrainingSet.of(customers.where("churn = 0")).oversampled().class_weighted(),
    )
    assert to_pandas(model.score(customers)).churn_prediction.max() == 0
    with pytest.raises(NoTrainingRowsError):
        learner.fit(TrainingSet.of(customers.limit(0)))
