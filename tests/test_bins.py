"""Test that trees trained on cells (aggregated binned rows) match row-level training, using synthetic customers."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, count, lit, spark_partition_id

from keepline.learning import learners
from keepline.learning.features import PRODUCTION_FEATURES, FeatureColumns
from keepline.learning.learners import BoostedTrees, RandomForest, build_training_table
from keepline.learning.model import ChurnModel
from keepline.learning.training_set import TrainingSet
from keepline.learning.tuning import cross_validate
from keepline.runtime import create_local_dataframe
from tests.support import to_pandas

COLUMNS = FeatureColumns(("contract", "region"), ("tenure", "monthlycharges"))


@pytest.fixture(autouse=True)
def cells_at_any_size(monkeypatch):
    monkeypatch.setattr(learners, "_MIN_ROWS_FOR_CELLS", 0)


def make_customers(spark, n_rows, seed=1, n_regions=12):
    rng = np.random.default_rng(seed)
    contract = rng.integers(0, 4, n_rows)
    region = rng.integers(0, n_regions, n_rows)
    tenure = rng.integers(0, 72, n_rows)
    charges = rng.normal(60, 20, n_rows)
    churn = (
        rng.random(n_rows)
        < 0.2 * (contract == 1) + 0.3 * (region == 3) - tenure / 300 + charges / 250
    )
    columns = (
        np.arange(n_rows).astype(str),
        contract.astype(str),
        region.astype(str),
        tenure,
        charges,
        churn.astype(int),
    )
    schema = "customerid string, contract string, region string, tenure int, monthlycharges double, churn int"
    return create_local_dataframe(
        spark, zip(*(column.tolist() for column in columns), strict=True), schema
    ).checkpoint()


@pytest.mark.parametrize(
    "balance", [TrainingSet.oversampled, TrainingSet.class_weighted]
)
def test_boosting_on_cells_matches_row_level_model(spark, balance):
    training_set = balance(TrainingSet.of(make_customers(spark, 3000), COLUMNS))
    learner = BoostedTrees(n_trees=8)
    reference_model = ChurnModel.of(
        learner.estimator().fit(build_training_table(training_set)), training_set
    )
    test_df = make_customers(spark, 2000, seed=2)
    actual, expected = (
        to_pandas(model.score(test_df))
        for model in (ChurnModel.fit(learner, training_set), reference_model)
    )
    assert np.allclose(
        actual.churn_probability, expected.churn_probability, rtol=0, atol=1e-9
    )


def test_boosting_aggregates_rows_into_cells_and_preserves_total_weight(spark):
    cells_df, _ = BoostedTrees().prepare(
        TrainingSet.of(make_customers(spark, 40_000, n_regions=1), COLUMNS)
    )
    weights = to_pandas(cells_df.select("weight")).weight
    assert weights.sum() == 40_000 and len(weights) < 9000


def test_cross_validation_trains_each_fold_on_cells_and_scores_all_rows(
    spark, monkeypatch
):
    train_sizes, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda estimator, df: train_sizes.append(df.count())
        or original_fit(estimator, df),
    )
    constant_columns = {
        name: lit("a") for name in PRODUCTION_FEATURES.categories if name != "contract"
    }
    metrics = cross_validate(
        make_customers(spark, 30_000).withColumns(constant_columns), [2], [2], n_folds=2
    ).first()
    assert metrics.n_scored == 30_000 and metrics.mean_roc_area > 0.6
    assert len(train_sizes) == 2 and max(train_sizes) < 9000


def test_partition_size_stays_bounded_as_cell_count_grows(spark, monkeypatch):
    monkeypatch.setattr(learners, "_MAX_TASK_CELLS", 300)
    cells_df, _ = BoostedTrees().prepare(
        TrainingSet.of(make_customers(spark, 3000), COLUMNS)
    )
    assert (
        to_pandas(cells_df.groupBy(spark_partition_id()).count())["count"].max() < 400
    )


def test_partition_size_stays_bounded_with_high_cardinality_categories(spark):
    training_set = TrainingSet.of(
        make_customers(spark, 12_000, n_regions=2000), COLUMNS
    )
    train_df, _ = BoostedTrees().prepare(training_set)
    partition_stats = to_pandas(
        train_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.sum("weight").alias("weight")
        )
    )
    assert (
        partition_stats.n.max() * training_set.encoder.n_slots < 7_000_000
        and partition_stats.weight.sum() == 12_000
    )


def test_forest_trains_each_tree_on_cells_with_bootstrap_weights(spark, monkeypatch):
    sample_weights = []
    original_fit = RandomForestClassifier.fit

    def fit_spy(estimator, df):
        sample_weights.append(to_pandas(df.select(estimator.getWeightCol())).iloc[:, 0])
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    forest = RandomForest(n_trees=5, max_depth=3).fit(
        TrainingSet.of(make_customers(spark, 40_000, n_regions=1), COLUMNS)
    )
    assert (
        max(map(len, sample_weights)) < 11_000
        and len(sample_weights) == len(forest.trees) == 5
    )
    assert np.sum(sample_weights, axis=1) == pytest.approx(40_000, abs=800)
    assert np.var(sample_weights, axis=0, ddof=1).sum() == pytest.approx(
        40_000, rel=0.06
    )


def test_tree_without_bootstrap_matches_row_level_tree(spark, monkeypatch):
    monkeypatch.setattr(learners, "_MIN_ROWS_PER_CELL", 0)
    monkeypatch.setattr(
        learners, "_bootstrap_draws", lambda n_trees: array_repeat("n_rows", n_trees)
    )
    training_set = TrainingSet.of(make_customers(spark, 3000), COLUMNS).oversampled()
    reference_model = RandomForestClassifier(
        numTrees=1, bootstrap=False, maxDepth=4
    ).fit(build_training_table(training_set))
    models = ChurnModel.fit(
        RandomForest(n_trees=1, max_depth=4), training_set
    ), ChurnModel.of(reference_model, training_set)
    test_df = make_customers(spark, 2000, seed=2)
    actual, expected = (to_pandas(model.score(test_df)) for model in models)
    assert np.allclose(
        actual.churn_probability, expected.churn_probability, rtol=0, atol=1e-9
    )
