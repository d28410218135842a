"""A fitted churn model bundled with the preprocessing needed to score cleaned customer records."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import get_args

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from keepline.functions.numbers import finite_or_null, apply_threshold
from keepline.learning.features import PRODUCTION_FEATURES, Encoder
from keepline.learning.learners import BoostedTrees, Learner
from keepline.learning.training_set import TrainingSet
from keepline.operators.outliers import Fences, cap_outliers, compute_exact_fences
from keepline.operators.sampling import with_row_key
from keepline.policy import CHURN_THRESHOLD
from keepline.runtime import checkpoint, create_local_dataframe
from keepline.sources import files

Classifier = (
    GBTClassificationModel | LogisticRegressionModel | RandomForestClassificationModel
)

_CLASSIFIERS_BY_NAME = {
    model_cls.__name__: model_cls for model_cls in get_args(Classifier)
}


def add_probability(
    classifier: Classifier, features_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the churn probability predicted from each row's ``features``."""
    output_params = {
        classifier.probabilityCol: output_col,
        classifier.rawPredictionCol: "",
        classifier.predictionCol: "",
    }
    return classifier.transform(features_df, output_params).withColumn(
        output_col, vector_to_array(col(output_col))[1]
    )


@dataclass(frozen=True)
class Recipe:
    """Preprocessing applied to the training data, which determines how to interpret probabilities at a given threshold."""

    capped: bool
    balancing: str


PRODUCTION_RECIPE = Recipe(capped=True, balancing="smote")


@dataclass(frozen=True)
class ChurnModel:
    """A fitted encoder and classifier. ``n_train`` counts all training rows; ``n_real`` excludes synthetic rows."""

    encoder: Encoder
    classifier: Classifier
    recipe: Recipe
    n_train: int
    n_real: int
    fences: Mapping[str, Fences]
    threshold: float = CHURN_THRESHOLD

    @classmethod
    def fit(
        cls,
        learner: Learner,
        training_set: TrainingSet,
        fences: Mapping[str, Fences] | None = None,
    ) -> "ChurnModel":
        """Fit a model with ``learner``. Pass the outlier ``fences`` used to cap the training data, if any."""
        return cls.of(learner.fit(training_set), training_set, fences)

    @classmethod
    def of(
        cls,
        classifier: Classifier,
        training_set: TrainingSet,
        fences: Mapping[str, Fences] | None = None,
    ) -> "ChurnModel":
        """Create a model from a classifier already fitted on ``training_set``."""
        recipe = Recipe(bool(fences), training_set.balancing)
        n_real = training_set.n_rows - training_set.n_synthetic
        return cls(
            training_set.encoder,
            classifier,
            recipe,
            training_set.n_rows,
            n_real,
            fences or {},
        )

    def vectors(self, customers_df: DataFrame) -> DataFrame:
        """Return each input row as a ``customer`` struct with its ``usable`` flag, compact encoding and ``features``."""
        columns = self.encoder.columns
        input_df = customers_df.select(
            struct("*").alias("customer"),
            columns.usable().alias("usable"),
            *columns.categories,
            *(
                coalesce(finite_or_null(col(name)), lit(0.0)).alias(name)
                for name in columns.numbers
            ),
        )
        encoded_df = self.encoder.encode(cap_outliers(input_df, self.fences)).select(
            "customer", "usable", "codes", "numbers"
        )
        # A linear model reads only the active slots, whereas trees would search a sparse vector at every split.
        if isinstance(self.classifier, LogisticRegressionModel):
            return self.encoder.with_features(encoded_df)
        return self.encoder.with_passing_features(encoded_df)

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and ``churn_prediction``. Both are null if any numeric feature is not finite.

        Scoring is a projection, so it also works on streaming DataFrames.
        """
        scored_df = add_probability(
            self.classifier, self.vectors(customers_df), "probability"
        )
        return scored_df.select(
            "customer.*",
            when(col("usable"), col("probability")).alias("churn_probability"),
        ).withColumn(
            "churn_prediction",
            apply_threshold(col("churn_probability"), self.threshold),
        )

    def slot_weights(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` (linear coefficient or tree feature importance) for each ``column_name`` and ``value``."""
        is_linear = isinstance(self.classifier, LogisticRegressionModel)
        weights = (
            self.classifier.coefficients
            if is_linear
            else self.classifier.featureImportances
        )
        weights_df = create_local_dataframe(
            spark, enumerate(weights.toArray().tolist()), "slot int, weight double"
        )
        return self.encoder.slots().join(weights_df, "slot").drop("slot")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Metadata is written last, so a partially written model cannot be loaded."""
        self.classifier.write().save(classifier_path(path))
        self.encoder.save(f"{path}/encoder")
        metadata = {
            "classifier": type(self.classifier).__name__,
            "recipe": asdict(self.recipe),
            "n_train": self.n_train,
            "n_real": self.n_real,
            "fences": {name: asdict(fences) for name, fences in self.fences.items()},
            "threshold": self.threshold,
        }
        files.create_json(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        metadata = files.read_json(spark, f"{path}/model.json")
        return cls(
            Encoder.load(spark, f"{path}/encoder"),
            _CLASSIFIERS_BY_NAME[metadata["classifier"]].load(classifier_path(path)),
            Recipe(**metadata["recipe"]),
            metadata["n_train"],
            metadata["n_real"],
            {
                name: Fences(**quartiles)
                for name, quartiles in metadata["fences"].items()
            },
            metadata["threshold"],
        )


def load_recipe(spark: SparkSession, model_path: str) -> Recipe:
    return Recipe(**files.read_json(spark, f"{model_path}/model.json")["recipe"])


def classifier_path(model_path: str) -> str:
    """Return the path to a saved model's Spark ML classifier."""
    return f"{model_path}/classifier"


def fit_production_model(
    customers_df: DataFrame,
    fences: Mapping[str, Fences] | None = None,
    key: str | None = None,
    learner: BoostedTrees = BoostedTrees(),
) -> ChurnModel:
    """Cap outliers, encode, oversample with SMOTE and fit boosted trees. By default, ``fences`` are computed from the input.

    ``key`` names a unique, non-null string column. If omitted, a row key is generated first.
    """
    valid_df = customers_df.filter(PRODUCTION_FEATURES.usable())
    if key is None:
        key = "row_key"
        valid_df = checkpoint(
            with_row_key(valid_df.select(*PRODUCTION_FEATURES.names, "churn"), key)
        )
    fences = fences or compute_exact_fences(valid_df, PRODUCTION_FEATURES.numbers)
    balanced_set = TrainingSet.of(cap_outliers(valid_df, fences), key=key).oversampled()
    return ChurnModel.fit(learner, balanced_set, fences)
