"""Jobs that expose each preprocessing step from cleaned customer data to model input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, posexplode, when

from keepline.learning.features import (
    EXPERIMENT_FEATURES,
    PRODUCTION_FEATURES,
    Encoder,
    index_by_frequency,
    describe_vector_layouts,
)
from keepline.learning.training_set import TrainingSet
from keepline.operators import sampling
from keepline.operators.cleaning import clean_records
from keepline.sources.tables import read_table


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_silver")


def _read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_table(spark, data_dir, "subscriber_bronze"))


def _label_train_test_split(customers: DataFrame, in_holdout: Column) -> DataFrame:
    return customers.select(
        "customerid",
        "churn",
        when(in_holdout, "test").otherwise("train").alias("split"),
    )


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to ``test`` with probability 0.2, deterministically and regardless of partitioning.

    The model experiments and the training job use this same holdout set, so their metrics are
    comparable.
    """
    return _label_train_test_split(
        _read_customers(spark, data_dir), sampling.is_held_out()
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of each churn class to ``test``, so that both splits have the same churn rate.

    The test size is rounded up, and the assignment is independent of row order and file layout.
    """
    labels = _read_customers(spark, data_dir).select("customerid", "churn")
    return _label_train_test_split(
        sampling.stratified_hold_out(labels, "customerid", "churn"), col("held_out")
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance and compute the class weights or extra rows needed to correct it.

    One row per churn class. ``weight`` gives both classes the same total weight; ``n_to_add`` is the
    number of rows that oversampling must generate.
    """
    return sampling.compute_class_balance(_read_customers(spark, data_dir))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class customer's exact five nearest neighbours in that class, using production features.

    Oversampling interpolates between these pairs. Distances are Euclidean over the standardised numeric
    and one-hot categorical features; customers without finite numeric features are excluded.
    """
    neighbours = TrainingSet.of(_read_customers(spark, data_dir)).minority_neighbours()
    return neighbours.select(
        "id", posexplode("neighbours").alias("index", "neighbour")
    ).select(
        col("id").alias("customerid"),
        (col("index") + 1).alias("neighbour_rank"),
        "neighbour.*",
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes 1:1 with SMOTE, recording the two source customers of each synthetic row.

    ``features`` holds the standardised tenure and monthly charges, followed by the one-hot features.
    """
    balanced = TrainingSet.of(_read_customers(spark, data_dir)).oversampled()
    features = concat("numbers", balanced.one_hot()).alias("features")
    return balanced.rows.select(
        col("id").alias("customerid"),
        "copy_no",
        "churn",
        "neighbour_id",
        "gap",
        features,
    )


def choose_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features of the production and experiment models with their positions in the feature vector.

    Features are selected by column type and an exclusion list. A categorical feature takes one slot per
    observed value, and a numeric feature takes one slot.
    """
    return describe_vector_layouts(
        _read_customers(spark, data_dir),
        {"production": PRODUCTION_FEATURES, "experiment": EXPERIMENT_FEATURES},
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the raw records' categorical columns by value frequency in the cleaned customer table.

    The most frequent value gets index 0. No raw records are dropped: nulls and values unseen in
    training share the last index.
    """
    indexed = index_by_frequency(
        _read_customers(spark, data_dir),
        _read_cleaned_records(spark, data_dir),
        EXPERIMENT_FEATURES.categories,
    )
    return indexed.select(
        "customerid", *(f"{name}_index" for name in EXPERIMENT_FEATURES.categories)
    )


def encode_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode usable raw records as production feature vectors, fitting the encoder on cleaned customers only.

    Each vector holds the one-hot features (all 0 for a null or unseen value), followed by the
    standardised tenure and monthly charges.
    """
    encoder = Encoder.standardising(
        _read_customers(spark, data_dir).filter(PRODUCTION_FEATURES.usable()),
        PRODUCTION_FEATURES,
    )
    encoded = encoder.encode(
        _read_cleaned_records(spark, data_dir).filter(PRODUCTION_FEATURES.usable())
    )
    return encoded.select("customerid", encoder.vector().alias("features"))


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode usable customers as experiment feature vectors, scaled to unit variance without centring.

    Each vector holds the one-hot features (most frequent value first), followed by both charge columns.
    Scaling makes the coefficients of a linear model comparable.
    """
    usable = _read_customers(spark, data_dir).filter(EXPERIMENT_FEATURES.usable())
    encoder = Encoder.unit_variance(usable, EXPERIMENT_FEATURES)
    return encoder.encode(usable).select(
        "customerid", "churn", encoder.vector().alias("features")
    )
