"""Encoded training data, with class balancing by class weights or SMOTE."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    struct,
    when,
    zip_with,
)

from keepline.functions.draws import random_int_by_key, random_uniform_by_key
from keepline.learning.features import PRODUCTION_FEATURES, Encoder, FeatureColumns
from keepline.learning.neighbours import find_nearest_neighbours
from keepline.operators.sampling import with_exact_sample_flag
from keepline.policy import N_NEIGHBOURS
from keepline.runtime import checkpoint


def _interpolate(start: Column | str, end: Column | str) -> Column:
    return zip_with(start, end, lambda x, y: x + col("gap") * (y - x))


@dataclass(frozen=True)
class TrainingSet:
    """Rows of ``id``, ``churn``, ``weight`` and the encoded ``codes`` and ``numbers``, plus the class sizes.

    A synthetic row has a ``copy_no`` above 0 and is interpolated from row ``id`` towards ``neighbour_id``
    by the fraction ``gap``. Its ``numbers`` are already interpolated; ``other_codes`` holds the
    neighbour's category codes when they differ from its own.
    """

    encoder: Encoder
    rows: DataFrame
    class_sizes: tuple[int, int]
    balancing: str = "none"
    n_synthetic: int = 0

    @classmethod
    def of(
        cls,
        customers_df: DataFrame,
        columns: FeatureColumns = PRODUCTION_FEATURES,
        fit_encoder: Callable[
            [DataFrame, FeatureColumns], Encoder
        ] = Encoder.standardising,
        key: str = "customerid",
    ) -> "TrainingSet":
        """Fit an encoder on the valid customers and encode them. ``key`` must be unique."""
        valid_df = customers_df.filter(columns.usable())
        encoder = fit_encoder(valid_df, columns)
        encoded_df = checkpoint(
            encoder.encode(valid_df).select(
                col(key).alias("id"), "churn", "codes", "numbers"
            )
        )
        class_sizes = encoded_df.agg(
            count_if(col("churn") == 0), count_if(col("churn") == 1)
        ).first()
        default_columns = {
            "weight": lit(1.0),
            "copy_no": lit(0),
            "neighbour_id": lit(None).cast("string"),
            "gap": lit(None).cast("double"),
            "other_codes": lit(None).cast("array<int>"),
        }
        return cls(encoder, encoded_df.withColumns(default_columns), tuple(class_sizes))

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes)

    @property
    def minority(self) -> DataFrame:
        """The minority class rows, or the churners if the classes are the same size."""
        return self.rows.filter(
            col("churn") == int(self.class_sizes[1] <= self.class_sizes[0])
        )

    def one_hot(self, off: float = 0.0) -> Column:
        """One-hot encode the categories, interpolating where a synthetic row's source rows differ."""
        base = self.encoder.one_hot("codes", off)
        neighbour = self.encoder.one_hot("other_codes", off)
        return when(col("other_codes").isNull(), base).otherwise(
            _interpolate(base, neighbour)
        )

    def with_features(
        self, df: DataFrame, level_fn: Callable[[Column, Column], Column] | None = None
    ) -> DataFrame:
        """Add sparse ``features``, including interpolated categories, to rows of this set; see ``Encoder.blended``."""
        blend = (
            self.encoder.blended(col("other_codes"), col("gap"), level_fn)
            if self.n_synthetic
            else None
        )
        return self.encoder.with_features(df, blend)

    def with_whole_categories(self) -> "TrainingSet":
        """Return a copy in which each synthetic row takes the categories of its nearer source row."""
        nearest_codes = coalesce(when(col("gap") > 0.5, col("other_codes")), "codes")
        rounded_df = self.rows.withColumns(
            {"codes": nearest_codes, "other_codes": lit(None).cast("array<int>")}
        )
        return replace(self, rows=rounded_df)

    def minority_neighbours(self, k: int = N_NEIGHBOURS) -> DataFrame:
        """Return the ``k`` nearest ``neighbours`` of each minority ``id`` within the minority class."""
        return find_nearest_neighbours(self.minority, "id", len(self.encoder.widths), k)

    def class_weighted(self) -> "TrainingSet":
        """Return a copy weighted so that both classes have the same total weight."""
        class_size = lit(list(self.class_sizes))[col("churn")]
        weighted_df = self.rows.withColumn("weight", self.n_rows / (2.0 * class_size))
        return replace(self, rows=weighted_df, balancing="class_weights")

    def oversampled(self, k: int = N_NEIGHBOURS) -> "TrainingSet":
        """SMOTE (Chawla et al., 2002): add synthetic minority rows until the class sizes are exactly equal.

        A minority class with fewer than two rows has no neighbours and is left unchanged.
        """
        n_minority, n_majority = sorted(self.class_sizes)
        balanced = replace(self, balancing="smote")
        if n_minority < 2 or n_minority == n_majority:
            return balanced
        copies_per_row, remainder = divmod(n_majority - n_minority, n_minority)
        base_df = (
            with_exact_sample_flag(self.minority, "id", remainder, "extra copy")
            .withColumn("n_copies", copies_per_row + col("drawn").cast("int"))
            .filter(col("n_copies") > 0)
            .join(self.minority_neighbours(k), "id")
        )
        neighbour = get(
            "neighbours",
            random_int_by_key("neighbour", size("neighbours"), "id", "copy_no"),
        )
        copies_df = base_df.withColumn(
            "copy_no", explode(sequence(lit(1), "n_copies"))
        ).withColumns(
            {
                "neighbour_id": neighbour.neighbour_id,
                "gap": random_uniform_by_key("gap", "id", "copy_no"),
                # Exact duplicates share a few neighbours. Look up their own, identical features to avoid join skew.
                "source_id": when(
                    neighbour.distance > 0, neighbour.neighbour_id
                ).otherwise(col("id")),
            }
        )
        lookup_df = self.minority.select(
            col("id").alias("source_id"), struct("codes", "numbers").alias("other")
        )
        synthetic_df = copies_df.join(lookup_df, "source_id").withColumns(
            {
                "numbers": _interpolate("numbers", "other.numbers"),
                "other_codes": when(
                    col("other.codes") != col("codes"), col("other.codes")
                ),
            }
        )
        combined_df = self.rows.unionByName(
            checkpoint(synthetic_df.select(self.rows.columns))
        )
        return replace(
            balanced,
            rows=combined_df,
            class_sizes=(n_majority, n_majority),
            n_synthetic=n_majority - n_minority,
        )
