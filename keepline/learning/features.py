"""Feature selection, encoding and vector assembly.

Rows are first converted to a compact encoding: ``codes`` holds the category indices (-1 for null
and unseen values) and ``numbers`` holds the scaled numeric features. Rows are searched, shuffled and stored
in this encoding, and are expanded to sparse one-hot vectors only when passed to a model.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.ml import Pipeline
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_insert,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    stddev_pop,
    stddev_samp,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructType,
)

from keepline.functions.numbers import is_finite
from keepline.operators.lookups import ValueMap
from keepline.operators.ordered import position, scan_groups
from keepline.operators.profiling import value_counts
from keepline.operators.reshape import aggregate_to_rows
from keepline.runtime import checkpoint, create_local_dataframe, run_concurrently
from keepline.schemas import SILVER_SCHEMA, columns_of_type
from keepline.sources import files

_FREQUENCY_DESC_ORDER = ("rarity", "value")
_VOCABULARY_SCHEMA = "column_name string, value string, mapped int, rarity bigint"
# Up to this size, building a dense vector is cheaper than assembling a sparse one from per-column vectors.
_MAX_DENSE_SLOTS = 256


@dataclass(frozen=True)
class FeatureColumns:
    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @classmethod
    def choose(
        cls,
        schema: StructType,
        excluded: Sequence[str] = (),
        number_type: type[DataType] = NumericType,
    ) -> "FeatureColumns":
        """Select the schema's string and numeric columns, omitting the key, the label and ``excluded``."""
        excluded = ("customerid", "churn", *excluded)
        return cls(
            columns_of_type(schema, StringType, excluded),
            columns_of_type(schema, number_type, excluded),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.categories + self.numbers

    def usable(self) -> Column:
        """Return a predicate for rows valid for training or scoring: all numeric features must be finite."""
        return reduce(and_, (is_finite(col(name)) for name in self.numbers))


# The production model and the first experiment each exclude their own set of columns.
PRODUCTION_FEATURES = FeatureColumns.choose(
    SILVER_SCHEMA,
    excluded=(
        "gender",
        "partner",
        "dependents",
        "phoneservice",
        "multiplelines",
        "onlinebackup",
        "deviceprotection",
        "streamingtv",
        "streamingmovies",
        "totalcharges",
    ),
)
EXPERIMENT_FEATURES = FeatureColumns.choose(
    SILVER_SCHEMA,
    excluded=("deviceprotection", "streamingtv", "streamingmovies", "paymentmethod"),
    number_type=DoubleType,
)
ALL_FEATURES = FeatureColumns.choose(SILVER_SCHEMA)


def _count_non_null_values(df: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    return value_counts(df, categorical_cols).filter(col("value").isNotNull())


def _get_cardinalities(counts_df: DataFrame) -> dict[str, int]:
    return dict(counts_df.groupBy("column_name").count().collect())


def describe_vector_layouts(
    df: DataFrame, feature_sets: dict[str, FeatureColumns]
) -> DataFrame:
    """Return each column's slot count and starting offset in the vector of each feature set."""
    categorical_cols = sorted(
        {name for columns in feature_sets.values() for name in columns.categories}
    )
    cardinalities = _get_cardinalities(_count_non_null_values(df, categorical_cols))
    dtypes = dict(df.dtypes)
    layout = []
    for set_name, columns in feature_sets.items():
        widths = [cardinalities.get(name, 0) for name in columns.categories] + [
            1
        ] * len(columns.numbers)
        for name, width, end in zip(
            columns.names, widths, accumulate(widths), strict=True
        ):
            feature_name = f"{name}_ohe" if name in columns.categories else name
            layout.append(
                (set_name, name, dtypes[name], feature_name, width, end - width)
            )
    return create_local_dataframe(
        df.sparkSession,
        layout,
        "feature_set string, column_name string, data_type string, feature_name string, n_slots long, first_slot long",
    )


def _index_category_values(
    df: DataFrame, categorical_cols: Sequence[str], order_by: Sequence[str]
) -> tuple[ValueMap, list[Row]]:
    """Return each column's zero-based value indices and the number of values (``count``) per frequency (``n_rows``).

    The values stay distributed. A column with n rows has at most sqrt(2n) distinct frequencies to collect.
    """
    counts_df = checkpoint(
        _count_non_null_values(df, categorical_cols).withColumn(
            "rarity", -col("n_rows")
        )
    )
    ranked_df = scan_groups(counts_df, ["column_name"], order_by, rank=position())
    vocabulary_df = ranked_df.select(
        "column_name", "value", (col("rank") - 1).cast("int").alias("mapped"), "rarity"
    )
    frequencies_df = counts_df.groupBy("column_name", "n_rows").count()
    return tuple(
        run_concurrently(
            df.sparkSession,
            lambda: ValueMap.of(vocabulary_df, ["rarity"]),
            frequencies_df.collect,
        )
    )


def _cardinalities_from_frequencies(
    frequencies: Sequence[Row], categorical_cols: Sequence[str]
) -> dict[str, int]:
    return {
        name: sum(count for column, _, count in frequencies if column == name)
        for name in categorical_cols
    }


def index_by_frequency(
    train_df: DataFrame, df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Add ``<name>_index``: the value's rank by descending frequency among the k training values, or k if null or unseen."""
    vocabulary, frequencies = _index_category_values(
        train_df, categorical_cols, _FREQUENCY_DESC_ORDER
    )
    indexed_df = vocabulary.apply(
        df, {name: col(name) for name in categorical_cols}, "_index"
    )
    return indexed_df.fillna(
        {
            f"{name}_index": size
            for name, size in _cardinalities_from_frequencies(
                frequencies, categorical_cols
            ).items()
        }
    )


def _compute_moments(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, Row]:
    """Compute each column's count, mean and standard deviations. Constant columns get an exact mean and null deviations."""

    def build_aggregates(name: str) -> dict:
        column = col(name).cast("double")
        has_variance = F.min(column) < F.max(column)
        return {
            "name": name,
            "n": F.count(column),
            "mean": coalesce(when(has_variance, avg(column)), F.min(column), lit(0.0)),
            "population_deviation": when(has_variance, stddev_pop(column)),
            "sample_deviation": when(has_variance, stddev_samp(column)),
        }

    return {
        row.name: row
        for row in aggregate_to_rows(df, map(build_aggregates, numeric_cols)).collect()
    }


@dataclass(frozen=True)
class Encoder:
    """Category vocabulary and scaling parameters fitted on training data. Supports any cardinality.

    ``widths`` holds each categorical column's slot count. ``slot_spreads`` holds the one-hot slots' scaling
    divisors, run-length encoded as (divisor, length) pairs. An infinite divisor maps a constant feature to 0.
    """

    vocabulary: ValueMap
    widths: dict[str, int]
    centres: dict[str, float]
    spreads: dict[str, float]
    slot_spreads: list[list] | None = None

    @classmethod
    def standardising(cls, df: DataFrame, columns: FeatureColumns) -> "Encoder":
        """Fit an encoder with 0/1 slots in code point order and numeric features standardised by mean and population stddev."""
        unscaled_encoder, moments = run_concurrently(
            df.sparkSession,
            lambda: cls.unscaled(df, columns),
            lambda: _compute_moments(df, columns.numbers),
        )
        return replace(
            unscaled_encoder,
            centres={name: stats.mean for name, stats in moments.items()},
            spreads={
                name: stats.population_deviation or 1.0
                for name, stats in moments.items()
            },
        )

    @classmethod
    def unscaled(cls, df: DataFrame, columns: FeatureColumns) -> "Encoder":
        """Fit an encoder that leaves numeric features unscaled, keeping model thresholds interpretable."""
        vocabulary, frequencies = _index_category_values(
            df, columns.categories, ["value"]
        )
        widths = _cardinalities_from_frequencies(frequencies, columns.categories)
        return cls(
            vocabulary,
            widths,
            dict.fromkeys(columns.numbers, 0.0),
            dict.fromkeys(columns.numbers, 1.0),
        )

    @classmethod
    def unit_variance(cls, df: DataFrame, columns: FeatureColumns) -> "Encoder":
        """Fit an encoder that orders slots by descending frequency and scales all features by sample stddev without centring."""
        vocabulary, frequencies = _index_category_values(
            df, columns.categories, _FREQUENCY_DESC_ORDER
        )
        moments = _compute_moments(df, columns.numbers)
        n = moments[columns.numbers[0]].n
        runs = sorted(
            frequencies,
            key=lambda run: (columns.categories.index(run.column_name), -run.n_rows),
        )
        return cls(
            vocabulary,
            _cardinalities_from_frequencies(frequencies, columns.categories),
            dict.fromkeys(columns.numbers, 0.0),
            {
                name: stats.sample_deviation or math.inf
                for name, stats in moments.items()
            },
            [
                [
                    (
                        math.sqrt(freq * (n - freq) / (n * (n - 1)))
                        if freq < n
                        else math.inf
                    ),
                    run_length,
                ]
                for _, freq, run_length in runs
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        vocabulary = ValueMap.of(
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary"),
            ["rarity"],
        )
        return cls(vocabulary, **files.read_json(spark, f"{path}/scaling.json"))

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")
        scaling = {
            name: value for name, value in vars(self).items() if name != "vocabulary"
        }
        files.create_json(
            self.vocabulary.table.sparkSession, f"{path}/scaling.json", scaling
        )

    @property
    def columns(self) -> FeatureColumns:
        return FeatureColumns(tuple(self.widths), tuple(self.centres))

    @property
    def first_slots(self) -> dict[str, int]:
        """Starting vector offset of each column. Categorical slots come first, then one slot per numeric column."""
        widths = self.widths | dict.fromkeys(self.centres, 1)
        return dict(zip(widths, accumulate(widths.values(), initial=0), strict=False))

    @property
    def n_slots(self) -> int:
        return sum(self.widths.values()) + len(self.centres)

    def column_of(self, slot: int) -> str:
        return [name for name, offset in self.first_slots.items() if offset <= slot][-1]

    def slots(self) -> DataFrame:
        """Map each ``slot`` to its ``column_name`` and ``value``. The value is null for numeric features."""
        vocabulary_df = self.vocabulary.table
        offsets = self.first_slots
        offset = map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))[
            col("column_name")
        ]
        one_hot_df = vocabulary_df.select(
            (offset + col("mapped")).alias("slot"), "column_name", "value"
        )
        numeric_slots = ((offsets[name], name, None) for name in self.centres)
        return one_hot_df.union(
            create_local_dataframe(
                vocabulary_df.sparkSession,
                numeric_slots,
                "slot int, column_name string, value string",
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the compact encoding columns, ``codes`` and ``numbers``."""
        indexed_df = self.vocabulary.apply(
            df, {name: col(name) for name in self.widths}, "_code"
        )
        codes = array(*(coalesce(f"{name}_code", lit(-1)) for name in self.widths))
        scaled_values = array(
            *(
                (col(name) - centre) / self.spreads[name]
                for name, centre in self.centres.items()
            )
        )
        return indexed_df.select(
            *df.columns, codes.alias("codes"), scaled_values.alias("numbers")
        )

    def with_features(
        self, encoded_df: DataFrame, interpolated_vector: Column | None = None
    ) -> DataFrame:
        """Add the ``features`` vector. It is sparse, so rare category values add no per-row cost.

        ``interpolated_vector``, a column from ``blended``, overrides the row's assembled vector where it is not null.
        """
        # Map code -1 to an extra last index, which the one-hot encoder drops.
        category_indices = [
            pmod(col("codes")[index], lit(width + 1)).alias(
                f"_{name}", metadata=_nominal_metadata(width + 1)
            )
            for index, (name, width) in enumerate(self.widths.items())
        ]
        numeric_cols = {
            f"_{name}": col("numbers")[index] for index, name in enumerate(self.centres)
        }
        ohe_cols = {
            f"_{name}": f"_{name}_ohe" for name, width in self.widths.items() if width
        }
        stages = (
            [
                OneHotEncoder(
                    inputCols=list(ohe_cols), outputCols=list(ohe_cols.values())
                )
            ]
            if ohe_cols
            else []
        )
        stages.append(
            VectorAssembler(
                inputCols=[*ohe_cols.values(), *numeric_cols],
                outputCol="_own",
                handleInvalid="keep",
            )
        )
        input_df = encoded_df.select("*", *category_indices).withColumns(numeric_cols)
        vector = (
            col("_own")
            if interpolated_vector is None
            else coalesce(interpolated_vector, "_own")
        )
        vectors_df = (
            Pipeline(stages=stages)
            .fit(input_df)
            .transform(input_df)
            .withColumn("_vector", vector)
        )
        if self.slot_spreads:
            factors = Vectors.dense([*self._slot_factors(), *[1.0] * len(numeric_cols)])
            scaler = ElementwiseProduct(
                scalingVec=factors, inputCol="_unscaled", outputCol="_vector"
            )
            vectors_df = scaler.transform(
                vectors_df.withColumnRenamed("_vector", "_unscaled")
            )
        # Drop per-slot metadata: trees would treat a binary slot as categorical and truncate fractional values.
        size_metadata = {"ml_attr": {"num_attrs": self.n_slots}}
        return vectors_df.select(
            *encoded_df.columns,
            col("_vector").alias("features", metadata=size_metadata),
        )

    def with_passing_features(self, encoded_df: DataFrame) -> DataFrame:
        """Like ``with_features``, for vectors that are read once and never stored. Small vectors may be dense."""
        if self.slot_spreads or self.n_slots > _MAX_DENSE_SLOTS:
            return self.with_features(encoded_df)
        one_hot_arrays = (
            _one_hot_encode(col("codes")[index], width)
            for index, width in enumerate(self.widths.values())
        )
        return encoded_df.withColumn(
            "features", array_to_vector(concat(*one_hot_arrays, "numbers"))
        )

    def blended(
        self,
        other_codes: Column,
        fraction: Column,
        transform_value: Callable[[Column, Column], Column] | None = None,
    ) -> Column:
        """Return a sparse vector with one-hot slots interpolated by ``fraction`` from ``codes`` to ``other_codes``.

        ``transform_value`` optionally maps a slot index and its value to the value to store.
        """
        offsets, entries = self.first_slots, []
        for index, name in enumerate(self.widths):
            code = col("codes")[index]
            other_code = other_codes[index]
            entries.append(
                (
                    code >= 0,
                    code + offsets[name],
                    when(code == other_code, 1.0).otherwise(1 - fraction),
                )
            )
            entries.append(
                (
                    (other_code >= 0) & (other_code != code),
                    other_code + offsets[name],
                    fraction,
                )
            )
        entries += [
            (lit(True), lit(offsets[name]), col("numbers")[i])
            for i, name in enumerate(self.centres)
        ]
        active_entries = (
            when(is_active, struct(slot.alias("slot"), value.alias("value")))
            for is_active, slot, value in entries
        )

        # Parsing JSON is the only way to build a sparse vector with column expressions alone. Type 0 means sparse.
        def to_vector_struct(sorted_entries: Column) -> Column:
            values = (
                zip_with(sorted_entries.slot, sorted_entries.value, transform_value)
                if transform_value
                else sorted_entries.value
            )
            fields = {
                "type": lit(0),
                "size": lit(self.n_slots),
                "indices": sorted_entries.slot,
                "values": values,
            }
            return struct(*(column.alias(name) for name, column in fields.items()))

        vector_json = to_json(
            transform(
                array(sort_array(array_compact(array(*active_entries)))),
                to_vector_struct,
            )
        )
        return when(
            other_codes.isNotNull(), from_json(vector_json, ArrayType(VectorUDT()))[0]
        )

    def one_hot(self, codes_col: str = "codes", off: float = 0.0) -> Column:
        """Return all one-hot slots as a readable array: 1 (scaled if applicable) in active slots and ``off`` elsewhere."""
        widths = list(self.widths.values())

        def encode_category(code: Column, index: Column) -> Column:
            width = get(lit(widths), index)
            on_value = lit(1.0)
            if self.slot_spreads:
                scales = concat(
                    *(
                        array_repeat(lit(scale), run_length)
                        for scale, run_length in self.slot_spreads
                    )
                )
                on_value /= get(
                    scales, get(lit(list(self.first_slots.values())), index) + code
                )
            one_hot_array = array_insert(
                array_repeat(lit(off), width - 1), code + 1, on_value
            )
            return when(code >= 0, one_hot_array).otherwise(
                array_repeat(lit(off), width)
            )

        return flatten(transform(codes_col, encode_category))

    def vector(self) -> Column:
        """Return an encoded row's ``features`` as a dense array: one-hot slots followed by numeric features."""
        return concat(self.one_hot(), "numbers")

    def _slot_factors(self) -> list[float]:
        return [
            1 / scale
            for scale, run_length in self.slot_spreads
            for _ in range(run_length)
        ]


def _one_hot_encode(code: Column, width: int) -> Column:
    """One-hot encode ``code`` by slicing a constant array of zeros with a 1 in the middle. Code -1 yields all zeros."""
    template = array_insert(array_repeat(lit(0.0), 2 * width), width + 1, lit(1.0))
    return F.slice(template, width + 1 - code, width)


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}
