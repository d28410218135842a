"""Outlier detection, counting and capping using interquartile range (IQR) fences."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnan, lit, when

from keepline.functions.numbers import finite_or_null
from keepline.operators.quantiles import compute_column_quantiles
from keepline.operators.reshape import aggregate_to_rows, explode_rows
from keepline.policy import IQR_MULTIPLIER

_QUARTILES = [0.25, 0.75]


def _double(value: float | None) -> Column:
    return lit(value).cast("double")


@dataclass(frozen=True)
class Fences:
    """A column's quartiles and IQR fences. If the quartiles are missing, no value is an outlier."""

    q1: float | None = None
    q3: float | None = None

    @property
    def lower(self) -> Column:
        return _double(self.q1) - self._margin

    @property
    def upper(self) -> Column:
        return _double(self.q3) + self._margin

    @property
    def _margin(self) -> Column:
        return IQR_MULTIPLIER * (_double(self.q3) - _double(self.q1))

    def passed_by(self, value: Column) -> Column:
        """Return the fence that ``value`` lies strictly outside, or null if it is in range, null or NaN."""
        return when(value < self.lower, self.lower).when(
            (value > self.upper) & ~isnan(value), self.upper
        )


def compute_exact_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Compute fences from the exact, interpolated quartiles of each column's finite values."""
    return {
        name: Fences(*quartiles)
        for name, quartiles in compute_column_quantiles(df, columns, _QUARTILES).items()
    }


def compute_approximate_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.005
) -> dict[str, Fences]:
    """Compute fences from quartiles approximated to within ``rank_error``, in one scan with no shuffle."""
    finite_df = df.select(*(finite_or_null(col(name)).alias(name) for name in columns))
    quartiles = finite_df.approxQuantile(list(columns), _QUARTILES, rank_error)
    return {name: Fences(*pair) for name, pair in zip(columns, quartiles, strict=True)}


def cap_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Clip each outlier to its nearest fence. The columns become doubles; null and NaN are preserved."""
    return df.withColumns(
        {
            name: coalesce(fence.passed_by(col(name)), name)
            for name, fence in fences.items()
        }
    )


def count_row_outliers(fences: Mapping[str, Fences]) -> Column:
    """Count the values in each row that ``cap_outliers`` would change."""
    return sum(
        fence.passed_by(col(name)).isNotNull().cast("int")
        for name, fence in fences.items()
    )


def count_outliers(df: DataFrame, fences: Mapping[str, Fences]) -> DataFrame:
    """Return each column's value count, quartiles, fences and outlier count, considering only finite values."""

    def build_row_spec(name: str, fence: Fences) -> dict:
        value = finite_or_null(col(name))
        return {
            "column_name": name,
            "n_values": count(value),
            "q1": _double(fence.q1),
            "q3": _double(fence.q3),
            "lower_fence": fence.lower,
            "upper_fence": fence.upper,
            "n_outliers": count(fence.passed_by(value)),
        }

    return aggregate_to_rows(
        df, (build_row_spec(name, fence) for name, fence in fences.items())
    )


def list_outliers(df: DataFrame, key: str, fences: Mapping[str, Fences]) -> DataFrame:
    """Return one row per finite outlier, with its side (low or high) and the fence it crossed."""
    long_df = df.select(
        key,
        explode_rows(
            {
                "column_name": name,
                "value": finite_or_null(col(name)),
                "fence": fence.passed_by(col(name)),
            }
            for name, fence in fences.items()
        ),
    )
    side = when(col("value") < col("fence"), "low").otherwise("high")
    return long_df.dropna(subset=["value", "fence"]).select(
        key, "column_name", "value", side.alias("side"), "fence"
    )


def compute_boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics over each column's finite values."""

    def build_row_spec(
        name: str,
        q1: float | None = None,
        median: float | None = None,
        q3: float | None = None,
    ) -> dict:
        value = finite_or_null(col(name))
        fence = Fences(q1, q3)
        inlier = when(value.between(fence.lower, fence.upper), value)
        return {
            "column_name": name,
            "n_values": count(value),
            "q1": _double(q1),
            "median": _double(median),
            "q3": _double(q3),
            "lower_fence": fence.lower,
            "upper_fence": fence.upper,
            "lower_whisker": F.min(inlier),
            "upper_whisker": F.max(inlier),
            "n_below": count_if(value < fence.lower),
            "n_above": count_if(value > fence.upper),
        }

    quartiles = compute_column_quantiles(df, columns, [0.25, 0.5, 0.75])
    return aggregate_to_rows(
        df, (build_row_spec(name, *quartiles[name]) for name in columns)
    )
