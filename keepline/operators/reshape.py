"""Helpers for reshaping aggregates from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

RowSpec = Mapping[str, Column | str | int | float]


def explode_rows(row_specs: Iterable[RowSpec]) -> Column:
    """Return a generator column that explodes each input row into one row per spec; plain values become literals."""
    return inline(array(*(_as_struct(row_spec) for row_spec in row_specs)))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[RowSpec], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the aggregates of all ``row_specs`` in one pass and return a row per key and spec."""
    wide_df = df.groupBy(*keys).agg(
        array(*(_as_struct(row_spec) for row_spec in row_specs)).alias("_lines")
    )
    return wide_df.select(*keys, inline("_lines"))


def _as_struct(row_spec: RowSpec) -> Column:
    return struct(*(lit(value).alias(name) for name, value in row_spec.items()))
