"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

from keepline.operators.top import get_top_n_per_group
from keepline.policy import SEED
from keepline.runtime import checkpoint, choose_split_count

_SAMPLES_PER_SPLIT = 100
_MAX_INLINE_VALUES = 100
_BYTES_PER_ENTRY = 64
_MAX_BROADCAST_BYTES = 16 * 2**20


def _lookup_inline(key: Column, entries: Mapping) -> Column:
    if not entries:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(entries)), lit(list(entries.values()))), key
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the number of salt buckets, by key hash, for each key estimated to exceed one split."""
    n_rows = df.count()
    n_splits = choose_split_count(df.sparkSession, n_rows)
    if n_splits == 1:
        return {}
    n_samples = min(n_rows, n_splits * _SAMPLES_PER_SPLIT)
    samples_per_split = n_samples // n_splits
    counts = (
        df.select(xxhash64(key).alias("key_hash"))
        .sample(n_samples / n_rows, SEED)
        .groupBy("key_hash")
        .count()
    )
    # Safe to collect: the number of hot keys is bounded by the number of splits.
    return {
        key_hash: count // samples_per_split + 1
        for key_hash, count in counts.filter(col("count") > samples_per_split).collect()
    }


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key; ``how`` is ``left`` or ``inner``.

    Spark's skew join optimization doesn't apply when the other side comes directly from an
    aggregation, which is the usual case here. Hot keys (including null) are therefore salted by input
    partition ID, which also spreads exact duplicates, and their lookup rows are replicated per salt.
    ``df`` should be a stored table or a checkpoint, so that its partitions are stable across retries.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, how)
    key_hash = xxhash64(key)
    n_salts = when(
        key_hash.isin(list(hot_keys)), _lookup_inline(key_hash, hot_keys)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class ValueMap:
    """A lookup from ``column_name`` and ``value`` to ``mapped``, backed by ``table``.

    Each column's top-ranked values are ``inlined`` into the query plan. Only columns with more values need a
    join, and inlined values are excluded from its join keys so that frequent values don't cause skew.
    """

    inlined: dict[str, dict]
    joined_bytes: dict[str, int]
    table: DataFrame = field(compare=False)

    @classmethod
    def of(
        cls,
        table: DataFrame,
        order_by: Sequence[Column | str] = (),
        max_inline: int = _MAX_INLINE_VALUES,
    ) -> "ValueMap":
        """Build a lookup from ``table``. ``order_by`` should rank each column's frequent values first."""
        top_values = get_top_n_per_group(
            table, ["column_name"], [*order_by, "value"], max_inline + 1, "place"
        )
        inlined, high_cardinality_cols = {}, []
        for name, rank, value, mapped in sorted(
            top_values.select("column_name", "place", "value", "mapped").collect()
        ):
            if rank > max_inline:
                high_cardinality_cols.append(name)
            else:
                inlined.setdefault(name, {})[value] = mapped
        if not high_cardinality_cols:
            return cls(inlined, {}, table)
        table = checkpoint(table)
        entries = table.filter(col("column_name").isin(high_cardinality_cols)).groupBy(
            "column_name"
        )
        return cls(
            inlined,
            dict(
                entries.agg(F.sum(octet_length("value") + _BYTES_PER_ENTRY)).collect()
            ),
            table,
        )

    def apply(
        self, df: DataFrame, values: Mapping[str, Column], suffix: str
    ) -> DataFrame:
        """Map each of ``values`` into a ``<name><suffix>`` column, null if unmatched. Supports streaming input."""
        mapped_type = self.table.schema["mapped"].dataType
        inlined = {
            name: _lookup_inline(value, self.inlined.get(name, {}))
            for name, value in values.items()
        }
        df = df.withColumns(
            {
                name + suffix: column.cast(mapped_type)
                for name, column in inlined.items()
            }
        )
        for name, value in values.items():
            if name in self.joined_bytes:
                df = self._join(df, name, value, name + suffix)
        return df

    def _join(
        self, df: DataFrame, name: str, value: Column, output_col: str
    ) -> DataFrame:
        lookup_df = self.table.filter(col("column_name") == name).select(
            concat(lit("="), "value").alias("_key"), col("mapped").alias("_mapped")
        )
        if self.joined_bytes[name] <= _MAX_BROADCAST_BYTES:
            lookup_df = broadcast(lookup_df)
        # To avoid null-key skew, rows that need no lookup join on their partition ID, which matches no entry.
        join_key = when(col(output_col).isNull(), concat(lit("="), value))
        keyed_df = df.withColumn(
            "_key", coalesce(join_key, spark_partition_id().cast("string"))
        )
        joined_df = keyed_df.join(lookup_df, "_key", "left")
        return joined_df.withColumn(output_col, coalesce(output_col, "_mapped")).select(
            df.columns
        )


def map_values(
    df: DataFrame, mapping_df: DataFrame, values: Mapping[str, Column], suffix: str
) -> DataFrame:
    """Run ``ValueMap.apply`` for a mapping without frequencies, taking them from ``df`` if it can't be fully inlined."""
    value_map = ValueMap.of(mapping_df)
    if high_cardinality_cols := [
        name for name in values if name in value_map.joined_bytes
    ]:
        values_df = df.select(
            *(values[name].alias(name) for name in high_cardinality_cols)
        )
        counts = (
            values_df.unpivot([], high_cardinality_cols, "column_name", "value")
            .groupBy("column_name", "value")
            .count()
        )
        value_map = ValueMap.of(
            value_map.table.join(counts, ["column_name", "value"], "left"),
            [desc("count")],
        )
    return value_map.apply(df, values, suffix)
