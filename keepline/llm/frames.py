"""Skew-resistant joins and row numbering for corpora with hot keys. No Python code runs on the executors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from keepline.operators.lookups import find_hot_keys, join_lookup_table
from keepline.runtime import checkpoint, get_setting, get_shuffle_partitions

_MAX_BROADCAST_BYTES = 32 << 20


class SideTable:
    """A lookup table with one row per ``key``, checkpointed and counted once for joining to larger DataFrames.

    It is broadcast if its estimated size, at ``row_bytes`` per row, is within ``spark.keepline.maxBroadcastBytes``.
    Otherwise it uses a shuffle join, salting the hot keys of the other side.
    """

    def __init__(self, table: DataFrame, key: str, row_bytes: int = 64):
        self.rows, self._key = checkpoint(table), key
        self._is_small = self.rows.count() * row_bytes <= max_broadcast_bytes(
            table.sparkSession
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join this table onto ``df``. The added columns are null for unmatched keys."""
        if self._is_small:
            return df.join(broadcast(self.rows), self._key, "left")
        return join_lookup_table(df, self.rows, self._key)


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(get_setting(spark, "maxBroadcastBytes") or _MAX_BROADCAST_BYTES)


def document_key() -> Column:
    """Build the composite key ``document`` (id, text hash), which distinguishes documents with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def wrap_with_document_key(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all input columns in ``row`` to avoid collisions with temporary columns."""
    return documents.select(document_key(), struct("*").alias("row"))


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against the ``document`` key column of ``rejected``, leaving other rows unchanged."""
    rejected_keys = SideTable(
        rejected.select("document", lit(True).alias("rejected")).distinct(), "document"
    )
    return (
        rejected_keys.attach_to(wrap_with_document_key(documents))
        .filter(col("rejected").isNull())
        .select("row.*")
    )


def content_hash(df: DataFrame, struct_col: str) -> Column:
    """Hash the fields of ``struct_col``, skipping those that contain maps, which Spark can't hash."""
    hashable_fields = (
        field
        for field in df.schema[struct_col].dataType
        if "map<" not in field.dataType.simpleString()
    )
    return xxhash64(*(col(struct_col)[field.name] for field in hashable_fields))


def add_row_numbers(df: DataFrame, key: str, id_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with consecutive zero-based row numbers within each non-null ``key``.

    Rows are numbered per salt bucket (see ``add_salt``), so no task has to process an entire key and the order
    is pseudorandom but deterministic. ``df`` is scanned several times, so it should be a table or a checkpoint.
    """
    salted = add_salt(df, id_col)
    n_preceding = F.sum("count").over(Window.partitionBy(key).orderBy("_part")) - col(
        "count"
    )
    bucket_offsets = (
        salted.groupBy(key, "_part")
        .count()
        .select(key, "_part", n_preceding.alias("_first"))
    )
    local_index = (
        row_number().over(Window.partitionBy(key, "_part").orderBy(id_col)) - 1
    )
    return (
        salted.join(bucket_offsets, [key, "_part"])
        .withColumn(output_col, col("_first") + local_index)
        .drop("_part", "_first")
    )


def add_salt(df: DataFrame, id_col: str) -> DataFrame:
    """Add the salt column ``_part`` by hashing ``id_col``. Rows with the same ``id_col`` must be interchangeable.

    Hashing can't split a hot key of identical rows, such as duplicates without an id. Each hot key gets its own
    range of salt values, assigned by row position. That is nondeterministic, so the result is checkpointed to
    give every reader the same salts.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    id_hash = xxhash64(id_col)
    hot_keys = sorted(find_hot_keys(df, id_col))
    if not hot_keys:
        return df.withColumn("_part", pmod(id_hash, lit(n_partitions)))
    hot_key_index = array_position(lit(hot_keys), id_hash)
    salt_hash = when(
        hot_key_index > 0, xxhash64(monotonically_increasing_id())
    ).otherwise(id_hash)
    return checkpoint(
        df.withColumn(
            "_part", hot_key_index * n_partitions + pmod(salt_hash, lit(n_partitions))
        )
    )
