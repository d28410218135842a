"""Parquet table that supports batch upserts with exactly-once semantics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from keepline.operators.bitmaps import add_membership_flag
from keepline.operators.newest import newest
from keepline.sources import files
from keepline.sources.tables import overwrite_table

_INITIAL_BATCH_ID = -1
_SMALL_TABLE_BYTES = 256 * 2**20
_MAX_PENDING_SHARE = 0.25
_MAX_PENDING_BATCHES = 32


@dataclass(frozen=True)
class UpsertTable:
    """Table keyed by ``keys`` that keeps the row with the highest ``version``, breaking ties by latest batch.

    Each batch writes a new directory, then a numbered commit file listing the directories that make
    up the table, so a failure at any point leaves the previous snapshot intact. Directories that the
    latest commit doesn't reference are obsolete and may be expired.

    Batches are merged immediately (copy-on-write) unless that would rewrite a large table for a few
    changes. Those batches are kept as delta directories, merged on read, and compacted once they
    reach a quarter of the base table's size or ``_MAX_PENDING_BATCHES`` batches.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    small_table_bytes: int = _SMALL_TABLE_BYTES

    @property
    def last_batch(self) -> int | None:
        """Id of the last committed batch: -1 after ``start``, or None if there are no commits."""
        commit = self._last_commit()
        return commit["batch_id"] if commit else None

    def start(self, df: DataFrame) -> None:
        """Load the initial rows unless the table exists. Their version is null; keys may be duplicated or null."""
        if self.last_batch is None:
            initial_df = _with_batch_id(df, _INITIAL_BATCH_ID)
            self._commit(
                _INITIAL_BATCH_ID, [self._write(initial_df, "table")], initial_df.schema
            )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with non-null keys. Batch ids must increase; already committed batches are skipped."""
        commit = self._last_commit()
        if commit and batch_id <= commit["batch_id"]:
            # A stateful stream commits its state only once a batch is consumed.
            changes_df.write.format("noop").mode("append").save()
            return
        # Deduplicate the batch first so that hot keys don't skew the joins.
        latest_df = newest(_with_batch_id(changes_df, batch_id), self.keys, self._order)
        schema = StructType.fromJson(commit["schema"]) if commit else latest_df.schema
        folders = [
            *(commit["folders"] if commit else []),
            self._write(latest_df, "changes"),
        ]
        if self._merge_is_due(folders):
            folders = [self._write(self._merged(folders, schema), "table")]
        self._commit(batch_id, folders, schema)

    def read(self) -> DataFrame:
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._merged(
            commit["folders"], StructType.fromJson(commit["schema"])
        ).drop("_batch_id")

    @property
    def _order(self) -> list[str]:
        return [*self.version, "_batch_id"]

    @property
    def _n_commits(self) -> int:
        return files.get_max_entry_number(self.spark, f"{self.path}/commits")

    def _merge_is_due(self, folders: list[dict]) -> bool:
        base_size, *delta_sizes = (folder["bytes"] for folder in folders)
        return bool(delta_sizes) and (
            base_size <= self.small_table_bytes
            or sum(delta_sizes) >= _MAX_PENDING_SHARE * base_size
            or len(delta_sizes) >= _MAX_PENDING_BATCHES
        )

    def _merged(self, folders: list[dict], schema: StructType) -> DataFrame:
        """Merge the deltas into the base (the first folder) without shuffling full base records."""
        base_path, *delta_paths = (
            f"{self.path}/{folder['name']}" for folder in folders
        )
        base_df = self.spark.read.schema(schema).parquet(base_path)
        if not delta_paths:
            return base_df
        changes_df = self.spark.read.schema(schema).parquet(*delta_paths)
        # Skip initial rows: they may have duplicate keys and, being unversioned, never supersede a change.
        matched_df = base_df.filter(col("_batch_id") > _INITIAL_BATCH_ID).join(
            changes_df, list(self.keys), "left_semi"
        )
        upserts_df = self._unbeaten(changes_df, matched_df)
        latest_df = (
            newest(upserts_df, self.keys, self._order)
            if len(delta_paths) > 1
            else upserts_df
        )
        return self._unbeaten(base_df, changes_df).unionByName(latest_df)

    def _unbeaten(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Return the stored rows in ``df`` that aren't superseded by a row with the same key in ``other_df``.

        Only keys and versions are joined. Superseded rows are then filtered out by file path and row index.
        """
        indexed_df = df.withColumns(
            {"_file": col("_metadata.file_path"), "_row": col("_metadata.row_index")}
        )
        other_versions_df = other_df.select(
            *(col(name).alias(f"_rival_{name}") for name in self.keys),
            struct(*self._order).alias("_rival"),
        )
        key_conditions = [col(name) == col(f"_rival_{name}") for name in self.keys]
        superseded_df = indexed_df.join(
            other_versions_df,
            [*key_conditions, col("_rival") > struct(*self._order)],
            "left_semi",
        )
        flagged_df = add_membership_flag(
            indexed_df, superseded_df, ["_file", "_row"], df.count(), "_beaten"
        )
        return flagged_df.filter(~col("_beaten")).select(df.columns)

    def _last_commit(self) -> dict | None:
        commit_id = self._n_commits
        return (
            files.read_json(self.spark, f"{self.path}/commits/{commit_id}")
            if commit_id
            else None
        )

    def _write(self, df: DataFrame, kind: str) -> dict:
        """Write a data directory for the next commit, overwriting any output from a failed attempt."""
        name = f"data/{self._n_commits + 1}-{kind}"
        overwrite_table(df, f"{self.path}/{name}")
        return {
            "name": name,
            "bytes": files.size_in_bytes(self.spark, f"{self.path}/{name}"),
        }

    def _commit(self, batch_id: int, folders: list[dict], schema: StructType) -> None:
        commit = {
            "batch_id": batch_id,
            "folders": folders,
            "schema": schema.jsonValue(),
        }
        files.create_json(
            self.spark, f"{self.path}/commits/{self._n_commits + 1}", commit
        )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch_id", lit(batch_id).cast("bigint"))
