"""Read and write Parquet tables."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, regexp_replace

from keepline.schemas import TABLE_SCHEMAS
from keepline.sources import files

# Matches part files and their checksums, partition directories, and temporary files from interrupted writes.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|\w+=|\.?_|\.spark-staging")
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


class RowCountError(RuntimeError):
    """Raised when a written table's row count doesn't match its input."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_files(spark: SparkSession, name: str, paths: Collection[str]) -> DataFrame:
    """Read specific files of the input table ``name``, given paths from ``files.list_data_files``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        *(_WILDCARD.sub(r"\\\g<0>", path) for path in paths)
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str | int
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    require_safe_overwrite(df.sparkSession, path)
    df.write.options(partitionOverwriteMode="static", **options).parquet(
        path, "overwrite", partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_position_key() -> Column:
    """Build a string row key from the part file numbers and the row index, without a shuffle.

    The key is unique within an unpartitioned table written by a single ``overwrite_table`` call, and is
    stable until the table is overwritten.
    """
    file_numbers = regexp_replace(
        "_metadata.file_name", r"^part-(\d+)-.*c(\d+)\..*", "$1.$2"
    )
    return concat_ws("/", file_numbers, "_metadata.row_index")


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds something other than a Spark output, so a mistyped setting can't destroy data."""
    if files.exists(spark, f"{path}/_SUCCESS"):
        return
    unexpected = [
        name
        for name in files.list_children(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is no part of a table; it was not overwritten"
        )


def require_row_count(description: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountError(f"{description}: found {actual} rows, expected {expected}")
