"""Replay a stored table as a stream, for backfills and incremental processing of new files."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, replace, url_decode

from keepline.runtime import get_shuffle_partitions
from keepline.schemas import TABLE_SCHEMAS
from keepline.sources import files
from keepline.sources.tables import overwrite_table, read_files, table_path
from keepline.sources.workspace import Workspace

# By default the file source ignores files a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_MAX_ROWS_PER_FILE = 100_000
_FILES_PER_PARTITION = 4


def replay(
    workspace: Workspace, data_dir: str, name: str, n_batches: int = 3
) -> DataFrame:
    """Stream an input table with its declared schema in ``n_batches`` micro-batches, or more if it is large.

    Directories are read in place, and files added later are picked up. A table that initially has fewer
    files than batches is first split into smaller files, preserving row order.
    """
    spark = workspace.spark
    source_path = table_path(data_dir, name)
    staging_path = f"{workspace.path('replay')}/{name}"
    if not files.exists(spark, f"{staging_path}/_cut"):
        source_files = files.list_data_files(spark, source_path)
        files_to_split = (
            list(source_files)
            if len(source_files) < n_batches or files.is_file(spark, source_path)
            else []
        )
        if files_to_split:
            df = read_files(spark, name, files_to_split)
            overwrite_table(
                df,
                staging_path,
                maxRecordsPerFile=min(
                    math.ceil(df.count() / n_batches), _MAX_ROWS_PER_FILE
                ),
            )
        files.create_json(
            spark,
            f"{staging_path}/_cut",
            [path.rpartition("/")[2] for path in files_to_split],
        )

    def read_stream(folder: str) -> DataFrame:
        n_files = len(
            spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder).inputFiles()
        )
        files_per_batch = min(
            math.ceil(n_files / n_batches),
            _FILES_PER_PARTITION * get_shuffle_partitions(spark),
        )
        options = {
            "maxFilesPerTrigger": max(1, files_per_batch),
            "maxFileAge": _MAX_FILE_AGE,
        }
        return (
            spark.readStream.schema(TABLE_SCHEMAS[name])
            .options(**options)
            .parquet(folder)
        )

    staged_file_names = files.read_json(spark, f"{staging_path}/_cut")
    if not staged_file_names:
        return read_stream(source_path)
    if files.is_file(spark, source_path):
        return read_stream(staging_path)
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return read_stream(staging_path).union(
        read_stream(source_path).filter(~file_name.isin(staged_file_names))
    )
