"""Hadoop FileSystem helpers for paths and small control files, such as markers and model metadata."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes the file system scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_max_entry_number(spark: SparkSession, folder: str) -> int:
    """Return the largest numeric entry name in ``folder``, or 0 if there is none."""
    return max(
        (int(name) for name in list_children(spark, folder) if name.isdecimal()),
        default=0,
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, *paths: str) -> dict[str, str]:
    """Map each data file under ``paths`` to a fingerprint (size and modification time) for change detection."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return dict(
        files_df.selectExpr(
            "path", "concat(length, '@', unix_millis(modificationTime))"
        ).collect()
    )


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if ``path`` already exists."""
    file_system, target_path = _resolve(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    _, temp_path = _resolve(
        spark, f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
