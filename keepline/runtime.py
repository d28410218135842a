"""Spark runtime utilities: configuration, shared storage, checkpointing and parallelism."""

import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_ROWS_PER_SPLIT = 100_000
_SPLITS_PER_PARTITION = 4
_MAX_CONCURRENT_JOBS = 16


def get_setting(
    spark: SparkSession, name: str, default: str | None = None
) -> str | None:
    """Return the ``spark.keepline.<name>`` setting, or ``default`` if it is unset or empty."""
    return spark.conf.get(f"spark.keepline.{name}", None) or default


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they don't need to be installed on the executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A session on a single machine may leave the setting out and gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and urlparse(configured_dir).path.rstrip("/") + "/" in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keepline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its shuffle files, which Spark would keep until garbage collection."""
    checkpointed_df = checkpoint(df)
    # ``df.rdd`` would build a new plan with different shuffle dependencies.
    df._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(True)
    return checkpointed_df


def choose_split_count(spark: SparkSession, n_rows: int) -> int:
    """Choose the number of splits for ``n_rows`` so that no split dominates a shuffle partition.

    Returns 1 if the rows fit easily in one task. The count is capped at a multiple of the number of
    shuffle partitions, so per-split state stays small regardless of data size.
    """
    min_rows_per_split = int(
        get_setting(spark, "minRowsPerPiece") or _MIN_ROWS_PER_SPLIT
    )
    max_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    return max(1, min(max_splits, math.ceil(n_rows / min_rows_per_split)))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool, so their Spark jobs run concurrently."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
