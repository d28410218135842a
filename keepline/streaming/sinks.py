"""Streaming sinks that can restart without losing or duplicating rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keepline.runtime import runs_in_one_process, get_setting
from keepline.sources.workspace import Workspace

# Deduplication state grows unbounded without a watermark, so store it in RocksDB instead of on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, without overriding session settings."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if runs_in_one_process(spark):
        # Every partition commits its state in every micro-batch, and Spark never coalesces small ones.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in missing_conf:
                spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> StreamingQuery:
    """Run until the input is used up, or for good if ``spark.keepline.stream.interval`` is set."""
    interval = get_setting(workspace.spark, "stream.interval")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(workspace.spark):
        return writer.option(
            "checkpointLocation", f"{workspace.path('checkpoints')}/{name}"
        ).start()


def append_to_table(df: DataFrame, workspace: Workspace, name: str) -> StreamingQuery:
    """Append to the Parquet table ``name``. The file sink's metadata log provides exactly-once semantics."""
    return _start_query(
        df.writeStream.format("parquet").option("path", workspace.path(name)),
        workspace,
        name,
    )


def for_each_batch(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    """
    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(write_batch), workspace, name
    )
