"""Read-only lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

A table is sharded by hash modulo the shard count. Hashes are sorted within a shard, so their leading bits need
not be stored: a directory holds the start offset of each prefix, and only the next 32 bits are kept. Values are
dictionary-encoded as indices into the shard's distinct rows. An n-gram table entry then takes six or seven bytes,
with a false positive rate of about one in 300 million lookups.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from keepline.llm.arrays import (
    partition_by_modulo,
    hash_columns,
    lengths_to_offsets,
    run_starts,
    stable_argsort,
)

_ENTRIES_PER_PREFIX = 16
_MOUNTED_SCHEMES = ("", "file")


def write_shard(folder: str, hashes: np.ndarray, values: Sequence[np.ndarray]) -> str:
    """Write a shard mapping ``hashes`` (sorted ascending) to rows of the ``values`` columns, and return its file name.

    Every call writes a new file, so a retried or speculative task never overwrites another attempt's output.
    """
    prefix_bits = max(1, (len(hashes) // _ENTRIES_PER_PREFIX).bit_length())
    prefixes, suffixes = _split_hashes(hashes, prefix_bits)
    row_hashes = hash_columns(values)
    order = stable_argsort(row_hashes)
    starts = run_starts(row_hashes[order])
    row_indices = np.empty(len(hashes), np.min_scalar_type(len(starts)))
    row_indices[order] = np.repeat(
        np.arange(len(starts), dtype=row_indices.dtype),
        np.diff(starts, append=len(hashes)),
    )
    arrays = {
        "directory": lengths_to_offsets(
            np.bincount(prefixes, minlength=1 << prefix_bits)
        ).astype(np.uint32),
        "suffixes": suffixes,
        "places": row_indices,
        "rows": np.column_stack(
            [column[order[starts]].astype(np.int64) for column in values]
        ).ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )

    file_system, path = _open_folder(folder)
    file_system.create_dir(path)
    name = f"{uuid.uuid4().hex}.arrow"
    with file_system.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    return name


def distribute_to_executors(spark: SparkSession, folder: str) -> None:
    """Copy a remote folder to each executor so it can be memory-mapped. Mounted folders are mapped in place."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def open_table(
    folder: str, shard_files: Sequence[str | None], width: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a lookup function from hashes to rows of ``width`` values (zeros if missing). Call from within a task."""
    local_dir = (
        urlparse(folder).path
        if _is_mounted(folder)
        else SparkFiles.get(folder.rstrip("/").rpartition("/")[2])
    )
    open_shard = cache(lambda name: _Shard(f"{local_dir}/{name}", width))

    def look_up(hashes: np.ndarray) -> np.ndarray:
        rows = np.zeros((len(hashes), width), np.int64)
        for shard_id, query_indices in partition_by_modulo(hashes, len(shard_files)):
            if shard_files[shard_id]:
                is_found, values = open_shard(shard_files[shard_id]).find(
                    hashes[query_indices]
                )
                rows[query_indices[is_found]] = values
        return rows

    return look_up


class _Shard:
    def __init__(self, path: str, width: int):
        with pa.memory_map(path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self._directory, self._suffixes, self._places, rows = (
            column.values.to_numpy() for column in batch.columns
        )
        self._rows = rows.reshape(-1, width)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` with a vectorised binary search. Return a mask of the hashes found, and their rows."""
        prefixes, suffixes = _split_hashes(
            hashes, len(self._directory).bit_length() - 1
        )
        positions = self._directory[prefixes].astype(np.int64)
        n_remaining = self._directory[prefixes + 1] - positions
        for _ in range(int(n_remaining.max()).bit_length()):
            half = n_remaining >> 1
            positions += half * (
                self._suffixes.take(positions + half, mode="clip") <= suffixes
            )
            n_remaining -= half
        is_found = (n_remaining > 0) & (
            self._suffixes.take(positions, mode="clip") == suffixes
        )
        return is_found, self._rows[self._places[positions[is_found]]]


def _split_hashes(
    hashes: np.ndarray, prefix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a prefix (the top ``prefix_bits`` bits) and a suffix (the next 32 bits)."""
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64), (
        hashes >> np.uint64(32 - prefix_bits)
    ).astype(np.uint32)


def _is_mounted(folder: str) -> bool:
    return urlparse(folder).scheme in _MOUNTED_SCHEMES


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if _is_mounted(folder):
        return pyarrow.fs.LocalFileSystem(), urlparse(folder).path
    return pyarrow.fs.FileSystem.from_uri(folder)
