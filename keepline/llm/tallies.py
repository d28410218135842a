"""Sum integer counts across a Spark shuffle for high-cardinality keys, such as the n-grams of a corpus.

A shuffled row costs about 20 bytes, more than an n-gram's source text. Each task therefore pre-aggregates its
data and emits one compressed columnar block per shard, at 2-4 bytes per key. Keys are hash-partitioned and
appear at most once per block, which prevents skew from hot keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from keepline.llm.arrays import (
    partition_by_modulo,
    hash_columns,
    run_starts,
    stable_argsort,
)

_ROWS_PER_MERGE = 2_000_000


@dataclass(frozen=True)
class Tallies:
    """Equal-length unsigned integer columns: ``keys`` form a composite key, and ``counts`` are summed per key."""

    keys: list[np.ndarray]
    counts: list[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    @property
    def hashes(self) -> np.ndarray:
        return hash_columns(self.keys)

    def summed(self) -> "Tallies":
        """Sum the counts by key and return one row per key, ordered by ``hashes``."""
        hashes = self.hashes
        order = stable_argsort(hashes)
        starts = run_starts(hashes[order])
        sums = [
            _downcast(np.add.reduceat(count[order], starts, dtype=np.uint64))
            for count in self.counts
        ]
        return Tallies([key[order[starts]] for key in self.keys], sums)

    def blocks(self, n_shards: int) -> Iterator[tuple[int, bytes]]:
        """Yield ``(shard, compressed block)`` pairs. Rows are sorted by the first key column, which is delta-encoded."""
        first_key = self.keys[0].astype(np.uint64)
        order = stable_argsort(
            first_key << np.uint64(64 - int(first_key.max(initial=1)).bit_length())
        )
        columns = [column[order] for column in (*self.keys, *self.counts)]
        compressor = zstandard.ZstdCompressor(level=1)
        for shard, row_indices in partition_by_modulo(
            hash_columns(columns[: len(self.keys)]), n_shards
        ):
            deltas = np.diff(columns[0][row_indices], prepend=columns[0].dtype.type(0))
            yield shard, _compress_columns(
                compressor, [deltas, *(column[row_indices] for column in columns[1:])]
            )

    @classmethod
    def from_blocks(
        cls, blocks: Iterable[bytes], n_key_columns: int
    ) -> "Tallies | None":
        """Decode and sum one shard's blocks, merging incrementally so memory scales with the distinct key count."""

        def merge_chunks(chunks: list[list[np.ndarray]]) -> Tallies:
            columns = [np.concatenate(column) for column in zip(*chunks, strict=True)]
            return cls(columns[:n_key_columns], columns[n_key_columns:]).summed()

        buffer, n_unmerged = [], 0
        for block in blocks:
            deltas, *other_columns = _decompress_columns(block)
            buffer.append(
                [_downcast(np.cumsum(deltas, dtype=np.uint64)), *other_columns]
            )
            n_unmerged += len(deltas)
            if n_unmerged > max(_ROWS_PER_MERGE, len(buffer[0][0])):
                partial_sums = merge_chunks(buffer)
                buffer = [[*partial_sums.keys, *partial_sums.counts]]
                n_unmerged = 0
        return merge_chunks(buffer) if buffer else None


def _downcast(column: np.ndarray) -> np.ndarray:
    return column.astype(np.min_scalar_type(int(column.max(initial=0))), copy=False)


def _compress_columns(
    compressor: zstandard.ZstdCompressor, columns: list[np.ndarray]
) -> bytes:
    """Serialize columns as a header (column count and byte widths) followed by each column's compressed byte planes.

    Plane ``i`` holds byte ``i`` of every value. Planes are entropy-coded separately because high-order bytes vary
    much less than low-order bytes.
    """
    columns = [_downcast(column) for column in columns]
    stream = compressor.compressobj(sum(column.nbytes for column in columns))
    chunks = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _decompress_columns(block: bytes) -> Iterator[np.ndarray]:
    widths = block[1 : block[0] + 1]
    planes = np.frombuffer(
        zstandard.decompress(block[block[0] + 1 :]), np.uint8
    ).reshape(sum(widths), -1)
    for width in widths:
        yield np.frombuffer(planes[:width].T.tobytes(), f"u{width}")
        planes = planes[width:]
