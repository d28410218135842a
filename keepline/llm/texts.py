"""Utilities for Arrow string arrays: wrapping batch functions as Spark UDFs and splitting text into words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from keepline.llm.arrays import batch_by_size, lengths_to_offsets

MAX_BATCH_BYTES = 2 << 20


def iter_text_batches(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield ``texts`` in order, in batches of up to ``max_bytes``. Nulls become empty strings; texts are never split."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    for batch_slice in batch_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[batch_slice]
        # Arrow's pool would otherwise retain the memory freed after each batch while NumPy allocates more from the OS.
        pa.default_memory_pool().release_unused()


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: pa.DataType,
) -> Column:
    """Apply ``batch_fn`` to ``text_col`` as an Arrow UDF, in size-bounded slices regardless of Spark's batch size."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(batch_fn, iter_text_batches(batch))

    return arrow_udf(apply_to_batches, from_arrow_type(return_type))(text_col)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of ``texts`` as a ragged array ``(data, offsets)``."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets, inverting ``byte_view``. ``data_type`` must be string or binary."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` as a ragged array."""
    concatenated = byte_view(texts)[0].tobytes().decode()
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: ``codes`` is a ragged array of indices into ``distinct``.

    This lets word-level computations run once per distinct word.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split ``texts`` on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
