"""Distributed n-gram counting that stores the statistics needed for Kneser-Ney smoothing.

Words are counted and assigned ids first. Each n-gram order then takes one shuffle, with the highest order counted
directly from the texts. Every distinct n-gram emits two records to the next lower order: one increments its
suffix's continuation count, and the other passes its count to its prefix. A lower-order entry therefore has
``CONTEXT_WIDTH`` values: its own count, the sum of its successors' counts, and the number of successors with a
count of 1, 2 and 3+.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.llm.arrays import hash_columns, lengths_to_offsets
from keepline.llm.hash_arrays import distribute_to_executors, open_table, write_shard
from keepline.llm.tallies import Tallies
from keepline.llm.texts import Words, hash_strings, iter_text_batches
from keepline.runtime import get_shuffle_partitions

CONTEXT_WIDTH = 5
START_ID, _FIRST_WORD_ID = 1, 2
# Words never contain whitespace, so a newline is safe to use as the end-of-text token.
_END_TOKEN = pa.array(["\n"])
_MAX_BATCH_BYTES = 8 << 20
_MIN_SHARD_TOKENS = 50_000

# Each row is either a block of counts to shuffle to a shard, or a report on a written shard for the driver.
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "order": pa.int32(),
        "file": pa.string(),
        "sums": pa.list_(pa.int64()),
    }
)
_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class CountTable:
    """Metadata for a stored count table: its files, ``total`` count, and counts-of-counts for 1, 2, 3, 4 and 5+."""

    folder: str
    shard_files: list[str | None]
    total: int
    counts_of_counts: list[int]

    def open(self, width: int) -> Callable[[np.ndarray], np.ndarray]:
        return open_table(self.folder, self.shard_files, width)


@dataclass(frozen=True)
class TokenStream:
    """Texts flattened into one ``ids`` array, each as ``order - 1`` start tokens, its words and an end token.

    ``places`` holds the positions of the word and end tokens, ``offsets`` splits those positions by text, and
    ``counts`` holds each token's frequency in the vocabulary. Out-of-vocabulary words have id 0.
    """

    ids: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        vocab_lookup: Callable[[np.ndarray], np.ndarray],
        order: int,
    ) -> "TokenStream":
        hashes, codes, offsets = _tokenize_and_hash(texts)
        counts, word_ids = vocab_lookup(hash_columns([hashes])).T
        n_start_tokens = np.repeat(
            np.arange(1, len(texts) + 1) * (order - 1), np.diff(offsets)
        )
        positions = np.arange(len(codes)) + n_start_tokens
        ids = np.full(positions[-1] + 1, START_ID, np.min_scalar_type(word_ids.max()))
        ids[positions] = word_ids[codes]
        return cls(ids, positions, offsets, counts[codes])


def count_words(documents: DataFrame, folder: str) -> CountTable:
    """Build the vocabulary table, which maps each token to its count and id.

    Ids are assigned by descending frequency within each shard and interleaved across shards. Frequent words
    therefore get small ids, which compress well, without any coordination between shards.
    """
    n_shards = get_shuffle_partitions(documents.sparkSession)

    def count_partition(batches: _Batches) -> _Batches:
        for batch in batches:
            for texts in iter_text_batches(batch["text"], 2 * _MAX_BATCH_BYTES):
                hashes, codes, _ = _tokenize_and_hash(texts)
                yield _build_shard_messages(
                    Tallies([hashes], [np.bincount(codes).view(np.uint64)]), n_shards
                )

    def store_shard(shard: int, words: Tallies) -> _Batches:
        ranks = np.empty(len(words), np.int64)
        ranks[np.argsort(words.counts[0], kind="stable")[::-1]] = np.arange(len(words))
        ids = _FIRST_WORD_ID + ranks * n_shards + shard
        yield _build_shard_report(
            shard, 0, write_shard(folder, words.hashes, [*words.counts, ids]), words
        )

    blocks = documents.select("text").mapInArrow(
        count_partition, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    table = _build_count_table(
        _reduce_by_shard(blocks, 1, store_shard).collect(), 0, folder, n_shards
    )
    if table.total:
        distribute_to_executors(documents.sparkSession, folder)
    return table


def count_ngrams(
    documents: DataFrame,
    vocabulary: CountTable,
    max_order: int,
    folder: str,
    tokens_per_shard: int,
) -> list[CountTable]:
    """Build a count table for each n-gram order from 1 to ``max_order``, without pruning."""
    spark = documents.sparkSession
    min_shards = min(
        spark.sparkContext.defaultParallelism, vocabulary.total // _MIN_SHARD_TOKENS
    )
    n_shards = max(1, min_shards, math.ceil(vocabulary.total / tokens_per_shard))

    def count_partition(batches: _Batches) -> _Batches:
        vocab_lookup = vocabulary.open(2)
        for batch in batches:
            for texts in iter_text_batches(batch["text"], _MAX_BATCH_BYTES):
                stream = TokenStream.of(texts, vocab_lookup, max_order)
                ngrams = [
                    stream.ids[stream.places - lag]
                    for lag in reversed(range(max_order))
                ]
                yield _build_shard_messages(
                    Tallies(ngrams, [np.ones(len(stream.places), np.uint8)]).summed(),
                    n_shards,
                )

    def store_shard(order: int, shard: int, ngrams: Tallies) -> _Batches:
        yield _build_shard_report(
            shard, order, write_shard(folder, ngrams.hashes, ngrams.counts), ngrams
        )
        if order > 1:
            yield _build_shard_messages(
                _lower_order_contributions(ngrams).summed(), n_shards
            )

    messages = documents.select("text").mapInArrow(
        count_partition, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    for order in range(max_order, 0, -1):
        messages = _reduce_by_shard(messages, order, partial(store_shard, order))
    reports = messages.collect()
    if reports:
        distribute_to_executors(spark, folder)
    return [
        _build_count_table(reports, order, folder, n_shards)
        for order in range(1, max_order + 1)
    ]


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes and a ragged array of indices into them for each text's words and end token."""
    words = Words.of(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return (
        hash_strings(pa.concat_arrays([words.distinct, _END_TOKEN])),
        codes,
        lengths_to_offsets(words.counts + 1),
    )


def _lower_order_contributions(ngrams: Tallies) -> Tallies:
    is_observed = ngrams.counts[0] > 0
    key_columns = [column[is_observed] for column in ngrams.keys]
    counts = ngrams.counts[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    suffix_columns = [*key_columns[1:], zeros + 1, zeros, zeros, zeros, zeros]
    prefix_columns = [
        *key_columns[:-1],
        zeros,
        counts,
        counts == 1,
        counts == 2,
        counts > 2,
    ]
    columns = [
        np.concatenate(pair)
        for pair in zip(suffix_columns, prefix_columns, strict=True)
    ]
    return Tallies(columns[:-CONTEXT_WIDTH], columns[-CONTEXT_WIDTH:])


def _build_shard_messages(tallies: Tallies, n_shards: int) -> pa.RecordBatch:
    rows = [
        {"shard": shard, "block": block} for shard, block in tallies.blocks(n_shards)
    ]
    return pa.RecordBatch.from_pylist(rows, _MESSAGE_SCHEMA)


def _build_shard_report(
    shard: int, order: int, file: str, tallies: Tallies
) -> pa.RecordBatch:
    counts = tallies.counts[0]
    sums = [
        int(counts.sum()),
        *np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[1:].tolist(),
    ]
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "order": order, "file": file, "sums": sums}], _MESSAGE_SCHEMA
    )


def _reduce_by_shard(
    messages: DataFrame, n_keys: int, store_shard: Callable[[int, Tallies], _Batches]
) -> DataFrame:
    """Shuffle blocks by shard and call ``store_shard`` with each shard's summed counts. Reports pass through."""

    def reduce_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        reports = []

        def iter_blocks() -> Iterator[bytes]:
            for batch in batches:
                reports.append(batch.filter(batch["file"].is_valid()))
                yield from batch["block"].drop_null().to_pylist()

        if tallies := Tallies.from_blocks(iter_blocks(), n_keys):
            yield from store_shard(key[0].as_py(), tallies)
        yield from reports

    return messages.groupBy("shard").applyInArrow(
        reduce_shard, from_arrow_schema(_MESSAGE_SCHEMA)
    )


def _build_count_table(
    reports: list[Row], order: int, folder: str, n_shards: int
) -> CountTable:
    shard_reports = {
        report.shard: report for report in reports if report.order == order
    }
    total, *counts_of_counts = (
        sum(report.sums[index] for report in shard_reports.values())
        for index in range(6)
    )
    files = [
        shard_reports[shard].file if shard in shard_reports else None
        for shard in range(n_shards)
    ]
    return CountTable(folder, files, total, counts_of_counts)
