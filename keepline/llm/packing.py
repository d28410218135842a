"""Pack tokenized documents into training sequences with minimal padding.

Pieces of equal length are interchangeable, so packing is planned on a length histogram whose size is bounded by
the sequence capacity, regardless of corpus size. The minimum bin slack heuristic fills one sequence as tightly
as the remaining lengths allow, then repeats that pattern while enough pieces remain.
"""

import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    from_json,
    get,
    lit,
    rpad,
    sort_array,
    struct,
    substr,
    when,
)

from keepline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from keepline.llm.frames import content_hash, add_row_numbers
from keepline.llm.texts import from_byte_view, iter_text_batches
from keepline.llm.tokens import BatchTokenizer
from keepline.runtime import new_scratch_path, create_local_dataframe
from keepline.sources.tables import overwrite_table

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLAN_SCHEMA = "length bigint, runs array<struct<first: bigint, per_sequence: bigint, sequence_id: bigint, offset: bigint>>"

# ({piece length: pieces per sequence}, number of sequences that use this pattern)
PackingPattern = tuple[dict[int, int], int]


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_path: str | Path | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). Null or empty text yields only ``eos_id``. Rows with a null or duplicate ``doc_id``
    are included; other columns are ignored. ``tokenizer_path`` is read only by the application, not by executors.
    """
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
            doc_ids = batch["doc_id"]
            for texts in iter_text_batches(batch["text"]):
                yield _pieces(doc_ids, *tokenizer.encode(texts), capacity, eos_id)
                doc_ids = doc_ids[len(texts) :]

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary"
    )
    return documents_df.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = 0.01,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and a token ``offset`` within that sequence.

    ``pieces_df`` must have ``doc_id``, ``start``, ``ids`` and a ``length`` between 1 and ``capacity``. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others pass through. Pieces of equal length are
    assigned in a deterministic pseudorandom order. Pieces are split further only if the sequence count would
    exceed the theoretical minimum by more than the ``max_padding`` fraction, as can happen when many share a
    length that packs poorly. ``finish`` is applied after splitting and before the pieces are materialized and
    shuffled, so it can drop data the caller doesn't need.
    """
    spark = pieces_df.sparkSession

    def materialize(df: DataFrame) -> DataFrame:
        wrapped_df = finish(df).select("length", struct("*").alias("piece"))
        hashed_df = wrapped_df.withColumn("identity", content_hash(wrapped_df, "piece"))
        return overwrite_table(
            hashed_df, new_scratch_path(spark, "pieces"), compression="zstd"
        )

    staged_df = materialize(pieces_df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )
    splits, patterns = plan_with_splits(histogram, capacity, max_padding)
    if splits:
        staged_df = materialize(_split_pieces(pieces_df, splits, capacity))

    # Safe to broadcast: the plan size is bounded by the capacity alone; see ``plan_sequences``.
    plan_df = broadcast(
        create_local_dataframe(spark, _runs_by_length(patterns).items(), _PLAN_SCHEMA)
    )
    ranked_df = add_row_numbers(staged_df, "length", "identity", "rank")
    run = element_at(F.filter("runs", lambda run: run["first"] <= col("rank")), -1)
    assigned_df = ranked_df.join(plan_df, "length").select(
        "piece", "length", "rank", run.alias("run")
    )
    piece = (
        col("piece")
        .withField(
            "sequence_id",
            expr("run.sequence_id + (rank - run.first) div run.per_sequence"),
        )
        .withField(
            "offset",
            expr("run.offset + (rank - run.first) % run.per_sequence * length"),
        )
    )
    return assigned_df.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. ``ids`` is padded to ``capacity``
    with ``pad_id``, unless the token count is already a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def plan_with_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[dict[int, list[int]], list[PackingPattern]]:
    """Return the required splits (piece length to part lengths) and the resulting packing patterns.

    While padding exceeds the limit, the longest piece in each underfilled pattern is split at a power of two.
    """

    def split_at_power_of_two(length: int) -> list[int]:
        prefix_length = 1 << (length - 1).bit_length() - 1
        return [prefix_length, length - prefix_length]

    min_fill = capacity / (1 + max_padding)
    max_sequences = math.ceil(_count_tokens(histogram) / min_fill)
    parts_by_length = {length: [length] for length in histogram}
    while True:
        counts: Counter[int] = Counter()
        for length, parts in parts_by_length.items():
            for part in parts:
                counts[part] += histogram[length]
        patterns = list(plan_sequences(counts, capacity))
        lengths_to_split = {
            max(pattern) for pattern, _ in patterns if _count_tokens(pattern) < min_fill
        } - {1}
        if (
            not lengths_to_split
            or sum(n_sequences for _, n_sequences in patterns) <= max_sequences
        ):
            return {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }, patterns
        for length, parts in parts_by_length.items():
            parts_by_length[length] = [
                subpart
                for part in parts
                for subpart in (
                    split_at_power_of_two(part) if part in lengths_to_split else [part]
                )
            ]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that cover every piece in ``histogram``.

    Each pattern starts with the longest remaining piece, which would be the hardest to place later. Repeating a
    pattern reduces the count of one of its lengths to below ``capacity`` and to less than half its previous value,
    so there are at most about ``capacity * log2(capacity)`` patterns.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] = pattern.get(longest, 0) + 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield dict(sorted(pattern.items(), reverse=True)), n_sequences


def solve_subset_sum(available: Mapping[int, int], target: int) -> dict[int, int]:
    """Return piece counts by length whose total length is closest to ``target`` without exceeding it.

    Prefers lengths listed earlier in ``available``. Bit ``s`` of ``reachable`` is set if a subset of the pieces
    processed so far sums to ``s``.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for length, count in available.items():
        if reachable >> target:
            break
        if n_usable := min(count, target // length):
            history.append((length, reachable))
            multiplier = 1
            while n_usable:
                reachable |= reachable << multiplier * length & target_mask
                n_usable -= multiplier
                multiplier = min(2 * multiplier, n_usable)

    total, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] = selected.get(length, 0) + 1
    return selected


def _count_tokens(counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in counts.items())


def _split_pieces(
    pieces_df: DataFrame, splits: Mapping[int, list[int]], capacity: int
) -> DataFrame:
    spans = [
        list(pairwise(accumulate(splits.get(length, [length]), initial=0)))
        for length in range(capacity + 1)
    ]
    spans_by_length = from_json(lit(json.dumps(spans)), "array<array<array<int>>>")
    # ``length`` temporarily holds each part's [start, end) span within its piece.
    exploded_df = pieces_df.withColumn(
        "length", explode(get(spans_by_length, col("length").cast("int")))
    )
    part_start = col("length")[0]
    part_length = col("length")[1] - col("length")[0]
    ids = substr(
        "ids",
        part_start * _TOKEN_ID_DTYPE.itemsize + 1,
        part_length * _TOKEN_ID_DTYPE.itemsize,
    )
    return exploded_df.withColumns(
        {
            "start": col("start") + part_start,
            "length": part_length.cast("long"),
            "ids": ids,
        }
    )


def _runs_by_length(
    patterns: Iterable[PackingPattern],
) -> dict[int, list[dict[str, int]]]:
    """Map each length to its runs: ranges of piece ranks assigned to the sequences of a single pattern."""
    runs = defaultdict(list)
    n_assigned = Counter()
    sequence_id = 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, count in pattern.items():
            run = {
                "first": n_assigned[length],
                "per_sequence": count,
                "sequence_id": sequence_id,
                "offset": offset,
            }
            runs[length].append(run)
            n_assigned[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return runs


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(n_pieces))
    starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    ids_with_eos = np.insert(
        token_ids.astype(_TOKEN_ID_DTYPE, copy=False), offsets[1:], eos_id
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": from_byte_view(
                ids_with_eos.view(np.uint8),
                lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize,
                pa.binary(),
            ),
        }
    )
