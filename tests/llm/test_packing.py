"""Test tokenization, planning and sequence packing for exact token IDs, lossless round trips and low padding."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keepline.llm.jobs import packed_pieces
from keepline.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    default_tokenizer_path,
    solve_subset_sum,
    pack_pieces,
    plan_sequences,
    plan_with_splits,
)
from keepline.llm.tokens import BatchTokenizer
from keepline.runtime import create_local_dataframe
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_edge_case_texts,
    sort_rows,
    prose,
)
from tests.support import to_pandas, read_arrow_table

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
FRAGMENTS = [
    "a",
    "The",
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "ll",
    "7",
    ".",
    "é",
    "ß",
    "×",
    "漢",
    "\xa0",
    "\x85",
    "\x1c",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def batch_tokenizer():
    return BatchTokenizer(default_tokenizer_path().read_text(encoding="utf-8"))


def encode_to_lists(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@deterministic_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(
    batch_tokenizer, plain_ids, texts
):
    assert encode_to_lists(batch_tokenizer, texts) == [
        plain_ids(text) for text in texts
    ]


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = default_tokenizer_path().with_name("word_bpe_49k.json")
    texts = make_edge_case_texts()[1:8]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(BatchTokenizer(path.read_text(encoding="utf-8")), texts) == [
        encoding.ids for encoding in expected
    ]


@deterministic_settings
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    solution = solve_subset_sum(available, capacity)
    assert all(0 < count <= available[length] for length, count in solution.items())
    assert sum(length * count for length, count in solution.items()) == max(
        n for n in map(sum, choices) if n <= capacity
    )


def test_plan_for_billions_of_pieces_is_compact_and_uses_each_once():
    rng = random.Random(1)
    histogram = {n: rng.randrange(1, 10**10 // n) for n in range(1, 513)}
    used_counts = Counter()
    n_sequences = 0
    plan = list(plan_sequences(histogram, 512))
    for pattern, n_repeats in plan:
        assert sum(length * count for length, count in pattern.items()) <= 512
        used_counts.update(
            {length: count * n_repeats for length, count in pattern.items()}
        )
        n_sequences += n_repeats
    assert used_counts == histogram and len(plan) < 2000
    assert (
        sum(length * count for length, count in histogram.items()) / (512 * n_sequences)
        > 0.999
    )


def test_exact_fits_beat_first_fit_decreasing():
    assert list(plan_sequences({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


@settings(deterministic_settings, max_examples=60)
@given(st.dictionaries(st.integers(1, 200), st.integers(1, 10**6), max_size=5))
def test_splitting_bounds_padding_for_any_length_distribution(histogram):
    splits, patterns = plan_with_splits(histogram, 200, max_padding=0.01)
    assert all(sum(parts) == length for length, parts in splits.items())
    assert (
        sum(n for _, n in patterns)
        <= 1.01 * sum(length * n for length, n in histogram.items()) / 200 + 1
    )


def test_poorly_fitting_pieces_are_split_without_losing_tokens(spark, plain_ids):
    texts = ["a " * 1100] * 90 + [prose(1)]
    pieces = to_pandas(
        pack_pieces(tokenize_into_pieces(make_documents(spark, texts)))
    ).sort_values(["doc_id", "start"])
    assert (
        pieces.sequence_id.nunique() <= 50
        and pieces.groupby("sequence_id").length.sum().max() <= 2048
    )
    assert (
        pieces.groupby("doc_id").length.cumsum() - pieces.length == pieces.start
    ).all()
    actual = [
        np.frombuffer(b"".join(buffers), "<u4").tolist()
        for _, buffers in pieces.groupby("doc_id").ids
    ]
    assert actual == [[*plain_ids(text), 1] for text in texts]


def test_edge_case_rows_round_trip_through_sequences(spark, plain_ids):
    rows = [
        *make_edge_case_rows(5000),
        *((100 + n, "the same short text") for n in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows, clashing=True), capacity=48),
        48,
        max_padding=1,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, capacity=48, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        padded_length = row.n_tokens if row.n_tokens.bit_count() == 1 else 48
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * (
            padded_length - row.n_tokens
        )

    actual = []
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.doc_tokens, piece.start, ids.tolist()))
    tokenized_docs = [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), start, ids[start : start + 48])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 48)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    schema = "doc_id int, start int, length int, offset string, rank string"
    pieces_df = create_local_dataframe(
        spark, [(1, 0, 3, "old", "mine"), (2, 0, 5, "old", "mine")], schema
    )
    assert sorted(pack_pieces(pieces_df, 8).collect()) == [
        (1, 0, 3, 5, "mine", 0),
        (2, 0, 5, 0, "mine", 0),
    ]
    assert pack_pieces(tokenize_into_pieces(make_documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack_pieces(pieces_df, 4)


def test_job_packs_every_token_once_with_low_padding(spark, medium_dir, plain_ids):
    pieces = to_pandas(packed_pieces(spark, medium_dir)).sort_values(
        ["sequence_id", "offset"]
    )
    ids_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 1]
        for row in read_arrow_table(medium_dir, "documents").to_pylist()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[piece.doc_id], "<u4")[piece.start :][: piece.length]
        )
    lengths_by_sequence = pieces.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - pieces.length == pieces.offset).all()
    assert (
        lengths_by_sequence.sum().max() == 2048
        and lengths_by_sequence.sum().mean() > 0.995 * 2048
    )
