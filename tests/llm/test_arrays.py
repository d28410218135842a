"""Test the NumPy and Arrow helpers against plain Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import tallies
from keepline.llm.arrays import (
    batch_by_size,
    lengths_to_offsets,
    row_sums,
    stable_argsort,
)
from keepline.llm.hash_arrays import open_table, write_shard
from keepline.llm.tallies import Tallies
from keepline.llm.texts import Words, iter_text_batches
from tests.llm.corpus import split_words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
keys = st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1))


@deterministic_settings
@given(st.lists(keys))
def test_stable_argsort_matches_numpy(values):
    array = np.array(values, np.uint64)
    assert stable_argsort(array).tolist() == np.argsort(array, kind="stable").tolist()


@deterministic_settings
@given(st.lists(st.lists(st.integers(-9, 9))))
def test_row_sums_include_empty_rows(rows):
    values = np.array([value for row in rows for value in row], np.int8)
    assert row_sums(
        values, lengths_to_offsets([len(row) for row in rows])
    ).tolist() == [sum(row) for row in rows]


@deterministic_settings
@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_batches_cover_all_rows_within_size_limit(sizes, limit):
    batches = [
        sizes[batch_slice] for batch_slice in batch_by_size(np.array(sizes), limit)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(len(batch) == 1 or sum(batch) <= limit for batch in batches)


@deterministic_settings
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x1c\xa0é")))
def test_words_split_on_ascii_whitespace_in_every_batch(texts):
    actual = []
    for words in map(
        Words.of, iter_text_batches(pa.array(texts, pa.string()), max_bytes=12)
    ):
        actual += [
            words.distinct.take(codes).to_pylist()
            for codes in np.split(words.codes, words.offsets[1:-1])
        ]
    assert actual == [split_words(text) for text in texts]


def test_tallies_round_trip_through_blocks_and_sum_by_key(monkeypatch):
    monkeypatch.setattr(tallies, "_ROWS_PER_MERGE", 50)
    rng = np.random.default_rng(1)
    expected = Counter()
    blocks = {}
    for max_key in (3, 300, 2**20, 2**64 - 1, 3, 300):
        first_keys, second_keys = rng.integers(
            0, max_key, (2, 400), np.uint64, endpoint=True
        )
        counts = rng.integers(1, 256, 400, np.uint8)
        for *key, count in zip(
            first_keys.tolist(), second_keys.tolist(), counts.tolist(), strict=True
        ):
            expected[tuple(key)] += count
        for shard, block in (
            Tallies([first_keys, second_keys], [counts]).summed().blocks(3)
        ):
            blocks.setdefault(shard, []).append(block)
    shards = [Tallies.from_blocks(shard_blocks, 2) for shard_blocks in blocks.values()]
    actual = [
        row
        for shard in shards
        for row in zip(*(c.tolist() for c in (*shard.keys, *shard.counts)), strict=True)
    ]
    assert sorted(actual) == sorted((*key, count) for key, count in expected.items())


def test_table_lookup_returns_stored_rows_and_zeros_for_missing_hashes(tmp_path):
    rng = np.random.default_rng(2)
    hashes = np.unique(
        np.append(
            rng.integers(0, 2**64, 30_000, np.uint64),
            np.array([0, 2**64 - 1], np.uint64),
        )
    )
    values = np.column_stack(
        [rng.integers(1, 700, len(hashes)), rng.integers(0, 2, len(hashes)) << 40]
    )
    is_stored = (hashes % 3 != 1) & (rng.random(len(hashes)) < 0.7)
    first_mask, _, last_mask = (is_stored & (hashes % 3 == shard) for shard in range(3))
    files = [
        write_shard(str(tmp_path), hashes[mask], list(values[mask].T))
        for mask in (first_mask, last_mask)
    ]
    lookup = open_table(str(tmp_path), [files[0], None, files[1]], width=2)
    assert np.array_equal(lookup(hashes), values * is_stored[:, None])
