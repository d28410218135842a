"""Test SimHash fingerprints, multi-index search and connected components against brute-force references."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from keepline.llm.components import EDGE_SCHEMA, connected_components
from keepline.llm.hamming import (
    choose_optimal_segments,
    split_into_segments,
    link_fingerprints,
)
from keepline.llm.jobs import near_duplicate_groups
from keepline.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from keepline.runtime import create_local_dataframe
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    make_edge_case_rows,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)
from tests.support import read_arrow_table


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def reference_component_labels(fingerprints, labels, max_distance):
    values = np.array(fingerprints, np.int64).view(np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def flip_bits(value, n_bits, rng, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, n_bits))


@pytest.fixture
def many_tasks(configure, as_if_large):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.keepline.maxBroadcastBytes", 1)


def test_short_text_fingerprint_equals_hash_of_normalized_text(spark):
    row = (
        make_documents(spark, [" Two\tWÖRDS "])
        .select(fingerprint("text"), xxhash64(lit("two wÖrds")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(
    ("max_distance", "n_segments"), [(4, 2), (4, 3), (0, 3), (7, 5)]
)
def test_multi_index_components_match_all_pairs_search(spark, max_distance, n_segments):
    rng, values = random.Random(max_distance), {0, 2**64 - 1, 2**63}
    for _ in range(400):
        base_value = rng.getrandbits(64)
        values |= {
            base_value,
            flip_bits(base_value, max_distance + rng.randrange(2), rng),
        }
    values |= {
        flip_bits(0, rng.randrange(3, 9), rng, range(32, 64)) for _ in range(400)
    }
    values = sorted(map(signed, values))
    fingerprints_df = create_local_dataframe(
        spark, zip(values + values), "fingerprint bigint"
    )
    actual = dict(
        connected_components(
            link_fingerprints(fingerprints_df, max_distance, n_segments, block_size=16)
        ).collect()
    )
    assert [actual.get(value, value) for value in values] == reference_component_labels(
        values, values, max_distance
    )


def test_segment_width_increases_with_corpus_size():
    assert [
        (segment.n_bits, segment.radius)
        for segment in choose_optimal_segments(10**5, 4)
    ] == [(22, 1), (21, 1), (21, 0)]
    assert [
        (segment.n_bits, segment.radius)
        for segment in choose_optimal_segments(10**10, 4)
    ] == [(32, 2), (32, 1)]
    with pytest.raises(ValueError, match="segments"):
        split_into_segments(1, 4)


def test_connects_chain_and_star_graphs_across_partitions(spark, many_tasks):
    chain = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges += [(2000, leaf) for leaf in range(1000, 1200)]
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )
    assert sorted(
        connected_components(
            create_local_dataframe(spark, edges, EDGE_SCHEMA)
        ).collect()
    ) == sorted(expected.items())


def test_edge_case_fingerprints_and_components_match_reference(spark, many_tasks):
    rows = [
        *make_edge_case_rows(),
        (None, prose(1)),
        (70, prose(2).upper().replace("É", "é").replace("Ü", "ü")),
    ]
    fingerprints = [signed(reference_simhash(text)) for _, text in rows]
    component_ids = reference_component_labels(
        fingerprints, [999 if doc_id is None else doc_id for doc_id, _ in rows], 4
    )
    expected = zip(
        (doc_id for doc_id, _ in rows),
        fingerprints,
        (None if n == 999 else n for n in component_ids),
        strict=True,
    )
    result_df = group_near_duplicates(make_documents(spark, rows, clashing=True))
    assert collect_sorted_rows(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    original = prose(1, 3000)
    canonical_rows = [
        (1, original),
        (4, prose(2)),
        (None, prose(3)),
        (5, None),
        (4, prose(4)),
    ]
    duplicate_rows = [
        (2, original),
        (3, f"{original} And more."),
        (None, original),
        *canonical_rows[1:3],
        (6, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, duplicate_rows + canonical_rows, clashing=True)
    )
    assert collect_sorted_rows(deduplicated_df, "*") == collect_sorted_rows(
        make_documents(spark, canonical_rows, clashing=True), "*"
    )
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_dir):
    documents = read_arrow_table(medium_dir, "documents").to_pydict()
    fingerprints = [reference_simhash(text) for text in documents["text"]]
    component_ids = reference_component_labels(
        [signed(value) for value in fingerprints], documents["doc_id"], 4
    )
    expected = zip(
        documents["doc_id"],
        (f"{value:016x}" for value in fingerprints),
        component_ids,
        strict=True,
    )
    assert len(set(component_ids)) < len(set(fingerprints))
    assert collect_sorted_rows(
        near_duplicate_groups(spark, medium_dir), "*"
    ) == sort_rows(expected)
