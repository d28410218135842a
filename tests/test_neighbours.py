"""Tests for nearest-neighbour search and SMOTE against brute-force search over one-hot vectors."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from keepline.learning import kd_tree, neighbours
from keepline.learning.features import PRODUCTION_FEATURES
from keepline.learning.kd_tree import nearest
from keepline.operators import ordered
from keepline.plans.preparation.jobs import minority_neighbours, smote_oversample
from keepline.runtime import create_local_dataframe
from tests.support import (
    assert_same_rows,
    build_dense_features,
    to_pandas,
    get_physical_plan,
    read_usable_customers,
    write_tables,
)


def pairwise_distances(vectors):
    distances = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def make_customers(n_churned, n_retained):
    return [
        dict(
            customerid=f"c{n}",
            tenure=n * n,
            monthlycharges=20.0,
            contract="Monthly",
            churn=int(n < n_churned),
        )
        for n in range(n_churned + n_retained)
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(1, 500),
    st.integers(1, 7),
    st.sampled_from([1, 4, 1000]),
)
def test_kd_tree_matches_brute_force(seed, n_targets, k, n_levels):
    rng = np.random.default_rng(seed)
    n_points = n_targets + 40
    points = np.hstack(
        [
            rng.integers(-1, 3, (n_points, 3)),
            rng.integers(0, n_levels, (n_points, 2)) / 4,
        ]
    )
    vectors = np.hstack([points[:, :3] == code for code in range(3)] + [points[:, 3:]])
    squared_distances = ((vectors[n_targets:, None] - vectors[:n_targets]) ** 2).sum(
        axis=2
    )

    distances, indices = nearest(points[n_targets:], points[:n_targets], 3, k)
    assert np.array_equal(
        indices[:, :n_targets],
        np.argsort(squared_distances, axis=1, kind="stable")[:, :k],
    )
    assert np.array_equal(
        distances[:, :n_targets], np.sort(squared_distances, axis=1)[:, :k]
    )
    assert (indices[:, n_targets:] == n_targets).all()


def test_kd_tree_skips_comparing_constant_categorical_columns(monkeypatch):
    widths = set()
    original_distances = kd_tree._distances
    monkeypatch.setattr(
        kd_tree,
        "_distances",
        lambda queries, *args: widths.add(queries.shape[1])
        or original_distances(queries, *args),
    )
    numeric_features = np.random.default_rng(1).integers(0, 20, (500, 2)) / 4
    points = np.hstack([np.tile([2, -1, 0], (500, 1)), numeric_features])
    squared_distances = ((numeric_features[:, None] - numeric_features) ** 2).sum(
        axis=2
    )
    assert np.array_equal(
        nearest(points, points, 3, 6)[1],
        np.argsort(squared_distances, axis=1, kind="stable")[:, :6],
    )
    assert widths == {2}
    assert np.array_equal(
        nearest(points + [1, 1, 0, 0, 0], points, 3, 6)[0],
        3 + np.sort(squared_distances, axis=1)[:, :6],
    )


@pytest.mark.parametrize(
    ("tables", "rows_per_piece"),
    [("medium_dir", 100), ("awkward_dir", 10), ("small_dir", 10**6)],
)
def test_minority_neighbours_match_brute_force(
    spark, request, configure, monkeypatch, tables, rows_per_piece
):
    data_dir = request.getfixturevalue(tables)
    configure("spark.keepline.minRowsPerPiece", rows_per_piece)
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_ROWS", rows_per_piece)
    customers = read_usable_customers(data_dir)
    churned = customers.churn == 1
    distances = pairwise_distances(
        build_dense_features(customers, PRODUCTION_FEATURES)[churned]
    )
    index_by_id = {
        customer_id: index
        for index, customer_id in enumerate(customers.customerid[churned])
    }

    result = to_pandas(minority_neighbours(spark, data_dir))
    source_idx = result.customerid.map(index_by_id)
    neighbour_idx = result.neighbour_id.map(index_by_id)
    assert (
        len(result)
        == len(set(zip(source_idx, neighbour_idx, strict=True)))
        == 5 * len(index_by_id)
    )
    assert np.allclose(
        result.distance, distances[source_idx, neighbour_idx], rtol=0, atol=1e-9
    )
    assert np.allclose(
        result.distance,
        np.sort(distances, axis=1)[source_idx, result.neighbour_rank - 1],
        rtol=0,
        atol=1e-9,
    )


def make_duplicate_points(spark):
    """Create a DataFrame with seven duplicate points at each of 0, 1 and 2, and a single point at 3."""
    rows = ((f"c{n:02}", [0], [float(n // 7)]) for n in range(22))
    return create_local_dataframe(
        spark, rows, "id string, codes array<int>, numbers array<double>"
    ).checkpoint()


def test_duplicate_point_join_keys_exclude_point_array(spark, as_if_large):
    plan = get_physical_plan(
        neighbours.find_nearest_neighbours(
            make_duplicate_points(spark), "id", n_codes=1
        )
    )
    join_keys = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert join_keys and not any("point#" in line for line in join_keys)


def test_hash_collisions_are_not_treated_as_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(
        neighbours,
        "_hashed",
        lambda points: points.withColumn("point_hash", size("point")),
    )
    result = (
        neighbours.find_nearest_neighbours(
            make_duplicate_points(spark), "id", n_codes=1
        )
        .orderBy("id")
        .collect()
    )
    expected = [
        sorted((abs(n // 7 - m // 7), f"c{m:02}") for m in range(22) if m != n)[:5]
        for n in range(22)
    ]
    assert [
        [(neighbour.distance, neighbour.neighbour_id) for neighbour in row.neighbours]
        for row in result
    ] == expected


def test_block_visits_per_point_stay_stable_as_rows_and_blocks_grow_tenfold(spark):
    def count_block_visits(n_points):
        rng = np.random.default_rng(n_points)
        codes = rng.integers(0, 2, (n_points, 3))
        noise = rng.random((n_points, 3))
        codes[noise < 0.01] = -1
        codes[noise > 0.99] = rng.integers(2, n_points // 10, (noise > 0.99).sum())
        rows = enumerate(np.hstack([codes, rng.normal(size=(n_points, 2))]).tolist())
        points_df = create_local_dataframe(
            spark,
            ((str(key), point) for key, point in rows),
            "id string, point array<double>",
        )
        result_df = neighbours.search_home_blocks(
            points_df, n_points, n_points // 500, n_codes=3, k=5
        )
        return to_pandas(result_df.select("block", size("visits").alias("n")))

    small_run = count_block_visits(12_000)
    large_run = count_block_visits(120_000)
    assert large_run.n.mean() < 1.5 * small_run.n.mean() and large_run.n.quantile(
        0.99
    ) < 1.5 * small_run.n.quantile(0.99)
    assert large_run.n.max() < large_run.block.nunique() / 5


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_smote_interpolates_between_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    customers = read_usable_customers(data_dir)
    vectors = np.roll(build_dense_features(customers, PRODUCTION_FEATURES), 2, axis=1)
    index_by_id = {
        customer_id: index for index, customer_id in enumerate(customers.customerid)
    }
    fifth_nearest = np.full(len(customers), -1.0)
    fifth_nearest[customers.churn == 1] = np.sort(
        pairwise_distances(vectors[customers.churn == 1]), axis=1
    )[:, 4]

    result = to_pandas(smote_oversample(spark, data_dir))
    real = result[result.copy_no == 0]
    synthetic = result[result.copy_no > 0]
    assert (
        (result.churn == 1).sum()
        == (result.churn == 0).sum()
        == (customers.churn == 0).sum()
    )
    assert sorted(real.customerid) == sorted(index_by_id)
    assert real[["neighbour_id", "gap"]].isna().all(axis=None)
    assert np.allclose(
        np.stack(real.features), vectors[real.customerid.map(index_by_id)]
    )

    source_idx = synthetic.customerid.map(index_by_id)
    neighbour_idx = synthetic.neighbour_id.map(index_by_id)
    delta = vectors[neighbour_idx] - vectors[source_idx]
    gap = synthetic.gap.to_numpy()[:, None]
    assert (source_idx != neighbour_idx).all() and (
        customers.churn[neighbour_idx] == 1
    ).all()
    assert np.allclose(np.stack(synthetic.features), vectors[source_idx] + gap * delta)
    assert (np.linalg.norm(delta, axis=1) <= fifth_nearest[source_idx] + 1e-9).all()
    assert 0 <= gap.min() < 0.1 and 0.9 < gap.max() <= 1
    copies = synthetic.groupby("customerid").copy_no.agg(sorted)
    assert all(
        copy_numbers == list(range(1, len(copy_numbers) + 1)) for copy_numbers in copies
    )


def test_smote_allocates_remainder_without_ranking_entire_minority_class(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_slice_groups = ordered.slice_groups
    monkeypatch.setattr(
        ordered,
        "slice_groups",
        lambda df, *args: row_counts.append(df.count())
        or original_slice_groups(df, *args),
    )
    result_df = smote_oversample(
        spark, write_tables(tmp_path, subscriber_silver=make_customers(400, 1000))
    )
    assert to_pandas(result_df.groupBy("copy_no").count().orderBy("copy_no"))[
        "count"
    ].tolist() == [1400, 400, 200]
    assert max(row_counts) < 10


def test_smote_is_independent_of_block_size(spark, awkward_dir, configure):
    expected = smote_oversample(spark, awkward_dir).toArrow()
    configure("spark.keepline.minRowsPerPiece", 10)
    assert_same_rows(smote_oversample(spark, awkward_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("n_churners", "n_stayers", "n_pairs", "n_added"),
    [
        (0, 0, 0, 0),
        (0, 4, 0, 0),
        (1, 4, 0, 0),
        (2, 9, 2, 7),
        (9, 3, 6, 6),
        (3, 3, 6, 0),
    ],
)
def test_smote_handles_small_and_empty_classes(
    spark, tmp_path, n_churners, n_stayers, n_pairs, n_added
):
    data_dir = write_tables(
        tmp_path, subscriber_silver=make_customers(n_churners, n_stayers)
    )
    assert minority_neighbours(spark, data_dir).count() == n_pairs
    result = to_pandas(smote_oversample(spark, data_dir))
    assert len(result) == n_churners + n_stayers + n_added
    assert all(features[1] == 0 for features in result.features)
