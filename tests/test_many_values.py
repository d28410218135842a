"""Tests for high-cardinality categorical columns containing free-text notes. The notes are synthetic test data."""

import re

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col, lit

from keepline.catalog import get_equivalent_sql
from keepline.learning.features import EXPERIMENT_FEATURES, PRODUCTION_FEATURES, Encoder
from keepline.plans.preparation.jobs import index_categories, minority_neighbours
from keepline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    read_arrow_table,
    read_usable_customers,
    write_tables,
)

N_NOTES = 25_000


@pytest.fixture(scope="module")
def noted_dir(small_dir, tmp_path_factory):
    customers, records = (
        read_arrow_table(small_dir, name).to_pylist()
        for name in ("subscriber_silver", "subscriber_bronze")
    )

    def append_note_rows(rows, n_notes):
        notes = (
            {
                "customerid": f"N{i}",
                "paymentmethod": f"note {i}",
                "contract": f"note {i}",
            }
            for i in range(n_notes)
        )
        return [
            *rows,
            *(rows[index % len(rows)] | note for index, note in enumerate(notes)),
        ]

    tables = {
        "subscriber_silver": append_note_rows(customers, N_NOTES),
        "subscriber_bronze": append_note_rows(records, 300),
    }
    return write_tables(tmp_path_factory.mktemp("noted"), n_files=4, **tables)


def test_loaded_encoder_keeps_full_vocabulary_and_produces_sparse_vectors(
    spark, noted_dir, tmp_path
):
    customers = read_table(spark, noted_dir, "subscriber_silver").filter(
        PRODUCTION_FEATURES.usable()
    )
    Encoder.standardising(customers, PRODUCTION_FEATURES).save(
        str(tmp_path / "encoder")
    )
    encoder = Encoder.load(spark, str(tmp_path / "encoder"))
    values = sorted(read_usable_customers(noted_dir).paymentmethod.dropna().unique())
    assert len(encoder.vocabulary.inlined["paymentmethod"]) == 100 and encoder.widths[
        "paymentmethod"
    ] == len(values)
    for row in encoder.with_features(
        encoder.encode(customers.filter("customerid LIKE 'N%777'"))
    ).collect():
        assert isinstance(row.features, SparseVector) and len(
            row.features.indices
        ) <= len(PRODUCTION_FEATURES.names)
        assert (
            row.features[
                encoder.first_slots["paymentmethod"] + values.index(row.paymentmethod)
            ]
            == 1
        )


@pytest.mark.parametrize("encoding", [Encoder.standardising, Encoder.unit_variance])
def test_sparse_vectors_match_dense_vectors(spark, awkward_dir, encoding):
    customers = read_table(spark, awkward_dir, "subscriber_silver").filter(
        EXPERIMENT_FEATURES.usable()
    )
    encoder = encoding(
        customers.withColumn("partner", lit(None).cast("string")).filter("tenure < 9"),
        EXPERIMENT_FEATURES,
    )
    vectors_df = encoder.with_features(encoder.encode(customers))
    sparse, dense = zip(
        *vectors_df.select(
            vector_to_array(col("features")), encoder.vector()
        ).collect(),
        strict=True,
    )
    assert np.allclose(sparse, dense)


@pytest.mark.parametrize("encoding", [Encoder.standardising, Encoder.unit_variance])
def test_transient_vectors_match_stored_vectors_with_null_unseen_and_absent_values(
    spark, awkward_dir, encoding
):
    customers = read_table(spark, awkward_dir, "subscriber_silver").filter(
        EXPERIMENT_FEATURES.usable()
    )
    train_df = customers.withColumn("partner", lit(None).cast("string")).filter(
        "contract <> 'Monthly'"
    )
    encoder = encoding(train_df, EXPERIMENT_FEATURES)
    encoded_df = encoder.encode(customers).orderBy("customerid")
    transient, stored = (
        add_features(encoded_df).collect()
        for add_features in (encoder.with_passing_features, encoder.with_features)
    )
    assert np.array_equal(
        [row.features.toArray() for row in transient],
        [row.features.toArray() for row in stored],
    )


def test_high_dimensional_transient_vectors_stay_sparse(spark, noted_dir):
    customers = read_table(spark, noted_dir, "subscriber_silver").filter(
        PRODUCTION_FEATURES.usable()
    )
    encoder = Encoder.standardising(customers, PRODUCTION_FEATURES)
    assert isinstance(
        encoder.with_passing_features(encoder.encode(customers)).first().features,
        SparseVector,
    )


def test_only_high_cardinality_column_uses_lookup_join(
    spark, noted_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("keepline.operators.lookups._MAX_BROADCAST_BYTES", 0)
    indexed_df = index_categories(spark, noted_dir)
    assert re.findall(r"hashpartitioning\((\w+)#", get_physical_plan(indexed_df)) == [
        "_key",
        "_key",
    ]
    assert_same_rows(
        indexed_df.toArrow(), run_sql(get_equivalent_sql(index_categories), noted_dir)
    )
