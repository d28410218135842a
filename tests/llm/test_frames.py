"""Test salting and row numbering on data with many duplicate rows."""

import pytest
from pyspark.sql.functions import col, when

from keepline.llm.frames import add_salt, add_row_numbers
from tests.llm.corpus import collect_sorted_rows
from tests.support import to_pandas


@pytest.fixture
def flooded(spark, as_if_large):
    """Return a factory that builds a skewed DataFrame with the given number of partitions.

    It has 3,000 rows across two keys. A third are duplicates of one row and a sixth are duplicates of another.
    """
    row_id = col("id")
    identity = (
        when(row_id < 1000, -1)
        .when(row_id < 1500, -2)
        .otherwise(row_id)
        .alias("identity")
    )
    key = (row_id >= 2500).cast("int").alias("key")
    return lambda n_partitions: spark.range(0, 3000, 1, n_partitions).select(
        key, identity
    )


def test_salting_spreads_duplicate_rows_across_all_buckets(flooded):
    salted = to_pandas(add_salt(flooded(2), "identity"))
    assert salted[salted.identity == -1]["_part"].nunique() == 8
    assert salted["_part"].value_counts().max() < 3000 / 8


def test_row_numbers_are_contiguous_and_independent_of_partitioning(flooded):
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            add_row_numbers(flooded(n), "key", "identity", "n"), "key", "n", "identity"
        )
        for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows
    assert sorted(row[:2] for row in single_partition_rows) == [
        (key, n) for key, size in enumerate((2500, 500)) for n in range(size)
    ]
