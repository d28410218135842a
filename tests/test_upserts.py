"""Tests for upserting batches into a stored table, including duplicate rows and replayed batches."""

import random
import re

import pyarrow.parquet as pq
import pytest
from keepline.runtime import create_local_dataframe
from keepline.sources import files
from keepline.sources.upserts import UpsertTable
from tests.support import assert_same_rows, get_physical_plan, read_arrow_table

SCHEMA = "key int, version int, value int"


@pytest.mark.parametrize("small_table_bytes", [0, 2**30])
def test_upsert_keeps_highest_version_with_deferred_or_immediate_merge(
    spark, tmp_path, small_table_bytes
):
    rng = random.Random(5)
    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"], small_table_bytes)
    initial_rows = [
        (key, None, rng.randrange(10**9)) for key in [*range(1000), 1, 999, None, None]
    ]
    table.start(create_local_dataframe(spark, initial_rows, SCHEMA).coalesce(1))

    latest_by_key, folder_counts = {}, []
    for batch_id in range(6):
        batch = [
            (key, rng.randrange(4), -batch_id) for key in rng.sample(range(-3, 6), 6)
        ]
        latest_by_key |= {
            row[0]: row for row in batch if row[1] >= latest_by_key.get(row[0], row)[1]
        }
        table.upsert(create_local_dataframe(spark, batch * 2, SCHEMA), batch_id)
        expected = [
            *latest_by_key.values(),
            *(row for row in initial_rows if row[0] not in latest_by_key),
        ]
        assert_same_rows(
            table.read().toArrow(),
            create_local_dataframe(spark, expected, SCHEMA).toArrow(),
        )
        folder_counts.append(
            len(files.read_json(spark, f"{tmp_path}/commits/{batch_id + 2}")["folders"])
        )
    assert min(folder_counts) == 1
    assert (max(folder_counts) > 1) == (small_table_bytes == 0)


def test_upsert_skips_already_applied_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, value in ((0, 1), (1, 2), (1, 3), (0, 4)):
        table.upsert(create_local_dataframe(spark, [(7, 0, value)], SCHEMA), batch_id)
    assert (table.read().collect(), table.last_batch) == ([(7, 0, 2)], 1)


def test_merge_does_not_shuffle_payload_columns(spark, tmp_path, as_if_large):
    table = UpsertTable(spark, str(tmp_path), ["key"], ["version"], small_table_bytes=0)
    table.upsert(
        spark.range(20_000).selectExpr(
            "id AS key", "2 AS version", "hash(id) AS payload"
        ),
        0,
    )
    changes_df = spark.range(0, 20_010, 101).selectExpr(
        "id AS key", "int(id % 4) AS version", "0 AS payload"
    )
    table.upsert(changes_df, 1)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(table.read())
    )
    assert shuffle_inputs and not any(
        "payload" in columns for columns in shuffle_inputs
    )
    assert table.read().count() == 20_000
    assert_same_rows(
        table.read().filter("payload = 0").toArrow(),
        changes_df.filter("version >= 2").toArrow(),
    )
