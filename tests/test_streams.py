"""Tests that streams restarted after an uncommitted micro-batch produce the same rows as a single batch run."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from keepline.catalog import get_equivalent_sql
from keepline.learning.features import PRODUCTION_FEATURES
from keepline.learning.learners import BoostedTrees
from keepline.learning.model import ChurnModel
from keepline.learning.registry import STREAM_SCORING_ROLE, ModelRegistry
from keepline.learning.training_set import TrainingSet
from keepline.operators.cleaning import clean_records
from keepline.sources.tables import read_table
from keepline.streaming import jobs, streams
from keepline.streaming.replay import replay
from tests.awkward import make_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    to_pandas,
    roc_area,
    run_sql,
    read_usable_customers,
    write_tables,
)

STREAMED_TABLES = ("extract_lines", "subscriber_updates", "risk_scores")


def run_with_restart(spark, job, workspace, data_dir, n_files=3):
    """Stream half of the rows, delete the last checkpoint commit to simulate a crash, then add the rest and restart."""
    tables = make_edge_case_tables()
    write_tables(
        data_dir,
        n_files,
        **tables | {name: tables[name][::2] for name in STREAMED_TABLES},
    )
    job(spark, data_dir)
    (commits_dir,) = Path(workspace.path("checkpoints")).glob("*/commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    assert last_batch_id > 0
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    for name in STREAMED_TABLES:
        add_file(data_dir, name, tables[name][1::2])
    return job(spark, data_dir).toArrow()


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_csv_intake,
        jobs.stream_clean_updates,
        jobs.stream_live_churn_rate,
        jobs.stream_daily_churn,
        jobs.stream_model_monitor,
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, workspace, tmp_path, awkward_dir, job
):
    result = run_with_restart(spark, job, workspace, str(tmp_path / "input"))
    assert_same_rows(result, run_sql(get_equivalent_sql(job), awkward_dir))


def test_single_file_source_streams_in_batches_and_picks_up_new_files(
    spark, workspace, tmp_path, awkward_dir
):
    result = run_with_restart(
        spark, jobs.stream_model_monitor, workspace, str(tmp_path / "in put"), n_files=1
    )
    assert_same_rows(
        result, run_sql(get_equivalent_sql(jobs.stream_model_monitor), awkward_dir)
    )


def test_streaming_scores_match_batch_scores_after_restart(
    spark, workspace, tmp_path, awkward_dir
):
    training_set = TrainingSet.of(
        read_table(spark, awkward_dir, "subscriber_silver")
    ).class_weighted()
    model = ChurnModel.fit(BoostedTrees(n_trees=3), training_set)
    ModelRegistry.of(workspace, STREAM_SCORING_ROLE).ensure_serving(lambda: model)
    result = run_with_restart(
        spark, jobs.stream_score_updates, workspace, str(tmp_path / "input")
    )
    updates_df = read_table(spark, awkward_dir, "subscriber_updates").where(
        ~col("is_delete") & PRODUCTION_FEATURES.usable()
    )
    assert_same_rows(
        result,
        model.score(clean_records(updates_df.distinct()))
        .select(result.column_names)
        .toArrow(),
    )


def test_first_run_trains_model_that_outperforms_tenure_baseline(spark, small_dir):
    updates = read_usable_customers(
        small_dir, table="subscriber_updates"
    ).drop_duplicates("update_id")
    scored = to_pandas(jobs.stream_score_updates(spark, small_dir)).merge(
        updates, on="update_id", validate="one_to_one"
    )
    assert len(scored) == (~updates.is_delete).sum()
    assert roc_area(scored.churn == "Yes", scored.churn_probability) > roc_area(
        scored.churn == "Yes", -scored.tenure
    )


def test_stream_with_trigger_interval_stays_active_and_uses_rocksdb(
    spark, small_dir, workspace, configure
):
    configure("spark.keepline.stream.interval", "100 milliseconds")
    stream = streams.DailyChurn(workspace)
    query = stream.start(replay(workspace, small_dir, "subscriber_updates"))
    try:
        query.processAllAvailable()
        batches = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
        assert query.isActive and len(batches) == 3
        assert any(
            name.startswith("rocksdb")
            for name in batches[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_duplicates_are_dropped_before_shuffle(spark, workspace, tmp_path):
    update, *other_updates = make_edge_case_tables()["subscriber_updates"]
    data_dir = write_tables(
        tmp_path / "input", subscriber_updates=[*[update] * 5000, *other_updates]
    )
    stream = streams.DailyChurn(workspace)
    query = stream.start(replay(workspace, data_dir, "subscriber_updates", n_batches=1))
    query.awaitTermination()
    (dedup_state,) = (
        operator
        for operator in query.lastProgress.stateOperators
        if operator.operatorName == "dedupe"
    )
    assert dedup_state.customMetrics["numDroppedDuplicateRows"] == 0
    assert_same_rows(
        stream.read().toArrow(),
        run_sql(get_equivalent_sql(jobs.stream_daily_churn), data_dir),
    )
