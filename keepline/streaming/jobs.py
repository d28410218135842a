"""Jobs that stream all available data from a stored table and return the query's output.

If ``spark.keepline.root`` is set, a rerun resumes from the job's checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from keepline.learning.learners import BoostedTrees
from keepline.learning.model import ChurnModel
from keepline.learning.registry import STREAM_SCORING_ROLE, ModelRegistry
from keepline.learning.training_set import TrainingSet
from keepline.operators.extracts import filter_successful_fetches
from keepline.operators.outliers import compute_exact_fences
from keepline.sources.tables import read_table
from keepline.sources.workspace import Workspace
from keepline.streaming import streams
from keepline.streaming.replay import replay


def _stream_updates(workspace: Workspace, data_dir: str) -> DataFrame:
    return replay(workspace, data_dir, "subscriber_updates")


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as they arrive, quarantine invalid ones, and count both per download.

    Each line is written to exactly one table: valid records to ``bronze_records`` and the rest, with a
    rejection reason, to ``quarantined_lines``.
    """
    stream = streams.CsvIntake(Workspace.configured(spark))
    lines_df = replay(stream.workspace, data_dir, "extract_lines")
    stream.start(
        lines_df,
        filter_successful_fetches(read_table(spark, data_dir, "extract_files")),
    ).awaitTermination()
    return stream.read()


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean incoming updates, capping total charges at the silver table's outlier fences.

    Rows are appended to ``silver_updates``. The fences are computed before the stream starts, so
    results don't depend on batch boundaries. Deletes are filtered out.
    """
    stream = streams.CleanUpdates(Workspace.configured(spark))
    fences = compute_exact_fences(
        read_table(spark, data_dir, "subscriber_silver"), ["totalcharges"]
    )
    stream.start(_stream_updates(stream.workspace, data_dir), fences).awaitTermination()
    return stream.read()


def stream_score_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming updates with the serving model registered for stream scoring.

    If there is no serving model yet, first train and register a boosted trees model on the silver
    customers with balanced class weights.
    """

    def train_model() -> ChurnModel:
        customers_df = read_table(spark, data_dir, "subscriber_silver")
        return ChurnModel.fit(
            BoostedTrees(), TrainingSet.of(customers_df).class_weighted()
        )

    stream = streams.ScoreUpdates(Workspace.configured(spark))
    registry = ModelRegistry.of(stream.workspace, STREAM_SCORING_ROLE)
    model = registry.load(registry.ensure_serving(train_model))
    stream.start(_stream_updates(stream.workspace, data_dir), model).awaitTermination()
    return stream.read()


def stream_live_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the churn rate per contract type from each customer's latest record.

    ``live_churn_rate`` is refreshed after every batch. Stale out-of-order updates are ignored, and
    deleted customers are excluded.
    """
    stream = streams.LiveChurnRate(Workspace.configured(spark))
    stream.start(_stream_updates(stream.workspace, data_dir)).awaitTermination()
    return stream.read()


def stream_daily_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churn notices and deletes by change date, updating earlier days when late data arrives.

    Duplicate deliveries of an update are counted once. Only the days affected by a batch are
    upserted into ``daily_churn``.
    """
    stream = streams.DailyChurn(Workspace.configured(spark))
    stream.start(_stream_updates(stream.workspace, data_dir)).awaitTermination()
    return stream.read()


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each run's recall, precision and failed scores over seven-day sliding windows starting each midnight.

    ``model_monitor`` has one row per run and window, including incomplete windows. A late-arriving score
    updates all seven windows that contain it.
    """
    stream = streams.ModelMonitor(Workspace.configured(spark))
    stream.start(replay(stream.workspace, data_dir, "risk_scores")).awaitTermination()
    return stream.read()
