"""Streaming queries. Each class starts a query on a streaming DataFrame and can read back its output."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from keepline.functions.numbers import finite_or_null, sum_or_zero
from keepline.functions.text import is_yes
from keepline.learning.model import ChurnModel
from keepline.operators.breakdowns import compute_churn_rates
from keepline.operators.cleaning import clean_records
from keepline.operators.extracts import parse_records
from keepline.operators.feed import UPDATE_ORDER, drop_missing_customer_ids
from keepline.operators.metrics import confusion_aggregates, with_metrics
from keepline.operators.outliers import Fences, cap_outliers
from keepline.policy import CHURN_THRESHOLD
from keepline.runtime import map_concurrently
from keepline.schemas import RECORD_FIELDS
from keepline.sources.tables import overwrite_table
from keepline.sources.upserts import UpsertTable
from keepline.sources.workspace import Workspace
from keepline.streaming.repeats import deduplicate_stream
from keepline.streaming.sinks import append_to_table, for_each_batch


@dataclass(frozen=True)
class CsvIntake:
    """Ingest CSV lines into ``bronze_records`` as text, routing invalid ones to ``quarantined_lines`` with a reason."""

    workspace: Workspace

    def start(self, lines: DataFrame, fetches: DataFrame) -> StreamingQuery:
        return for_each_batch(
            parse_records(fetches, lines), self.workspace, "csv_intake", self.write
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Overwrite this batch's partition in both tables, so replaying a batch is idempotent."""
        is_valid = col("reason").isNull()
        outputs = {
            "bronze_records": batch_df.filter(is_valid).select(
                "line_id", "file_id", *RECORD_FIELDS
            ),
            "quarantined_lines": batch_df.filter(~is_valid).select(
                "line_id", "file_id", "reason", "line_text"
            ),
        }
        paths = {
            name: f"{self.workspace.path(name)}/batch_id={batch_id}" for name in outputs
        }
        batch_df.persist()
        try:
            map_concurrently(
                batch_df.sparkSession,
                lambda name: overwrite_table(outputs[name], paths[name]),
                outputs,
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        """Return the counts of loaded, quarantined and churned records for each fetched file."""
        loaded_df = self.workspace.read("bronze_records").select("file_id", "churn")
        quarantined_df = self.workspace.read("quarantined_lines").select(
            "file_id", "reason"
        )
        return (
            loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                count_if(col("reason").isNull()).alias("n_loaded"),
                count("reason").alias("n_quarantined"),
                count_if(is_yes(col("churn"))).alias("n_churned"),
            )
        )


@dataclass(frozen=True)
class CleanUpdates:
    """Deduplicate and clean updates, excluding deletes, and append them to ``silver_updates``."""

    workspace: Workspace

    def start(self, updates: DataFrame, fences: Mapping[str, Fences]) -> StreamingQuery:
        records_df = updates.filter(~col("is_delete")).select(
            "update_id", "changed_at", *RECORD_FIELDS
        )
        cleaned_df = cap_outliers(clean_records(deduplicate_stream(records_df)), fences)
        return append_to_table(cleaned_df, self.workspace, "silver_updates")

    def read(self) -> DataFrame:
        return self.workspace.read("silver_updates")


@dataclass(frozen=True)
class ScoreUpdates:
    """Score every updated record with usable features and append the predictions to ``update_predictions``."""

    workspace: Workspace

    def start(self, updates: DataFrame, model: ChurnModel) -> StreamingQuery:
        features = model.encoder.columns
        records_df = clean_records(
            updates.filter(~col("is_delete") & features.usable())
        )
        scored_df = model.score(
            deduplicate_stream(
                records_df.select("update_id", "customerid", *features.names)
            )
        )
        return append_to_table(
            scored_df.drop(*features.names), self.workspace, "update_predictions"
        )

    def read(self) -> DataFrame:
        return self.workspace.read("update_predictions")


@dataclass(frozen=True)
class LiveChurnRate:
    """Upsert each customer's latest update into ``customer_states`` and write churn by contract to ``live_churn_rate``.

    Customer state is stored in a table instead of the state store: each batch is reduced to one row
    per customer before the shuffle, so a hot key with many updates does not cause skew.
    """

    workspace: Workspace

    def start(self, updates: DataFrame) -> StreamingQuery:
        cleaned_df = clean_records(drop_missing_customer_ids(updates))
        changes_df = cleaned_df.select(
            "customerid",
            *UPDATE_ORDER,
            "is_delete",
            "contract",
            "churn",
            "monthlycharges",
        )
        return for_each_batch(changes_df, self.workspace, "live_churn_rate", self.write)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        states = UpsertTable(
            self.workspace.spark,
            self.workspace.path("customer_states"),
            ["customerid"],
            UPDATE_ORDER,
        )
        states.upsert(batch_df, batch_id)
        active_charges = sum_or_zero(
            when(col("churn") == 0, finite_or_null(col("monthlycharges")))
        )
        customers_df = states.read().filter(~col("is_delete"))
        self.workspace.overwrite(
            "live_churn_rate",
            compute_churn_rates(
                customers_df,
                ["contract"],
                active_charges.alias("active_monthly_charges"),
            ),
        )

    def read(self) -> DataFrame:
        return self.workspace.read("live_churn_rate")


@dataclass(frozen=True)
class DailyChurn:
    """Aggregate updates, deletes and churn notices by change date into ``daily_churn``, including late data."""

    workspace: Workspace

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.workspace.spark, self.workspace.path("daily_churn"), ["change_day"]
        )

    def start(self, updates: DataFrame) -> StreamingQuery:
        events_df = updates.select(
            "update_id",
            col("changed_at").cast("date").alias("change_day"),
            "is_delete",
            (~col("is_delete") & is_yes(col("churn"))).alias("is_notice"),
            finite_or_null(col("monthlycharges")).alias("charges"),
        )
        daily_df = (
            deduplicate_stream(events_df)
            .groupBy("change_day")
            .agg(
                count("*").alias("n_updates"),
                count_if("is_delete").alias("n_deletes"),
                count_if("is_notice").alias("n_churn_notices"),
                sum_or_zero(when(col("is_notice"), col("charges"))).alias(
                    "churned_monthly_charges"
                ),
            )
        )
        return for_each_batch(
            daily_df, self.workspace, "daily_churn", self.table.upsert
        )

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class ModelMonitor:
    """Track each run's failures, flags, recall and precision over sliding 7-day windows in ``model_monitor``."""

    workspace: Workspace

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.workspace.spark,
            self.workspace.path("model_monitor"),
            ["run_id", "window_start"],
        )

    def start(self, scores: DataFrame) -> StreamingQuery:
        is_flagged = col("score") >= CHURN_THRESHOLD
        aggregates = {
            "n_rows": count("*"),
            "n_failed": count_if(col("score").isNull()),
            "n_flagged": count_if(is_flagged),
            **confusion_aggregates(col("churn") == 1, is_flagged),
        }
        windowed_df = (
            scores.groupBy("run_id", window("scored_at", "7 days", "1 day"))
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .select(
                "run_id",
                col("window.start").cast("date").alias("window_start"),
                *aggregates,
            )
        )
        metrics_df = with_metrics(windowed_df, "recall", "precision")
        return for_each_batch(
            metrics_df, self.workspace, "model_monitor", self.table.upsert
        )

    def read(self) -> DataFrame:
        return self.table.read()
