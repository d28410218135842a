"""End-to-end medallion pipeline: land, clean, train, publish."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from keepline.learning.features import PRODUCTION_FEATURES
from keepline.operators.sampling import grouped_hold_out
from keepline.plans import stages
from keepline.sources.tables import file_position_key
from keepline.sources.workspace import Workspace


def run_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from the downloaded files to the gold table of records with predictions.

    Each stage reads the previous stage's output and overwrites its own. If
    ``spark.keepline.root`` is set, an interrupted run resumes from the failed stage.
    """
    workspace = Workspace.configured(spark)
    stages.run_in_order(
        workspace,
        {
            "land": lambda: stages.land(workspace, data_dir),
            "clean": lambda: stages.clean(workspace),
            "train": lambda: stages.train(
                workspace, _read_keyed_silver(workspace), col("held_out"), key="row_key"
            ),
            "publish": lambda: _publish(workspace),
        },
    )
    record_cols = ["customerid", "contract", "tenure", "monthlycharges", "churn"]
    return workspace.read("gold").select(
        *record_cols, "held_out", "churn_probability", "churn_prediction"
    )


def _read_keyed_silver(workspace: Workspace) -> DataFrame:
    """Read silver with a per-customer ``held_out`` flag, keyed by file position since ids may be duplicated or null."""
    keyed = workspace.read("silver").withColumn("row_key", file_position_key())
    in_holdout = grouped_hold_out(
        keyed.filter(PRODUCTION_FEATURES.usable()), coalesce("customerid", "row_key")
    )
    return keyed.withColumn("held_out", PRODUCTION_FEATURES.usable() & in_holdout)


def _publish(workspace: Workspace) -> None:
    records = _read_keyed_silver(workspace)
    predictions = workspace.read("predictions").select(
        "row_key", "churn_probability", "churn_prediction"
    )
    # Only held-out rows have a prediction, so the others bypass the join.
    enriched = records.filter("held_out").join(predictions, "row_key", "left")
    enriched = enriched.unionByName(
        records.filter(~col("held_out")), allowMissingColumns=True
    )
    stages.publish(workspace, enriched.drop("row_key"), workspace.read("silver"))
