"""Jobs that evaluate all logged model runs at once, using labelled scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from keepline.functions.times import month_start
from keepline.operators import calibration, metrics, ranking
from keepline.operators.risk import changes_between_runs
from keepline.policy import COMPARED_THRESHOLDS
from keepline.runtime import checkpoint
from keepline.sources.tables import read_table
from keepline.sources.workspace import Workspace

_RUN_KEY = ["run_id"]


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_labelled_scores(read_table(spark, data_dir, "risk_scores"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's confusion matrix at the production threshold, including zero-count cells.

    Four rows per run. Every labelled score is counted; scores are not deduplicated by customer.
    """
    return metrics.build_confusion_matrix(
        metrics.compute_confusion_counts(
            _read_labelled_scores(spark, data_dir), _RUN_KEY
        ),
        _RUN_KEY,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall, F1 and support, their averages, and accuracy.

    Four rows per run at the production threshold: ``0``, ``1``, ``macro`` and ``weighted``. A metric
    with a zero denominator is 0.
    """
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(
            _read_labelled_scores(spark, data_dir), _RUN_KEY
        ),
        _RUN_KEY,
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall trade-off at thresholds from 0.5 down to 0.25.

    One row per run and threshold, from a single scan. A score equal to the threshold predicts churn.
    """
    counts = metrics.compute_confusion_counts(
        _read_labelled_scores(spark, data_dir), _RUN_KEY, COMPARED_THRESHOLDS
    )
    return metrics.with_metrics(counts, "accuracy", "precision", "recall", "f1")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises F1 for the churn class, using each run's scores as candidates.

    One row per run with at least one churner. Ties go to the highest threshold, since it requires
    fewer retention calls.
    """
    return ranking.best_thresholds(_read_labelled_scores(spark, data_dir), _RUN_KEY)


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's call volume and precision at recall targets of 50, 70, 80, 90 and 95%.

    One row per run and target, at the highest threshold that meets the target. Runs without churners are excluded.
    """
    return ranking.thresholds_for_recall(
        _read_labelled_scores(spark, data_dir), _RUN_KEY, percents=(50, 70, 80, 90, 95)
    )


def roc_and_precision_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves.

    One row per run and distinct score, used as the threshold. The curves are not downsampled, so every
    operating point is available.
    """
    return ranking.curves(_read_labelled_scores(spark, data_dir), _RUN_KEY)


def roc_area_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all registered runs by exact ROC AUC; AUC and rank are null unless a run has both classes.

    AUC is threshold-independent, so differently tuned models are comparable. The unpartitioned
    ranking window processes only one row per run.
    """
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "model_name")
    auc_by_run = runs.join(
        ranking.roc_areas(_read_labelled_scores(spark, data_dir), _RUN_KEY),
        _RUN_KEY,
        "left",
    )
    rank = when(
        col("roc_area").isNotNull(), F.rank().over(Window.orderBy(desc("roc_area")))
    )
    return auc_by_run.fillna(0, ["n_rows", "n_churned"]).withColumn("area_rank", rank)


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's monthly ROC AUC from binned scores, with an error of at most 0.005.

    A declining AUC indicates model drift. AUC is undefined for a month with only one class.
    """
    by_month = _read_labelled_scores(spark, data_dir).withColumn(
        "month_start", month_start(col("scored_at"))
    )
    return ranking.approximate_roc_areas(by_month, [*_RUN_KEY, "month_start"])


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the churners a campaign reaches with each score decile of a run, highest scores first.

    Deciles are split by row count, with ties broken by score id. ``lift`` is the decile's churn rate
    divided by the run's overall churn rate.
    """
    return ranking.decile_lift(
        _read_labelled_scores(spark, data_dir), _RUN_KEY, tie_break="score_id"
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with observed churn rates in ten score bins.

    Models trained on balanced classes overestimate risk, which matters when scores are multiplied by
    revenue. Empty bins are omitted.
    """
    return metrics.compute_calibration_bins(
        _read_labelled_scores(spark, data_dir), _RUN_KEY
    )


def prediction_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who entered or left the high-risk list each time a model was retrained.

    One row per run that has an earlier run with the same model name. The comparison uses each
    customer's latest score in each of the two runs.
    """
    return changes_between_runs(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "risk_scores"),
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each run's probabilities to observed churn rates, so that revenue at risk isn't overstated.

    Training on balanced classes inflates probabilities. An isotonic regression is fitted per run on the earliest
    80% of its labelled scores and saved as ``calibration`` for future scores. All logged scores are written to
    ``calibrated_scores``, and the holdout Brier scores before and after calibration to ``reports/recalibration``.
    """
    workspace = Workspace.configured(spark)
    scores = checkpoint(
        calibration.hold_out_latest(read_table(spark, data_dir, "risk_scores"))
    )
    knots = workspace.overwrite(
        "calibration", calibration.fit_isotonic(scores.filter(~col("held_out")))
    )
    calibrated = workspace.overwrite(
        "calibrated_scores", calibration.calibrate(scores.drop("scored_at"), knots)
    )
    workspace.report(
        "recalibration",
        brier_scores=calibration.compute_brier_scores(calibrated.filter("held_out")),
    )
    return calibrated
