"""Customer lifecycle jobs: contract transitions, lifetime value and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.functions.numbers import is_finite
from keepline.functions.text import is_yes
from keepline.operators import journeys
from keepline.operators.campaigns import compute_offer_uplift
from keepline.operators.lifetime import with_expected_months
from keepline.operators.lookups import map_values
from keepline.sources.tables import read_table


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_updates")


def contract_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retention among customers who switch contract type.

    One row per observed pair of contract types. Values outside the code list are ignored, so a typo
    doesn't count as a transition; a churn notice in the same update is still counted.
    """
    codes = (
        read_table(spark, data_dir, "category_codes")
        .toDF("column_name", "value")
        .withColumn("mapped", lit(True))
    )
    flagged = map_values(
        _read_updates(spark, data_dir), codes, {"contract": col("contract")}, "_listed"
    )
    return journeys.count_transitions(flagged, "contract", col("contract_listed"))


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly recurring revenue lost to churn with new, expansion and reactivation revenue.

    One row per month of change. The first month's opening revenue is the sum of the current records'
    charges. In every month, opening revenue plus movements equals closing revenue.
    """
    return journeys.compute_revenue_movements(
        read_table(spark, data_dir, "subscriber_bronze"), _read_updates(spark, data_dir)
    )


def early_warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model run's lead time in days between flagging a customer and their churn notice.

    Recall alone doesn't show whether a warning left time for a retention call. One row per run that
    scored a customer before that customer's first churn notice.
    """
    return journeys.compute_warning_lead_times(
        read_table(spark, data_dir, "risk_scores"), _read_updates(spark, data_dir)
    )


def retention_offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customers retained by each campaign and offer by comparing treatment and control groups.

    A customer's first contact in a campaign determines their group, and a notice within 90 days of it counts
    as churn. Customers whose 90-day window extends past the end of the feed are counted only as pending.
    """
    return compute_offer_uplift(
        read_table(spark, data_dir, "retention_contacts"),
        _read_updates(spark, data_dir),
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active customer's remaining lifetime and revenue over a 60-month horizon.

    Hazard rates by month of tenure come from cleaned customers with the same contract, falling back to all
    cleaned customers if none match. One row per current, non-churned record with valid tenure and positive charges.
    """
    charges = col("monthlycharges")
    active = read_table(spark, data_dir, "subscriber_bronze").filter(
        (col("tenure") >= 0)
        & is_finite(charges)
        & (charges > 0)
        & ~is_yes(col("churn"))
    )
    history = read_table(spark, data_dir, "subscriber_silver")
    lifetimes = with_expected_months(
        active.select("customerid", "contract", "tenure", charges), history, "contract"
    )
    return lifetimes.withColumn("lifetime_value", col("expected_months") * charges)
