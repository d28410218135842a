"""Expected customer lifetime, estimated from historical survival curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    product,
    sequence,
    struct,
    zeroifnull,
)

from keepline.operators.breakdowns import estimate_survival_curves
from keepline.operators.lookups import join_lookup_table
from keepline.policy import VALUE_HORIZON_MONTHS
from keepline.runtime import checkpoint


def with_expected_months(
    customers: DataFrame,
    history: DataFrame,
    group_col: str,
    horizon: int = VALUE_HORIZON_MONTHS,
) -> DataFrame:
    """Add ``expected_months``: the expected lifetime within the next ``horizon`` months, given current tenure.

    Uses the survival curve of the ``history`` cohort with the same ``group_col`` value, falling back to the
    overall curve if there is none. Computed once per group and tenure rather than per customer.
    """
    # Each row also belongs to the null cohort, which represents the overall population.
    cohort = explode(array_distinct(array(group_col, lit(None)))).alias("peers")
    hazards = checkpoint(
        estimate_survival_curves(history.select(cohort, "tenure", "churn"), "peers")
    )

    keyed_df = customers.withColumn("_case", struct(group_col, "tenure"))
    known_cohorts = hazards.select("peers").distinct()
    group_tenures = (
        keyed_df.select("_case")
        .distinct()
        .join(known_cohorts, col("_case")[group_col] == col("peers"), "left")
    )
    tenure = col("_case.tenure").cast("long")
    future_months = group_tenures.withColumn(
        "month", explode(sequence(tenure + 1, tenure + horizon))
    )

    hazard_lookup = hazards.select(col("peers").alias("among"), "tenure", "hazard")
    monthly_hazards = future_months.join(
        hazard_lookup,
        [col("peers").eqNullSafe(col("among")), col("month") == col("tenure")],
        "left",
    )
    survival_prob = product(1 - zeroifnull("hazard")).over(
        Window.partitionBy("_case").orderBy("month")
    )
    lifetimes = (
        monthly_hazards.withColumn("stays", survival_prob)
        .groupBy("_case")
        .agg(F.sum("stays").alias("expected_months"))
    )
    return join_lookup_table(keyed_df, lifetimes, "_case").select(
        *customers.columns, "expected_months"
    )
