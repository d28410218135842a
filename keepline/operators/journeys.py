"""Customer journey metrics from the update feed: transitions, revenue movements and churn warning lead times."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    try_divide,
    when,
    zeroifnull,
)

from keepline.functions.numbers import is_finite, sum_or_zero
from keepline.functions.text import is_yes
from keepline.operators import ordered
from keepline.operators.feed import (
    UPDATE_ORDER,
    drop_missing_customer_ids,
    get_latest_updates,
    with_month,
)
from keepline.operators.newest import newest
from keepline.operators.quantiles import compute_quantiles_from_counts
from keepline.policy import CHURN_THRESHOLD
from keepline.runtime import checkpoint

_CUSTOMER_KEY = ["customerid"]


def count_transitions(updates: DataFrame, field: str, is_valid: Column) -> DataFrame:
    """Count transitions, distinct customers and churned customers per ``from_<field>`` and ``to_<field>``.

    Transitions are detected among the updates that satisfy ``is_valid``. Churn status comes from each
    customer's latest update, valid or not. Deletes are ignored.
    """
    records = drop_missing_customer_ids(updates).filter(~col("is_delete"))
    keys, order_by = _CUSTOMER_KEY, ["changed_at"]
    valid_records = records.filter(is_valid).select(*keys, *UPDATE_ORDER, field)
    deduplicated = newest(valid_records, [*keys, *order_by], ["update_id"])
    sliced = ordered.slice_groups(deduplicated, keys, order_by, sample_from=records)
    transitions = (
        ordered.scan_slices(sliced, keys, order_by, before=ordered.previous_row(field))
        .filter(col("before")[field] != col(field))
        .groupBy(
            *keys,
            col("before")[field].alias(f"from_{field}"),
            col(field).alias(f"to_{field}"),
        )
        .count()
    )
    has_churned = is_yes(col("churn"))
    return (
        transitions.join(get_latest_updates(records, ["churn"]), keys)
        .groupBy(f"from_{field}", f"to_{field}")
        .agg(
            F.sum("count").alias("n_switches"),
            count("*").alias("n_customers"),
            count_if(has_churned).alias("n_churned"),
            avg(has_churned.cast("int")).alias("churn_rate"),
        )
    )


def compute_revenue_movements(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute a monthly recurring revenue bridge: opening revenue, movements by type and closing revenue.

    The opening state is each customer's highest active bill in ``records``; every update is then applied in order.
    A customer contributes their latest positive bill, or nothing after churn or a delete. Only customers not
    previously seen in either table count as ``new``. If a customer's first known bill arrives with a churn notice,
    it is booked as an increase and then as ``lost``.
    """
    charges = col("monthlycharges")
    bill = (
        when(is_finite(charges) & (charges > 0), charges).otherwise(0.0).alias("bill")
    )
    is_active = ~is_yes(col("churn"))
    opening_states = checkpoint(
        newest(
            drop_missing_customer_ids(records).select(
                "customerid", is_active.alias("active"), bill
            ),
            _CUSTOMER_KEY,
            ["active", "bill"],
        )
    )
    changes = (
        drop_missing_customer_ids(updates)
        .select(
            "customerid",
            *UPDATE_ORDER,
            (is_active & ~col("is_delete")).alias("active"),
            bill,
        )
        .filter(~col("active") | (col("bill") > 0))
        .distinct()
    )
    # Opening states have a null change time and nulls sort first, so they precede all updates.
    timeline = changes.unionByName(opening_states, allowMissingColumns=True)
    sliced = ordered.slice_groups(
        timeline, _CUSTOMER_KEY, UPDATE_ORDER, sample_from=updates
    )
    lagged = ordered.scan_slices(
        sliced,
        _CUSTOMER_KEY,
        UPDATE_ORDER,
        before=ordered.previous_row("active", "bill"),
    )

    was_active = col("before.active").eqNullSafe(True)
    was_inactive = col("before.active").eqNullSafe(False)
    previous_bill = when(was_active, col("before.bill")).otherwise(0.0)
    new_bill = when(
        col("active") | (~was_inactive & (previous_bill == 0)), col("bill")
    ).otherwise(previous_bill)
    movements = {
        "new": when(col("before").isNull(), new_bill),
        "won_back": when(was_inactive, new_bill),
        "raised": when(
            was_active & (new_bill > previous_bill), new_bill - previous_bill
        ),
        "lowered": when(new_bill < previous_bill, new_bill - previous_bill),
        "lost": when(~col("active") & (new_bill > 0), -new_bill),
    }
    monthly_totals = (
        with_month(lagged.filter(col("changed_at").isNotNull()))
        .groupBy("month_start")
        .agg(
            *(
                sum_or_zero(amount).alias(movement_type)
                for movement_type, amount in movements.items()
            )
        )
    )
    (initial_revenue,) = (
        opening_states.filter("active").agg(sum_or_zero("bill")).first()
    )
    net_change = sum(map(col, movements))
    prior_months = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_opening = monthly_totals.withColumn(
        "opening_revenue",
        initial_revenue + zeroifnull(F.sum(net_change).over(prior_months)),
    )
    closing_revenue = col("opening_revenue") + net_change
    return with_opening.select(
        "month_start",
        "opening_revenue",
        *movements,
        closing_revenue.alias("closing_revenue"),
    )


def compute_warning_lead_times(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the churners each run scored, and those it flagged, before their first churn notice, with lead times.

    Lead time is the number of calendar days from the run's first flag to the notice. Both sides are
    aggregated to their earliest timestamps before the join to avoid row fan-out.
    """
    churn_notices = (
        updates.filter(~col("is_delete") & is_yes(col("churn")))
        .groupBy("customerid")
        .agg(F.min("changed_at").alias("notice"))
    )
    first_score_times = (
        scores.filter(col("score").isNotNull())
        .groupBy("run_id", "customerid")
        .agg(
            F.min("scored_at").alias("first_score"),
            F.min(when(col("score") >= CHURN_THRESHOLD, col("scored_at"))).alias(
                "first_flag"
            ),
        )
    )
    lead_days = when(
        col("first_flag") < col("notice"),
        datediff(_to_date("notice"), _to_date("first_flag")),
    )
    lead_time_counts = checkpoint(
        first_score_times.join(churn_notices, "customerid")
        .filter(col("first_score") < col("notice"))
        .groupBy("run_id", lead_days.alias("lead_days"))
        .count()
    )
    n_warned = sum_or_zero(when(col("lead_days").isNotNull(), col("count")))
    run_stats = lead_time_counts.groupBy("run_id").agg(
        F.sum("count").alias("n_churners"),
        n_warned.alias("n_warned"),
        (n_warned / F.sum("count")).alias("warned_share"),
        try_divide(F.sum(col("lead_days") * col("count")), n_warned).alias(
            "mean_lead_days"
        ),
    )
    medians = compute_quantiles_from_counts(
        lead_time_counts.dropna(subset="lead_days"), ["run_id"], "lead_days", [0.5]
    )
    return run_stats.join(
        medians.select("run_id", col("quantiles")[0].alias("median_lead_days")),
        "run_id",
        "left",
    )


def _to_date(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")
