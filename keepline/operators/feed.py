"""Process the update feed: current state, SCD Type 2 history, point-in-time lookups and arrival metrics.

Updates can be late, out of order or duplicated, and the feed may be heavily skewed towards one shared
account. All ordered per-customer operations therefore run in slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    lag,
    struct,
    when,
)

from keepline.functions.numbers import sum_or_zero
from keepline.functions.text import is_yes
from keepline.functions.times import month_start, seconds_between
from keepline.operators import ordered
from keepline.operators.breakdowns import compute_churn_rates
from keepline.operators.newest import newest
from keepline.operators.quantiles import compute_quantiles_from_counts
from keepline.runtime import checkpoint

# A customer's update with the later change time takes precedence, regardless of arrival order.
UPDATE_ORDER = ("changed_at", "update_id")

_CUSTOMER_KEY = ["customerid"]


def drop_missing_customer_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``customerid``."""
    return df.filter(col("customerid").isNotNull())


def get_latest_updates(
    updates: DataFrame, fields: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``fields`` from the latest update per customer and ``per`` columns, unless that update is a delete."""
    keys = ["customerid", *per]
    latest = newest(
        drop_missing_customer_ids(updates).select(
            *keys, *UPDATE_ORDER, "is_delete", *fields
        ),
        keys,
        UPDATE_ORDER,
    )
    return latest.filter(~col("is_delete")).select(*keys, *fields)


def with_month(updates: DataFrame) -> DataFrame:
    """Add ``month_start``, the calendar month of the change."""
    return updates.withColumn("month_start", month_start(col("changed_at")))


def compute_monthly_churn_trend(updates: DataFrame, group_col: str) -> DataFrame:
    """Compute monthly churn per group from each customer's last update of the month, with the prior month's rate."""
    states = get_latest_updates(
        with_month(updates), [group_col, "churn"], per=["month_start"]
    )
    rates = compute_churn_rates(
        states.withColumn("churn", is_yes(col("churn")).cast("int")),
        ["month_start", group_col],
    )
    month_window = Window.partitionBy(group_col).orderBy("month_start")
    is_consecutive_month = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    return rates.withColumn(
        "previous_rate",
        when(is_consecutive_month, lag("churn_rate").over(month_window)),
    )


def build_scd2_history(updates: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and period in which ``tracked_cols`` are unchanged.

    A delete closes a period without opening a new one. ``valid_to`` is exclusive, and null for open periods.
    """
    changes = drop_missing_customer_ids(updates).select(
        "customerid", *UPDATE_ORDER, "is_delete", struct(*tracked_cols).alias("state")
    )
    order_by = ["changed_at"]
    deduplicated = newest(changes, [*_CUSTOMER_KEY, *order_by], ["update_id"])
    timeline = ordered.scan_slices(
        ordered.slice_groups(
            deduplicated, _CUSTOMER_KEY, order_by, sample_from=updates
        ),
        _CUSTOMER_KEY,
        order_by,
        before=ordered.previous_row("is_delete", "state"),
        place=ordered.position(),
        n=ordered.group_size(),
    )
    is_unchanged = ~col("is_delete") & col("before").eqNullSafe(
        struct("is_delete", "state")
    )
    boundaries = timeline.filter(~is_unchanged)
    periods = ordered.scan_slices(
        boundaries,
        _CUSTOMER_KEY,
        order_by,
        after=ordered.next_row("changed_at", "place"),
    )
    return periods.filter(~col("is_delete")).select(
        "customerid",
        col("changed_at").alias("valid_from"),
        col("after.changed_at").alias("valid_to"),
        "state.*",
        (coalesce("after.place", col("n") + 1) - col("place")).alias("n_updates"),
    )


def join_as_of(
    events: DataFrame,
    id_col: str,
    time_col: str,
    updates: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """As-of join each event to the ``update_id`` and ``fields`` of the customer's latest update at that time.

    Only updates received by the event's ``time_col`` are considered. Events and arrivals are unioned into one
    timeline per customer and the latest update is forward-filled, which avoids a many-to-many join.
    """
    deliveries = drop_missing_customer_ids(updates).withColumnRenamed(
        "received_at", time_col
    )
    arrivals = deliveries.groupBy("customerid", time_col).agg(
        F.max(struct(*UPDATE_ORDER, *fields)).alias("_update")
    )

    # Arrivals have a null event id and nulls sort first, so they precede events with the same timestamp.
    order_by = [time_col, id_col]
    sample_source = events.unionByName(
        deliveries.select("customerid", time_col), allowMissingColumns=True
    )
    timeline = events.unionByName(arrivals, allowMissingColumns=True)
    sliced = ordered.slice_groups(
        timeline, _CUSTOMER_KEY, order_by, sample_from=sample_source
    )
    forward_filled = ordered.scan_slices(
        sliced, _CUSTOMER_KEY, order_by, _known=ordered.running_max(col("_update"))
    )
    return forward_filled.filter(col("_update").isNull()).select(
        *events.columns, *(f"_known.{name}" for name in ("update_id", *fields))
    )


def compute_arrival_metrics(
    updates: DataFrame, late_after_seconds: float = 3600
) -> DataFrame:
    """Count deliveries and distinct, late and out-of-order updates per arrival day, with delay statistics."""
    # Break ties in arrival time by change time, so updates received together don't mark each other out of order.
    order_by = ["received_at", *UPDATE_ORDER]
    deduplicated = updates.groupBy(*_CUSTOMER_KEY, *order_by).agg(
        count("*").alias("n_deliveries")
    )
    sliced = ordered.slice_groups(
        deduplicated, _CUSTOMER_KEY, order_by, sample_from=updates
    )
    is_out_of_order = col("customerid").isNotNull() & (
        col("latest") > col("changed_at")
    )
    delays = checkpoint(
        ordered.scan_slices(
            sliced,
            _CUSTOMER_KEY,
            order_by,
            latest=ordered.running_max(col("changed_at")),
        )
        .groupBy(
            col("received_at").cast("date").alias("received_day"),
            seconds_between(col("changed_at"), col("received_at")).alias("delay"),
        )
        .agg(
            count("*").alias("count"),
            F.sum("n_deliveries").alias("n_deliveries"),
            count_if(is_out_of_order).alias("n_out_of_order"),
        )
    )
    daily_metrics = delays.groupBy("received_day").agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.sum("count").alias("n_updates"),
        sum_or_zero(when(col("delay") > late_after_seconds, col("count"))).alias(
            "n_late"
        ),
        F.sum("n_out_of_order").alias("n_out_of_order"),
        F.max("delay").alias("max_delay"),
    )
    return daily_metrics.join(
        compute_quantiles_from_counts(delays, ["received_day"], "delay", [0.5, 0.95]),
        "received_day",
    ).select(
        *daily_metrics.columns[:-1],
        col("quantiles")[0].alias("median_delay"),
        col("quantiles")[1].alias("p95_delay"),
        "max_delay",
    )
