"""Point-in-time snapshots of each customer at the start of every month.

Updates are pre-aggregated into daily counts and the last two updates of each month before being collected per
customer. This bounds the array sizes by the date range, so a hot key such as a shared account does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from keepline.functions.numbers import finite_or_null
from keepline.functions.text import is_yes
from keepline.functions.times import month_start
from keepline.operators.feed import UPDATE_ORDER, drop_missing_customer_ids
from keepline.operators.top import get_top_n_per_group
from keepline.policy import OUTCOME_DAYS

_FIELDS = ("contract", "tenure", "monthlycharges")


def build_monthly_snapshots(
    updates: DataFrame, window_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Return one row per month start and active customer, with lookback and label windows of ``window_days``.

    An update is known once both its event time and arrival time have passed. Snapshots end at the latest change date.
    """
    (max_date,) = updates.agg(F.max(col("changed_at").cast("date"))).first()
    max_date = lit(max_date).cast("date")
    snapshot_date = col("snapshot_date")
    first_snapshot_date = array_min("days.known_from")

    def is_known(summary: Column) -> Column:
        return summary.known_from <= snapshot_date

    def sum_field(daily_counts: Column, field: str) -> Column:
        return aggregate(
            daily_counts, lit(0).cast("long"), lambda acc, x: acc + x[field]
        )

    def has_notice_in_label_window(summary: Column) -> Column:
        return (summary.n_notices > 0) & datediff(summary.day, snapshot_date).between(
            0, window_days - 1
        )

    snapshots = (
        _summarise_customer_updates(updates)
        .filter(first_snapshot_date <= max_date)
        .withColumn(
            "snapshot_date",
            explode(sequence(first_snapshot_date, max_date, expr("INTERVAL 1 MONTH"))),
        )
        .withColumns(
            {
                "known": F.filter("latest", is_known),
                "known_days": F.filter("days", is_known),
            }
        )
    )
    latest = get("known", 0)
    previous = get("known", 1)
    recent_days = F.filter(
        "known_days", lambda x: datediff(snapshot_date, x.day) <= window_days
    )
    is_label_window_complete = date_add(snapshot_date, window_days) <= max_date
    return snapshots.filter(latest.is_active).select(
        snapshot_date,
        "customerid",
        *(latest[name].alias(name) for name in _FIELDS),
        datediff(snapshot_date, latest.changed_at.cast("date")).alias(
            "days_since_change"
        ),
        (
            finite_or_null(latest.monthlycharges)
            - finite_or_null(previous.monthlycharges)
        ).alias("bill_change"),
        sum_field(recent_days, "n_updates").alias("n_recent_updates"),
        sum_field(col("known_days"), "n_notices").alias("n_earlier_notices"),
        when(
            is_label_window_complete,
            exists("days", has_notice_in_label_window).cast("int"),
        ).alias("churn_next"),
    )


def _summarise_customer_updates(updates: DataFrame) -> DataFrame:
    """Collect per customer ``latest`` (last two updates per ``known_from`` month, newest first) and ``days`` (daily counts)."""
    is_notice = ~col("is_delete") & is_yes(col("churn"))
    known_from = add_months(month_start(greatest("changed_at", "received_at")), 1)
    derived_cols = {
        "known_from": known_from,
        "is_notice": is_notice,
        "is_active": ~col("is_delete") & ~is_notice,
    }
    deduplicated = (
        drop_missing_customer_ids(updates)
        .withColumns(derived_cols)
        .select("customerid", *UPDATE_ORDER, *derived_cols, *_FIELDS)
        .distinct()
    )

    latest = get_top_n_per_group(
        deduplicated,
        ["customerid", "known_from"],
        [*map(desc, UPDATE_ORDER)],
        2,
        "place",
    )
    daily_counts = deduplicated.groupBy(
        "customerid", "known_from", col("changed_at").cast("date").alias("day")
    ).agg(count("*").alias("n_updates"), count_if("is_notice").alias("n_notices"))
    latest, daily_counts = (
        df.select("customerid", struct(*df.columns[1:]).alias(name))
        for name, df in (("latest", latest), ("days", daily_counts))
    )
    return (
        latest.unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("customerid")
        .agg(
            sort_array(collect_list("latest"), asc=False).alias("latest"),
            collect_list("days").alias("days"),
        )
    )
