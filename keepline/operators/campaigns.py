"""Measure retention campaign uplift against control groups."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    exists,
    flatten,
    lit,
    sqrt,
    struct,
    try_divide,
)

from keepline.functions.text import is_yes
from keepline.functions.times import timestamp_ntz_literal
from keepline.operators.feed import drop_missing_customer_ids
from keepline.policy import OUTCOME_DAYS


def compute_offer_uplift(
    contacts: DataFrame, updates: DataFrame, n_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Compute churn within ``n_days`` for called and control customers, and the uplift, per campaign and offer.

    Customers keep their first assignment (intention to treat), so a control called by mistake stays a control.
    """
    (feed_end,) = updates.agg(F.max("changed_at")).first()
    first_contact = F.min(
        struct("contacted_at", "contact_id", "offer", "is_control")
    ).alias("first")
    assignments = (
        drop_missing_customer_ids(contacts)
        .groupBy("campaign", "customerid")
        .agg(first_contact)
        .select("*", "first.*")
        .drop("first")
    )
    # Keep only each day's first and last churn notice so arrays stay small for hot keys. A window of whole days
    # that contains any notice always contains one of these.
    churn_notices = (
        updates.filter(~col("is_delete") & is_yes(col("churn")))
        .groupBy("customerid", col("changed_at").cast("date"))
        .agg(array(F.min("changed_at"), F.max("changed_at")).alias("notices"))
        .groupBy("customerid")
        .agg(flatten(collect_list("notices")).alias("notices"))
    )

    window_start = col("contacted_at")
    window_end = window_start + lit(timedelta(days=n_days))
    is_window_closed = (
        window_end <= timestamp_ntz_literal(feed_end) if feed_end else lit(False)
    )
    has_churned = exists(
        "notices",
        lambda notice_time: (notice_time > window_start) & (notice_time <= window_end),
    )
    groups = {
        "called": is_window_closed & ~col("is_control"),
        "control": is_window_closed & col("is_control"),
    }
    count_conditions = {"n_pending": ~is_window_closed}
    for name, is_member in groups.items():
        count_conditions |= {
            f"n_{name}": is_member,
            f"n_{name}_churned": is_member & has_churned,
        }
    offer_counts = (
        assignments.join(churn_notices, "customerid", "left")
        .groupBy("campaign", "offer")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )

    rates = {name: try_divide(f"n_{name}_churned", f"n_{name}") for name in groups}
    uplift = rates["control"] - rates["called"]
    variance = sum(
        try_divide(rate * (1 - rate), f"n_{name}") for name, rate in rates.items()
    )
    return offer_counts.withColumns(
        {
            "uplift": uplift,
            "standard_error": sqrt(variance),
            "customers_saved": uplift * col("n_called"),
        }
    )
