"""Tests for the customer lifecycle jobs against hand-computed results. All customers are synthetic test data."""

import math
from datetime import date

import pytest
from keepline.plans.lifecycle import jobs
from tests.support import make_update_feed, to_pandas, timestamp_for_day, write_tables

LEFT = dict(churn="Yes")
DELETED = dict(is_delete=True)


def make_billing_fields(amount, **fields):
    return dict(monthlycharges=float(amount), **fields)


def test_revenue_opens_from_bronze_snapshot_and_counts_churn_and_deletes_as_lost(
    spark, tmp_path
):
    records = {
        "old": make_billing_fields(50),
        "kept": make_billing_fields(20),
        "gone": make_billing_fields(99, **LEFT),
        "unbilled": {},
        None: make_billing_fields(7),
    }
    feed = make_update_feed(
        ("old", 5, make_billing_fields(55, **LEFT)),
        ("brief", 6, make_billing_fields(30)),
        ("brief", 20, DELETED),
        ("kept", 7, make_billing_fields(25)),
        ("kept", 40, make_billing_fields(-1)),
        ("kept", 41, make_billing_fields(21)),
        ("gone", 42, make_billing_fields(40)),
        ("old", 43, make_billing_fields(55, **LEFT)),
        ("stranger", 44, make_billing_fields(8, **LEFT)),
        ("unbilled", 45, make_billing_fields(3)),
    )
    bronze = [
        record | {"customerid": customer_id} for customer_id, record in records.items()
    ]
    data_dir = write_tables(
        tmp_path, subscriber_bronze=bronze * 2, subscriber_updates=feed * 2
    )
    result_df = jobs.monthly_revenue_movements(spark, data_dir)
    assert result_df.columns[1:] == [
        "opening_revenue",
        "new",
        "won_back",
        "raised",
        "lowered",
        "lost",
        "closing_revenue",
    ]
    assert sorted(result_df.collect()) == [
        (date(2024, 1, 1), 70, 30, 0, 5, 0, -80, 25),
        (date(2024, 2, 1), 25, 8, 40, 3, -4, -8, 64),
    ]


def test_churn_event_with_invalid_contract_counts_as_churn_but_not_as_switch(
    spark, tmp_path
):
    monthly = dict(contract="Monthly")
    yearly = dict(contract="12 months")
    feed = make_update_feed(
        ("a", 1, monthly),
        ("a", 2, yearly),
        ("a", 3, dict(contract="monthly ", **LEFT)),
        ("b", 1, monthly),
        ("b", 2, dict(contract="?")),
        ("b", 3, yearly),
    )
    codes = [
        dict(field_name="contract", allowed_value=fields["contract"])
        for fields in (monthly, yearly)
    ]
    result_df = jobs.contract_switches(
        spark, write_tables(tmp_path, subscriber_updates=feed, category_codes=codes)
    )
    assert result_df.collect() == [("Monthly", "12 months", 2, 2, 1, 0.5)]


def test_lead_time_is_measured_from_first_flag_to_first_churn_event(spark, tmp_path):
    feed = make_update_feed(
        ("a", 20, LEFT),
        ("a", 50, LEFT),
        ("b", 20, LEFT),
        ("c", 20, LEFT),
        ("d", 20, LEFT),
    )
    score_rows = [
        ("a", 10, 0.4),
        ("a", 15, 0.9),
        ("b", 16, 0.5),
        ("c", 1, 0.39),
        ("c", 21, 0.9),
        ("d", 20, 0.9),
    ]
    scores = [
        dict(
            run_id=1,
            customerid=customer_id,
            scored_at=timestamp_for_day(day),
            score=score,
        )
        for customer_id, day, score in score_rows
    ]
    result_df = jobs.early_warning_lead_times(
        spark, write_tables(tmp_path, subscriber_updates=feed, risk_scores=scores)
    )
    assert result_df.collect() == [(1, 3, 2, pytest.approx(2 / 3), 7.0, 7.0)]


def test_uplift_counts_churn_events_within_90_days_after_first_contact(spark, tmp_path):
    contact_rows = [
        ("a", 0, False),
        ("b", 0, False),
        ("c", 0, True),
        ("c", 1, False),
        ("d", 10, True),
        ("e", 11, True),
    ]
    contacts = [
        dict(
            contact_id=-day,
            campaign="spring",
            customerid=customer_id,
            contacted_at=timestamp_for_day(day),
            is_control=is_control,
        )
        for customer_id, day, is_control in [
            *contact_rows,
            ("f", 0, False),
            ("g", 0, False),
            (None, 0, True),
        ]
    ]
    feed = make_update_feed(
        ("a", 0, LEFT),
        ("b", 90, LEFT),
        ("c", 30, LEFT),
        ("f", 90.001, LEFT),
        ("d", 100, {}),
    )
    data_dir = write_tables(
        tmp_path, retention_contacts=contacts, subscriber_updates=feed
    )
    standard_error = math.sqrt(0.5 * 0.5 / 2 + 0.25 * 0.75 / 4)
    assert jobs.retention_offer_uplift(spark, data_dir).collect() == [
        ("spring", None, 1, 4, 1, 2, 1, 0.25, pytest.approx(standard_error), 1.0)
    ]


def test_lifetime_value_uses_cohort_hazard_rates(spark, tmp_path):
    history = [
        ("Monthly", 2, 1),
        ("Monthly", 3, 1),
        ("Yearly", 3, 0),
        (None, 9, 0),
        ("Unborn", -1, 1),
    ]
    silver = [
        dict(contract=contract, tenure=tenure, churn=churn)
        for contract, tenure, churn in history
    ]
    cases = {
        "a": ("Monthly", 0),
        "b": ("Monthly", 3),
        "c": ("Unborn", 1),
        "d": (None, 2),
        "e": ("Monthly", -1),
    }
    bronze = [
        make_billing_fields(
            10, customerid=customer_id, contract=contract, tenure=tenure
        )
        for customer_id, (contract, tenure) in cases.items()
    ]
    bronze += [bronze[0] | LEFT, bronze[0] | make_billing_fields(0)]
    data_dir = write_tables(
        tmp_path, subscriber_silver=silver, subscriber_bronze=bronze
    )
    result = to_pandas(jobs.customer_lifetime_value(spark, data_dir)).sort_values(
        "customerid"
    )
    assert list(result.expected_months) == pytest.approx(
        [1 + 1 / 2, 60, 3 / 4 + 59 / 2, 60 * 2 / 3]
    )
    assert list(result.lifetime_value) == pytest.approx(
        list(10 * result.expected_months)
    )
