"""Jobs that identify the services and attributes associated with churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, floor

from keepline.functions.numbers import finite_or_null
from keepline.operators import breakdowns
from keepline.operators.cleaning import clean_records, standardise_text
from keepline.operators.outliers import cap_outliers, compute_exact_fences
from keepline.operators.profiles import mine_high_churn_profiles
from keepline.schemas import ATTRIBUTES, DASHBOARD_FILTERS
from keepline.sources.tables import read_table


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_silver")


def churn_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, clean and cap the current raw records, then compute churn rate and mean charges by contract.

    Computes the key business metric directly from raw data. One row per contract type,
    including null.
    """
    raw = read_table(spark, data_dir, "subscriber_bronze")
    codes = read_table(spark, data_dir, "category_codes")
    cleaned = clean_records(standardise_text(raw, codes))
    return breakdowns.compute_churn_rates(
        cap_outliers(cleaned, compute_exact_fences(cleaned, ["totalcharges"])),
        ["contract"],
        avg(finite_or_null(col("monthlycharges"))).alias("mean_monthly_charges"),
        avg("totalcharges").alias("mean_total_charges"),
    )


def churn_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the churn rate for every combination of the dashboard's four filters.

    Both rolled-up dimensions and missing values appear as null. The ``open_filters`` bitmask distinguishes
    them, with bits 8, 4, 2 and 1 for gender, contract, payment method and internet service.
    """
    return breakdowns.build_churn_cube(
        _read_customers(spark, data_dir), DASHBOARD_FILTERS
    )


def churn_rate_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and lost monthly revenue for every service and attribute.

    One row per attribute and value, including null. A ``lift`` above 1 indicates an above-average
    churn rate.
    """
    return breakdowns.compute_churn_by_attribute(
        _read_customers(spark, data_dir), ATTRIBUTES
    )


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attributes by the strength of their association with churn.

    No model is fitted: each attribute is cross-tabulated with churn and scored by chi-square, Cramer's V
    and mutual information in bits.
    """
    return breakdowns.rank_by_association(_read_customers(spark, data_dir), ATTRIBUTES)


def adjusted_churn_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn odds ratios, controlling for confounding by contract type and tenure.

    Each attribute value gets a crude odds ratio over all customers and an adjusted odds ratio
    stratified by contract type and year of tenure.
    """
    attributes = [name for name in ATTRIBUTES if name != "contract"]
    strata = [col("contract"), floor(col("tenure") / 12)]
    return breakdowns.compute_odds_ratios(
        _read_customers(spark, data_dir), attributes, strata
    )


def high_churn_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every combination of attribute values with at least 5% support and a churn lift of at least 2.

    A profile is a list of ``attribute=value`` conditions of any length. Subsets and supersets of other
    profiles are not pruned.
    """
    return mine_high_churn_profiles(_read_customers(spark, data_dir), ATTRIBUTES)


def tenure_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of customers retained after each month of tenure, per contract type.

    Customers who have not churned are right-censored at their current tenure, which a plain churn rate
    ignores. Negative and missing tenures are excluded.
    """
    return breakdowns.estimate_survival_curves(
        _read_customers(spark, data_dir), "contract"
    )
