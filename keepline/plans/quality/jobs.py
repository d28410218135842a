"""Data quality jobs that profile, validate and clean the raw customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, inline
from pyspark.sql.types import StringType

from keepline.operators import duplicates, profiling
from keepline.operators.cleaning import standardise_text
from keepline.operators.validation import split_by_validity
from keepline.schemas import BRONZE_SCHEMA, RECORD_FIELDS, columns_of_type
from keepline.sources.tables import read_table, require_row_count
from keepline.sources.workspace import Workspace

_NUMBERS_AS_TEXT = ("totalcharges",)
_CATEGORIES = columns_of_type(
    BRONZE_SCHEMA, StringType, excluded=("customerid", *_NUMBERS_AS_TEXT)
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_bronze")


def audit_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw table on eight checks of completeness, validity, consistency and uniqueness.

    Supporting reports are written to ``reports/audit``: schema, missing values, statistics, category
    values and class balance.
    """
    raw = _raw(spark, data_dir)
    workspace = Workspace.configured(spark)
    reports = workspace.report(
        "audit",
        schema=profiling.describe_schema(raw),
        missing_values=missing_value_counts(spark, data_dir),
        statistics=describe_columns(spark, data_dir),
        category_values=category_value_counts(spark, data_dir),
    )
    workspace.report(
        "audit",
        class_balance=reports["category_values"].filter(col("column_name") == "churn"),
    )
    return profiling.audit_data_quality(raw)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs, blanks and unparseable numbers in each raw column.

    One row per column. A plain null count would report total charges as complete, because its missing
    values are whitespace or non-numeric strings.
    """
    return profiling.missing_values(_raw(spark, data_dir), _NUMBERS_AS_TEXT)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min and max for each raw column, plus mean and standard deviation for numeric columns.

    One row per column. Total charges are parsed as numbers and non-finite values are ignored; string
    columns use code point order for min and max.
    """
    return profiling.describe(_raw(spark, data_dir), _NUMBERS_AS_TEXT)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each distinct value in the raw categorical columns to reveal typos and rare values.

    One row per column and value, with its share of all records. Nulls and empty strings are counted
    separately.
    """
    return profiling.compute_value_shares(_raw(spark, data_dir), _CATEGORIES)


def missing_total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with missing or unparseable total charges, which is expected only for new customers.

    Cleaning fills all of these with 0, so review this list first. ``cause`` is
    ``absent``, ``blank`` or ``unreadable``.
    """
    return profiling.find_unparseable_totals(_raw(spark, data_dir))


def drop_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records and count the occurrences of each.

    Only exact duplicates are removed. Differing records with the same id are reported by
    ``repeated_customer_ids``.
    """
    return duplicates.count_copies(_raw(spark, data_dir))


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer ids in the raw table and the fields in which their records conflict.

    An id with one distinct version is just a duplicate load; one with several needs conflict resolution.
    Null ids are excluded.
    """
    return duplicates.repeated_keys(_raw(spark, data_dir), "customerid")


def standardise_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise ids and categories: trim whitespace, convert blanks to null and apply the code list's spelling.

    No records are dropped. Lookups are case-insensitive for ASCII only, unknown values are preserved,
    and the operation is idempotent.
    """
    return standardise_text(
        _raw(spark, data_dir), read_table(spark, data_dir, "category_codes")
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw records into ``valid_records`` and ``quarantined_records``, and return each rule violation.

    The rules are ``missing``, ``not_allowed`` (not in the code list), ``out_of_range``, ``not_a_number`` and
    ``inconsistent`` (an add-on without its base service). The job fails unless the row counts of the two
    tables sum to the input row count.
    """
    raw = _raw(spark, data_dir)
    workspace = Workspace.configured(spark)
    valid, invalid = split_by_validity(
        raw, read_table(spark, data_dir, "category_codes")
    )
    valid = workspace.overwrite("valid_records", valid)
    quarantined = workspace.overwrite("quarantined_records", invalid)
    require_row_count(
        "valid and quarantined records",
        valid.count() + quarantined.count(),
        raw.count(),
    )
    return quarantined.select("customerid", inline("broken_rules"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each record field in the update feed, per month and overall.

    A spike for a categorical field indicates new spellings, and a drop in distinct ids indicates a broken
    feed. The period is the change month (``YYYY-MM``) or ``all``; the standard error is 0.8%.
    """
    month = date_format(col("changed_at").cast("date"), "yyyy-MM")
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "subscriber_updates"), month, RECORD_FIELDS
    )
