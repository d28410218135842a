"""Column profiling and data quality checks. Each profile covers all columns in one pass."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    lit,
    stddev_samp,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, NumericType, StringType

from keepline.functions.numbers import (
    finite_or_null,
    parse_decimal,
    safe_divide,
    sum_or_zero,
)
from keepline.functions.text import is_blank
from keepline.operators.duplicates import count_copies
from keepline.operators.reshape import aggregate_to_rows
from keepline.runtime import create_local_dataframe
from keepline.schemas import columns_of_type


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the schema as rows of ``position``, ``column_name`` and ``data_type``."""
    columns = (
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return create_local_dataframe(
        df.sparkSession, columns, "position int, column_name string, data_type string"
    )


def missing_values(df: DataFrame, numeric_string_cols: Sequence[str] = ()) -> DataFrame:
    """Count nulls, NaNs and blanks per column, plus unparseable numbers in ``numeric_string_cols``.

    Blanks are counted separately because the usual null and NaN checks miss them.
    """
    string_cols = columns_of_type(df.schema, StringType)
    double_cols = columns_of_type(df.schema, DoubleType)
    zero = lit(0).cast("bigint")

    def build_row_spec(name: str) -> dict:
        value = col(name)
        return {
            "column_name": name,
            "n_rows": count("*"),
            "n_null": count_if(value.isNull()),
            "n_nan": count_if(isnan(value)) if name in double_cols else zero,
            "n_blank": count_if(trim(value) == "") if name in string_cols else zero,
            "n_unreadable": (
                count_if(~is_blank(value) & parse_decimal(value).isNull())
                if name in numeric_string_cols
                else zero
            ),
        }

    n_missing = col("n_null") + col("n_nan") + col("n_blank") + col("n_unreadable")
    return aggregate_to_rows(df, map(build_row_spec, df.columns)).withColumn(
        "missing_share", safe_divide(n_missing, "n_rows")
    )


def describe(df: DataFrame, numeric_string_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each column's count, min and max, plus the mean and sample standard deviation of finite numbers."""
    numeric_cols = {
        name: finite_or_null(col(name))
        for name in columns_of_type(df.schema, NumericType)
    }
    numeric_cols |= {name: parse_decimal(col(name)) for name in numeric_string_cols}
    numeric_aggs = {
        "mean": avg,
        "stddev": stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    string_aggs = {"min_text": F.min, "max_text": F.max}
    null_defaults = {stat: lit(None).cast("double") for stat in numeric_aggs}
    null_defaults |= {stat: lit(None).cast("string") for stat in string_aggs}

    def build_row_spec(name: str) -> dict:
        value, aggs = (
            (col(name), numeric_aggs)
            if name in numeric_cols
            else (col(name).cast("string"), string_aggs)
        )
        stats = {stat: aggregate(value) for stat, aggregate in aggs.items()}
        return {"column_name": name, "n_values": count(value), **null_defaults, **stats}

    return aggregate_to_rows(
        df.withColumns(numeric_cols), map(build_row_spec, df.columns)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and distinct ``value`` of the given string columns, including null."""
    long_df = df.unpivot([], list(columns), "column_name", "value")
    return long_df.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def compute_value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each value's ``share`` of all rows."""
    return value_counts(df, columns).withColumn(
        "share", col("n_rows") / df.agg(count("*")).scalar()
    )


def find_unparseable_totals(records: DataFrame) -> DataFrame:
    """Return raw records with unparseable total charges, along with the cause and a flag for zero tenure."""
    total = col("totalcharges")
    return records.filter(parse_decimal(total).isNull()).select(
        "customerid",
        "tenure",
        "monthlycharges",
        total.alias("raw_total"),
        when(total.isNull(), "absent")
        .when(is_blank(total), "blank")
        .otherwise("unreadable")
        .alias("cause"),
        col("tenure").eqNullSafe(0).alias("just_joined"),
    )


def _build_row_checks(records: DataFrame) -> dict[str, Column]:
    string_cols = columns_of_type(records.schema, StringType)
    missing_checks = (
        is_blank(col(name)) if name in string_cols else col(name).isNull()
        for name in records.columns
    )
    is_total_invalid = parse_decimal(col("totalcharges")).isNull()
    return {
        "missing_field": reduce(or_, missing_checks, isnan("monthlycharges")),
        "missing_id": is_blank(col("customerid")),
        "total_not_number": is_total_invalid,
        "total_unexplained": is_total_invalid & ~col("tenure").eqNullSafe(0),
        "bad_label": col("churn").isNull() | ~col("churn").isin("Yes", "No"),
        "bad_senior_flag": col("seniorcitizen").isNull()
        | ~col("seniorcitizen").isin(0, 1),
    }


def audit_data_quality(records: DataFrame) -> DataFrame:
    """Check raw records for completeness, validity, consistency and uniqueness, returning one row per check.

    Scans the input once, aggregating by distinct row, then by customer ID, then overall.
    """
    checks = _build_row_checks(records)
    n_copies = col("n_copies")
    counts_by_id = (
        count_copies(records)
        .groupBy("customerid")
        .agg(
            F.sum(n_copies).alias("n_rows"),
            *(
                F.sum(when(failed, n_copies)).alias(name)
                for name, failed in checks.items()
            ),
            F.sum(n_copies - 1).alias("repeated_row"),
        )
        .withColumn(
            "repeated_id", when(~is_blank(col("customerid")), col("n_rows") - 1)
        )
    )
    row_specs = (
        {
            "check_name": name,
            "n_rows": sum_or_zero("n_rows"),
            "n_failed": sum_or_zero(name),
        }
        for name in (*checks, "repeated_row", "repeated_id")
    )
    return aggregate_to_rows(counts_by_id, row_specs).withColumns(
        {
            "failed_share": safe_divide("n_failed", "n_rows"),
            "passed": col("n_failed") == 0,
        }
    )


def estimate_distinct_counts(
    df: DataFrame, period: Column, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate ``n_distinct`` non-null values per period and column, plus an overall ``all`` period.

    HyperLogLog sketches of ``2 ** precision`` registers are built once per period and merged for
    ``all``. The standard error is 0.8% at the default precision.
    """
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in columns}
    sketches = df.groupBy(period.alias("period")).agg(
        *(
            hll_sketch_agg(hashed, precision).alias(name)
            for name, hashed in hashes.items()
        )
    )
    estimates = (
        sketches.unpivot("period", list(columns), "column_name", "sketch")
        .withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period", "column_name")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"))
    )
    overall_keys = create_local_dataframe(
        df.sparkSession,
        (("all", name) for name in columns),
        "period string, column_name string",
    )
    return estimates.join(overall_keys, ["period", "column_name"], "full").fillna(
        {"n_distinct": 0}
    )
