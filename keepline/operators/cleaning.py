"""Clean and standardise raw customer records."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from keepline.functions.numbers import finite_or_null, parse_decimal, parse_integer
from keepline.functions.text import (
    ascii_upper,
    is_yes,
    null_if_empty,
    strip_white_space,
    flag_to_yes_no,
)
from keepline.operators.lookups import map_values
from keepline.schemas import columns_of_type


def normalise_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names and replace inner spaces with underscores. Raise ValueError on collisions."""
    names = [name.strip(" ").lower().replace(" ", "_") for name in df.columns]
    duplicate_names = sorted(
        name for name, count in Counter(names).items() if count > 1
    )
    if duplicate_names:
        raise ValueError(
            f"several columns would be called {', '.join(duplicate_names)}"
        )
    return df.toDF(*names)


def clean_records(records: DataFrame) -> DataFrame:
    """Cast raw records (all strings or partially typed) to the silver types. Other columns pass through.

    Unparseable numbers become null, except total charges, which are blank for new customers and
    default to 0. The churn label is encoded as 1 or 0 and the senior flag as a Yes/No category.
    """
    string_cols = columns_of_type(records.schema, StringType)
    parsers = {
        "seniorcitizen": parse_integer,
        "tenure": parse_integer,
        "monthlycharges": parse_decimal,
        "totalcharges": parse_decimal,
    }
    typed = records.withColumns(
        {
            name: parse(col(name))
            for name, parse in parsers.items()
            if name in string_cols
        }
    )
    return typed.withColumns(
        {
            "seniorcitizen": flag_to_yes_no(col("seniorcitizen")),
            "totalcharges": coalesce(finite_or_null(col("totalcharges")), lit(0.0)),
            "churn": is_yes(col("churn")).cast("int"),
        }
    )


def standardise_text(records: DataFrame, codes: DataFrame) -> DataFrame:
    """Trim whitespace, convert blanks to null, upper-case ids and map values to their canonical form in ``codes``."""
    string_cols = columns_of_type(records.schema, StringType)
    trimmed = (
        records.withColumns(
            {name: strip_white_space(col(name)) for name in string_cols}
        )
        .withColumns({name: null_if_empty(col(name)) for name in string_cols})
        .withColumn("customerid", ascii_upper(col("customerid")))
    )
    value_lookup = codes.groupBy(
        col("field_name").alias("column_name"),
        ascii_upper(col("allowed_value")).alias("value"),
    ).agg(F.min("allowed_value").alias("mapped"))
    mapped = map_values(
        trimmed,
        value_lookup,
        {name: ascii_upper(col(name)) for name in string_cols},
        "_spelling",
    )
    return mapped.withColumns(
        {name: coalesce(f"{name}_spelling", name) for name in string_cols}
    ).select(records.columns)
