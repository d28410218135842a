"""Process downloaded CSV extracts: select fetches, validate headers and parse lines into records.

Lines are matched to their header with a plain join on ``file_id``. Spark broadcasts the fetches when
they are small and otherwise splits the skewed partitions of very large files, so no file has to be
processed in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from keepline.functions.csv import split_fields
from keepline.functions.numbers import WIDENING_TYPES, narrowest_type
from keepline.functions.text import normalised_name, null_if_empty
from keepline.operators.newest import newest
from keepline.schemas import RECORD_FIELDS

_FIRST_ERROR_STATUS = 400


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.filter(col("http_status") < _FIRST_ERROR_STATUS)


def get_latest_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch per file name, so a failed fetch never replaces a successful one."""
    return newest(
        filter_successful_fetches(fetches), ["file_name"], ["fetched_at", "file_id"]
    )


def _parse_header_names() -> Column:
    """Parse the header into unquoted names: an empty array for an empty header, null for malformed quoting."""
    header = col("header_line")
    return when(header == "", array()).otherwise(split_fields(header))


def validate_headers(fetches: DataFrame) -> DataFrame:
    """Add the normalised ``column_names``, the missing, extra and duplicate names, and a ``usable`` flag."""
    names = col("column_names")
    expected = lit(list(RECORD_FIELDS))
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return (
        fetches.withColumn(
            "column_names",
            transform(coalesce(_parse_header_names(), array()), normalised_name),
        )
        .withColumns(
            {
                "missing_names": sort_array(array_except(expected, names)),
                "extra_names": sort_array(array_except(names, expected)),
                "repeated_names": sort_array(array_distinct(duplicate_names)),
            }
        )
        .withColumn(
            "usable", (size("missing_names") == 0) & (size("repeated_names") == 0)
        )
    )


def validate_lines(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their fetch and add the parsed ``fields`` and a rejection ``reason`` (null for valid lines)."""
    text = col("line_text")
    field_count_diff = array_size("fields") - col("header_width")
    reason = (
        when(text == "", "empty_line")
        .when(text == col("header_line"), "repeated_header")
        .when(field_count_diff.isNull(), "bad_quoting")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    # The explode blocks predicate pushdown, so filtering on ``reason`` doesn't parse the line a second time.
    return (
        lines.join(
            fetches.withColumn("header_width", array_size(_parse_header_names())),
            "file_id",
        )
        .withColumn("fields", explode(array(split_fields(text))))
        .withColumn("reason", reason)
    )


def parse_records(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the record fields to each line as strings, matched by header name. Empty fields become null.

    Invalid lines are kept with null fields and a ``reason``: either one from ``validate_lines`` or
    ``unusable_header``.
    """
    expected = lit(list(RECORD_FIELDS))
    field_indices = transform(
        expected, lambda name: array_position("column_names", name).cast("int") - 1
    )
    layouts = validate_headers(fetches).select(
        "file_id", "header_line", "usable", field_indices.alias("places")
    )
    ordered_fields = transform(
        "places", lambda index: null_if_empty(get("fields", index))
    )
    return (
        validate_lines(layouts, lines)
        .withColumn(
            "reason", when(col("usable"), col("reason")).otherwise("unusable_header")
        )
        .withColumn("record", when(col("reason").isNull(), ordered_fields))
        .select(
            *lines.columns,
            "reason",
            *(get("record", i).alias(name) for i, name in enumerate(RECORD_FIELDS))
        )
    )


def infer_types(fetches: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in well-formed lines, per fetch and header field."""
    values = (
        validate_lines(fetches, lines)
        .select(
            "file_id",
            posexplode(when(col("reason").isNull(), col("fields"))).alias(
                "index", "value"
            ),
        )
        .filter(col("value") != "")
    )
    column_types = values.groupBy("file_id", "index").agg(
        F.max(narrowest_type(col("value"))).alias("type_index"),
        count("*").alias("n_values"),
    )
    columns = fetches.select(
        "file_id", posexplode(_parse_header_names()).alias("index", "column_name")
    )
    return columns.join(column_types, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        coalesce(get(lit(list(WIDENING_TYPES)), "type_index"), lit("string")).alias(
            "inferred_type"
        ),
        coalesce("n_values", lit(0)).alias("n_values"),
    )
