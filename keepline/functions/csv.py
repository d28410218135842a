"""Strict RFC 4180 parsing of a single CSV line.

Spark's CSV reader silently repairs malformed quoting and applies one schema to all files. These
expressions detect malformed lines so that they can be quarantined with a rejection reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and free of recursion on fields of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into field values, or return null for malformed quoting. Lines without quotes skip regex parsing."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )
    return when(~line.contains('"'), split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
