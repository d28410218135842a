"""Column expressions for string values and column names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, translate, trim, when

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only ASCII spaces."""
    return text.isNull() | (trim(text) == "")


def is_yes(text: Column) -> Column:
    """Return true for exactly ``Yes`` and false for anything else, including null."""
    return text.eqNullSafe("Yes")


def flag_to_yes_no(flag: Column) -> Column:
    """Map 1 to ``Yes`` and any other value, including null, to ``No``."""
    return when(flag == 1, "Yes").otherwise("No")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def strip_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit("".join(map(chr, _WHITESPACE_CODE_POINTS))))


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalised_name(name: Column) -> Column:
    """Normalise a header to a column name: trim, lowercase and replace spaces with underscores."""
    return translate(lower(trim(name)), " ", "_")
