"""Column expressions for parsing numbers from dirty strings and for safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, try_divide, when

# Spark's casts are more lenient than these patterns: they accept "1d", "Infinity" and tabs.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# Column types from narrowest to widest; each can hold every value of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return number.isNotNull() & (number > float("-inf")) & (number < float("inf"))


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing non-finite values with null."""
    number = number.cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, ignoring surrounding spaces. Return null if invalid."""
    return when(trim(text).rlike(_INTEGER_PATTERN), text.try_cast("int"))


def narrowest_type(text: Column) -> Column:
    """Return the index in ``WIDENING_TYPES`` of the narrowest type that can hold ``text``."""
    int_type_index = (
        when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), int_type_index)
        .when(text.rlike(_DECIMAL_PATTERN) | (trim(text) == "NaN"), 2)
        .otherwise(3)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values to aggregate."""
    return coalesce(F.sum(number), lit(0))


def apply_threshold(probability: Column, threshold: float) -> Column:
    """Return the predicted class: 1 at or above the threshold, 0 below it, null if the probability is null."""
    return (probability >= threshold).cast("int")
