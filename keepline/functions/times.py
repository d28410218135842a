"""Column expressions for ``timestamp_ntz`` values, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(timestamp.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)").cast("double")
