"""Validation rules for raw customer records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from keepline.functions.numbers import is_finite, parse_decimal
from keepline.functions.text import is_blank, is_yes
from keepline.operators.lookups import map_values
from keepline.schemas import RECORD_FIELDS

# Maps each add-on to the base service it requires.
_BASE_SERVICES = {
    "multiplelines": "phoneservice",
    "onlinesecurity": "internetservice",
    "onlinebackup": "internetservice",
    "deviceprotection": "internetservice",
    "techsupport": "internetservice",
    "streamingtv": "internetservice",
    "streamingmovies": "internetservice",
}


def _build_violation_conditions(
    coded_fields: list[str],
) -> dict[tuple[str, str], Column]:
    """Map each (field, rule name) pair to a condition that is true when the rule is violated."""
    rules = {
        (name, "missing"): col(name).isNull()
        for name in RECORD_FIELDS
        if name != "totalcharges"
    }
    rules["customerid", "missing"] = is_blank(col("customerid"))
    rules["seniorcitizen", "not_allowed"] = ~col("seniorcitizen").isin(0, 1)
    for name in coded_fields:
        is_unknown_code = col(name).isNotNull() & col(f"{name}_listed").isNull()
        rules[name, "not_allowed"] = is_unknown_code | rules.get(
            (name, "not_allowed"), lit(False)
        )
    for name in ("tenure", "monthlycharges"):
        value = col(name)
        rules[name, "out_of_range"] = value.isNotNull() & (
            (value < 0) | ~is_finite(value)
        )
    rules["totalcharges", "not_a_number"] = (col("tenure") > 0) & parse_decimal(
        col("totalcharges")
    ).isNull()
    for add_on, base in _BASE_SERVICES.items():
        rules[add_on, "inconsistent"] = is_yes(col(add_on)) & (col(base) == "No")
    return rules


def split_by_validity(
    records: DataFrame, codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (valid, invalid) records. Invalid ones get ``broken_rules``, an array of (``field_name``, ``rule_name``)."""
    allowed_values = (
        codes.filter(col("field_name").isin(*RECORD_FIELDS))
        .select(
            col("field_name").alias("column_name"), col("allowed_value").alias("value")
        )
        .distinct()
        .withColumn("mapped", lit(True))
    )
    coded_fields = sorted(allowed_values.agg(collect_set("column_name")).first()[0])
    flagged = map_values(
        records,
        allowed_values,
        {name: col(name).cast("string") for name in coded_fields},
        "_listed",
    )
    rules = _build_violation_conditions(coded_fields)
    is_invalid = reduce(or_, rules.values()).eqNullSafe(True)
    violations = (
        when(
            is_violated,
            struct(lit(field).alias("field_name"), lit(rule).alias("rule_name")),
        )
        for (field, rule), is_violated in rules.items()
    )
    return (
        flagged.filter(~is_invalid).select(records.columns),
        flagged.filter(is_invalid).select(
            *records.columns, array_compact(array(*violations)).alias("broken_rules")
        ),
    )
