"""Edge-case tests for column expressions. The malformed text is synthetic test data."""

import csv
import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from keepline.functions.csv import split_fields
from keepline.functions.draws import random_int_by_key, random_uniform_by_key
from keepline.functions.numbers import (
    WIDENING_TYPES,
    is_finite,
    narrowest_type,
    parse_decimal,
    parse_integer,
)
from keepline.functions.text import ascii_upper, normalised_name, strip_white_space
from keepline.runtime import create_local_dataframe
from tests.support import to_pandas


def apply_to_values(spark, function, values, data_type="string"):
    df = create_local_dataframe(spark, zip(values), f"value {data_type}").repartition(2)
    return dict(df.select("value", function(col("value"))).collect())


def parse_csv_strictly(line):
    """Parse a CSV line or return None if malformed. Unlike Python's strict reader, reject quotes in unquoted fields."""
    try:
        values = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    quoting_variants = [
        {'"' + value.replace('"', '""') + '"'}
        | ({value} if '"' not in value else set())
        for value in values
    ]
    return (
        values if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_split_fields_matches_strict_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in itertools.product('a,"', repeat=length)
    ]
    assert apply_to_values(spark, split_fields, lines) == {
        line: parse_csv_strictly(line) for line in lines
    }


def test_split_fields_does_not_truncate_long_fields_or_wide_lines(spark):
    long_line = '"' + 'ab,""' * 100_000 + '",x'
    wide_line = ",".join(['"a"'] * 50_000)
    assert apply_to_values(spark, split_fields, [long_line, wide_line]) == {
        long_line: ['ab,"' * 100_000, "x"],
        wide_line: ["a"] * 50_000,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_decimal_accepts_only_plain_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e3",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1,2",
        "$3",
        "\t5",
        "5\n",
    ]
    assert apply_to_values(
        spark, parse_decimal, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_integer_accepts_only_plain_32_bit_integers(spark):
    expected = {
        " 7 ": 7,
        "+01": 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
        "٣": None,
        "": None,
    }
    assert apply_to_values(spark, parse_integer, expected) == expected


def test_narrowest_type(spark):
    expected = {
        "-3": "int",
        "2147483648": "bigint",
        "9" * 19: "double",
        " 3": "double",
        "NaN": "double",
        " ": "string",
    }
    result = apply_to_values(spark, narrowest_type, expected)
    assert {text: WIDENING_TYPES[index] for text, index in result.items()} == expected


def test_is_finite_is_never_null(spark):
    result = apply_to_values(
        spark, is_finite, [None, math.nan, math.inf, -math.inf, -1e308], "double"
    )
    assert sorted(result.values()) == [False, False, False, False, True]


def test_strip_removes_exactly_the_unicode_white_space(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    stripped = apply_to_values(
        spark,
        strip_white_space,
        [f"{character}a b{character}" for character in characters],
    )
    separators = {chr(code_point) for code_point in range(0x1C, 0x20)}
    removed = {
        text[0] for text, stripped_text in stripped.items() if stripped_text == "a b"
    }
    assert removed == set(filter(str.isspace, characters)) - separators


def test_name_and_id_normalisation(spark):
    assert apply_to_values(spark, normalised_name, ["  Total  ChargÉs "]) == {
        "  Total  ChargÉs ": "total__chargés"
    }
    assert apply_to_values(spark, ascii_upper, ["aßé-1"]) == {"aßé-1": "Aßé-1"}


def test_keyed_random_values_are_uniform_and_independent_across_salts(spark):
    key = col("id").cast("string")
    columns = {
        "a": random_uniform_by_key("a", key),
        "b": random_uniform_by_key("b", key),
        "die": random_int_by_key("die", 6, key),
    }
    samples = to_pandas(spark.range(60_000).withColumns(columns))
    assert np.abs(np.sort(samples.a) - np.linspace(0, 1, len(samples))).max() < 0.01
    assert abs(samples.a.corr(samples.b)) < 0.02
    assert samples.die.value_counts().sort_index().tolist() == pytest.approx(
        [10_000] * 6, rel=0.05
    )
