"""Tests for the number, money and JSON payload functions. The malformed inputs are synthetic."""

from math import inf, nan

from tests.support import evaluate_column_function
from tidemark.functions.money import euros_to_usd, units_multiplier, yen_to_usd
from tidemark.functions.numbers import finite, parse_number, signed_sum
from tidemark.functions.payloads import parse_json_object, is_json_object


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    expected = {"0": 0.0, " -1.5 ": -1.5, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01}
    invalid = [".", "", "NaN", "inf", "12d", "1,234.5", "1e999", "0x1A", "1\n", None]
    expected |= dict.fromkeys(invalid)
    assert evaluate_column_function(spark, parse_number, expected) == expected


def test_non_finite_values_become_null(spark):
    assert set(
        evaluate_column_function(
            spark, finite, [nan, inf, -inf, None], "double"
        ).values()
    ) == {None}


def test_units_multiplier_uses_highest_priority_scale_word(spark):
    expected = {
        "Billions of Dollars": 1000.0,
        "MILLIONS of Euros": 1.0,
        "Thousands of Persons": 0.001,
        "Thousands of billions": 1000.0,
        "Percent": None,
        None: None,
    }
    assert evaluate_column_function(spark, units_multiplier, expected) == expected


def test_conversions_and_sums_return_null_on_overflow_or_division_by_zero(spark):
    amounts_df = spark.sql(
        "select 7500D as amount, 1.25D as rate, 0D as zero, 1.7e308D as huge"
    )
    result_df = amounts_df.select(
        euros_to_usd("amount", "rate"),
        yen_to_usd("amount", "rate"),
        signed_sum(["amount", "zero"], ["rate"]),
        yen_to_usd("amount", "zero"),
        euros_to_usd("huge", "rate"),
        signed_sum(["huge", "huge"]),
    )
    assert tuple(result_df.first()) == (9375, 600_000, 7498.75, None, None, None)


def test_is_json_object_requires_exactly_one_object(spark):
    malformed = [
        '{"a":1',
        '{"a":1}x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"a":1},null],"complete":true} junk',
        '{"a":1},null],"seal":""} junk',
    ]
    non_objects = ['[{"a":1}]', "null", "1", '"text"', "<html></html>", "", None]
    expected = {"{}": True, ' {\n"a": [1]\n}\n': True} | dict.fromkeys(
        malformed + non_objects, False
    )
    assert evaluate_column_function(spark, is_json_object, expected) == expected


def test_json_type_mismatch_does_not_affect_sibling_values(spark):
    expected = {
        '{"items":[{"id":"a"},7,[],null,{"id":2}]}': ["a", None, None, None, "2"],
        '{"items":[{"id":"first","id":"last"}]}': ["last"],
        '{"a":1,"a":2,"items":[7,{"id":"b","other":[1]}]}': [None, "b"],
        '{"a":1,"a":2,"items":[7,{"id":"b"}]': None,
        '{"a":1,"a":2,"items":[7,{"id":"b"}]} junk': None,
        '{"items":{"id":"a"}}': None,
    }

    def extract_ids(payload):
        return parse_json_object(payload, "struct<items:array<struct<id:string>>>")[
            "items"
        ]["id"]

    assert evaluate_column_function(spark, extract_ids, expected) == expected
