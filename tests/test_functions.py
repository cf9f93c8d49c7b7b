"""Unit tests for the time, measure and payload column functions."""

import json
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import inline

from meterhouse.functions.measures import (
    exact_sum,
    to_kilowatts,
    round_measure,
    to_decimal,
)
from meterhouse.functions.payloads import (
    decode_fields,
    encode_fields,
    infer_field_types,
)
from meterhouse.functions.times import (
    hour_of_day,
    hour_start,
    parse_date,
    parse_event_time,
    utc_date,
    utc_week,
)
from tests.support import make_df, collect_tuples, utc


def evaluate_column(spark, data_type, values, column):
    df = make_df(spark, {"x": data_type}, [(value,) for value in values])
    return [
        row[0] if len(row) == 1 else row for row in collect_tuples(df.select(column))
    ]


def round_half_up(number):
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=400))


def test_event_times_are_parsed_strictly_in_utc(spark):
    valid = {
        "2024-03-10T02:30:00": utc("2024-03-10 02:30"),
        "  2024-03-01 10:00:00.5 ": utc("2024-03-01 10:00:00.5"),
        "2024-01-02T00:30:00+02:00": utc("2024-01-01 22:30"),
        "2024-02-29T23:59:59.999999-00:30": utc("2024-03-01 00:29:59.999999"),
        "1500-01-01T00:00:00Z": utc("1500-01-01"),
    }
    invalid = [
        *(
            None,
            "",
            "2024",
            "2024-03-01",
            "2024-03-01T10:00",
            "2024-3-1T10:00:00",
            "2023-02-29T10:00:00",
        ),
        *(
            "2024-03-01T24:00:00",
            "2024-03-01T23:59:60Z",
            "2024-03-01T10:00:00 UTC",
            "2024-03-01T10:00:00+0200",
        ),
        *(
            "2024-03-01T10:00:00+25:00",
            "2024-03-01T10:00:00.",
            "2024-03-01T10:00:00Z\n",
            "0000-01-01T00:00:00",
        ),
    ]
    cases = valid | dict.fromkeys(invalid)
    assert evaluate_column(spark, "string", cases, parse_event_time("x")) == list(
        cases.values()
    )


def test_parse_date_requires_valid_iso_date(spark):
    cases = {
        " 2020-02-29 ": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-2-9": None,
        "2020-02-29 10:00": None,
    }
    assert evaluate_column(spark, "string", cases, parse_date("x")) == list(
        cases.values()
    )


def test_date_parts_use_utc_before_and_after_epoch(spark):
    parts = [
        part("x").alias(part.__name__)
        for part in (utc_date, hour_of_day, hour_start, utc_week)
    ]
    assert evaluate_column(
        spark,
        "timestamp",
        [utc("1969-12-31 23:59:59.999999"), utc("2024-03-11")],
        parts,
    ) == [
        (date(1969, 12, 31), 23, utc("1969-12-31 23:00"), date(1969, 12, 29)),
        (date(2024, 3, 11), 0, utc("2024-03-11"), date(2024, 3, 11)),
    ]


def test_rounding_matches_decimal_half_up_at_and_near_midpoints(spark):
    rng = random.Random(1)
    midpoints = [
        (10 * rng.randrange(10**digits) + 5) / 1000
        for digits in range(1, 15)
        for _ in range(150)
    ]
    values = [
        sign * value
        for midpoint in [0.005, 0.145, 1.005, 999.995, 7.0, 0.1, *midpoints]
        for value in (
            midpoint,
            math.nextafter(midpoint, 0),
            math.nextafter(midpoint, math.inf),
        )
        for sign in (1, -1)
    ] + [0.0, 1e12 + 0.125, 1.7e308]
    expected = [float(round_half_up(Decimal(repr(value)))) for value in values]
    assert (
        evaluate_column(spark, "double", values, round_measure("x").alias("rounded"))
        == expected
    )


def test_rounding_nulls_non_finite_values_and_normalizes_negative_zero(spark):
    values = [None, math.nan, math.inf, -math.inf, -0.004]
    assert (
        repr(evaluate_column(spark, "double", values, round_measure("x")))
        == "[None, None, None, None, 0.0]"
    )


def test_kilowatt_conversion_is_exact_for_integer_watts(spark):
    watts = range(-1500, 3000)
    expected = [round_half_up(Decimal(value) / 1000) for value in watts]
    assert (
        evaluate_column(
            spark, "double", map(float, watts), to_decimal("x / 1000", "decimal(10,2)")
        )
        == expected
    )
    assert evaluate_column(
        spark, "double", map(float, watts), to_kilowatts("x")
    ) == list(map(float, expected))


def test_exact_sum_avoids_rounding_error_and_handles_extreme_values(spark):
    assert evaluate_column(spark, "double", [0.1] * 999 + [0.2], exact_sum("x")) == [
        100.1
    ]
    assert evaluate_column(spark, "double", [1e300, 1e300], exact_sum("x")) == [2e300]
    assert evaluate_column(spark, "double", [None], exact_sum("x")) == [None]


def test_decoding_nulls_mistyped_fields_and_malformed_payloads(spark):
    # The invalid payloads are synthetic.
    non_objects = [None, "", "17", "null", '[{"id": "a"}]']
    malformed = ['{"id": "a"', '{"id": "a"} x', '{"id": "a"}]', "{'id': 'a'}"]
    malformed += [
        '{"id": "a"},{"id": "b"}]',
        '{"id": "a"},null]',
        '{"id": "a"},{"id": "b"}',
    ]
    cases = {
        '\n{"level": 1.5,\n "id": " a ", "extra": {"id": "inner"}} ': (" a ", 1.5),
        '{"id": 17, "level": 3}': ("17", 3.0),
        '{"level": "1.5", "id": "a"}': ("a", None),
        '{"level": "NaN", "id": "a"}': ("a", None),
        '{"level": [1], "id": "a"}': ("a", None),
        '{"ID": "a", "level": 2}': (None, 2.0),
        '{"id": "a", "level": NaN}': (None, None),
    } | dict.fromkeys(non_objects + malformed, (None, None))
    decoded = decode_fields("x", {"id": "string", "level": "double"})
    assert evaluate_column(spark, "string", cases, decoded) == list(cases.values())


def test_encoding_keeps_null_fields_and_renames_timestamp(spark):
    fields = {"timestamp_text": "string", "level": "double"}
    df = make_df(spark, fields, [('a "b"\n', math.inf)])
    [(payload,)] = collect_tuples(df.select(encode_fields(fields)))
    assert "\n" not in payload
    assert json.loads(payload) == {"timestamp": 'a "b"\n', "level": None}


def test_type_inference_treats_quoted_literals_as_strings(spark):
    fields = {
        'say "x" ': "17",
        "": "",
        "n": -1e-7,
        "t": "true",
        "b": False,
        "o": {"k": 1},
        "a": [],
        "z": None,
    }
    actual = evaluate_column(
        spark, "string", [json.dumps(fields)], inline(infer_field_types("x"))
    )
    expected_types = [
        "string",
        "string",
        "number",
        "string",
        "boolean",
        "object",
        "array",
        "null",
    ]
    assert actual == list(zip(fields, expected_types, strict=True))


def test_type_inference_returns_null_for_array_fragment(spark):
    assert evaluate_column(
        spark, "string", ['{"a": 1},{"b": 2}]', "{}"], infer_field_types("x")
    ) == [None, []]
