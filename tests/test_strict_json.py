"""Tests for strict JSON parsing. The malformed messages are synthetic."""

import json
import random
from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparing import records
from tillstream.functions.strict_json import (
    TIMESTAMP_TEXT,
    INTEGER,
    TEXT,
    Field,
    epoch_millis,
    money,
    parse_object,
)

MALFORMED = object()
LITERALS = {
    INTEGER: {
        "7": 7,
        "-0": 0,
        "-9223372036854775808": -(2**63),
        "null": None,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "7.0",
                "7e0",
                '"7"',
                "true",
                "07",
                "+7",
                "[7]",
                '{"q":1,"q":2}',
            ],
            MALFORMED,
        ),
    },
    TEXT: {
        '""': "",
        '"null"': "null",
        r'"a\"b\\\n\u00e9\ud83c\udf5c\u0000"': 'a"b\\\n\u00e9\U0001f35c\x00',
        f'"{"long " * 40_000}"': "long " * 40_000,
        **dict.fromkeys(
            ["7", "false", "{}", "'a'", '"tab\t"', r'"\x"', r'"\x,"b":1'], MALFORMED
        ),
    },
    money("DECIMAL(15,2)"): {
        "12": Decimal(12),
        "-0.10": Decimal("-0.1"),
        "100.00": Decimal(100),
        "1.2300": Decimal("1.23"),
        "1.5E+3": Decimal(1500),
        "125e-2": Decimal("1.25"),
        "0e5": Decimal(0),
        "9999999999999.99": Decimal("9999999999999.99"),
        "9.99999999999999e12": Decimal("9999999999999.99"),
        "1." + "0" * 50: Decimal(1),
        **dict.fromkeys(
            [
                "0.001",
                "1e-3",
                "1e13",
                "10000000000000",
                "1." + "0" * 50 + "1",
                "1.0000000000000000001e2",
            ],
            MALFORMED,
        ),
        **dict.fromkeys(
            ["1e999", "1e-999999999", "NaN", "Infinity", '"12"', "true", "1.", ".5"],
            MALFORMED,
        ),
    },
    epoch_millis(): {
        "0": datetime(1970, 1, 1),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000),
        **dict.fromkeys(
            ["-1", "253402300800000", "9223372036854775807", "5.0", '"5"', "true"],
            MALFORMED,
        ),
    },
    TIMESTAMP_TEXT: {
        '"2024-03-10 02:30:00"': datetime(2024, 3, 10, 2, 30),
        '"0001-01-01 00:00:00"': datetime(1, 1, 1),
        **dict.fromkeys(
            [
                '"2023-02-29 00:00:00"',
                '"2024-01-05 24:00:00"',
                '"2024-01-05 09:30:60"',
                "20240105",
            ],
            MALFORMED,
        ),
        **dict.fromkeys(
            ['"2024-1-5 9:30:00"', '"2024-01-05T09:30:00"', r'"2024-01-05 09:30:00\n"'],
            MALFORMED,
        ),
    },
}


def parse_field(spark, json_strings, field):
    parsed_df = parse_object(
        spark.createDataFrame([(text,) for text in json_strings], "text STRING"),
        "text",
        [field],
        "error",
    )
    return {
        row["text"]: MALFORMED if row["error"] else row[field.name]
        for row in records(parsed_df)
    }


@pytest.mark.parametrize("kind", LITERALS, ids=lambda kind: kind.description)
def test_accepts_only_values_of_declared_type(spark, kind):
    expected = {
        f'{{"other":"1e5 \\" 2","a":{literal}}}': value
        for literal, value in LITERALS[kind].items()
    }
    assert parse_field(spark, expected, Field("a", kind)) == expected


def test_input_must_be_exactly_one_json_object(spark):
    valid = [
        ' {\n"a" : 1}\t',
        '{"a":"x","a":1}',
        r'{"\u0061":1}',
        '{"a":1,"A":2,"z":{"a":3,"a":[4]},"is_end":5}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        '[{"a":1}]',
        '{"a":1} x',
        '{"a":1}{"a":1}',
        '{"a":1},{"a":1}',
        '{"a":1,}',
        "{a:1}",
    ]
    invalid += [
        '{"a":1',
        '{"a":1}]}',
        '{"a":1},{"is_end":true}]}',
        '{"a":1}],"items":[{},{"a":1}',
        '\ufeff{"a":1}',
        '{"a":1}//',
        '{"A":1}',
        '{"a":1,"a":null}',
    ]
    expected = dict.fromkeys(valid, 1) | dict.fromkeys(invalid, MALFORMED)
    assert parse_field(spark, expected, Field("a", INTEGER, required=True)) == expected


def test_matches_python_json_parser_on_fuzzed_input(spark):
    rng = random.Random(9)
    valid_json = '{"n":"x\\"y","a":-120.50,"deep":[{"a":1e3},null,true]}'
    fuzzed = set()
    for _ in range(4000):
        start = rng.randrange(len(valid_json))
        noise = "".join(rng.choices('{}[]",:\\ 019.eE-a\t\n', k=rng.randint(0, 2)))
        fuzzed.add(
            valid_json[:start]
            + noise
            + valid_json[start + rng.choice([0, 1, 1, 2, 99]) :]
        )

    def parse_with_python(text):
        try:
            value = json.loads(text, parse_float=Decimal, parse_int=Decimal).get("a")
        except (AttributeError, ValueError):
            return MALFORMED
        is_valid = (
            isinstance(value, Decimal)
            and abs(value) < 10**13
            and value == value.quantize(Decimal("0.01"))
        )
        return value if is_valid or value is None else MALFORMED

    assert parse_field(spark, fuzzed, Field("a", money("DECIMAL(15,2)"))) == {
        text: parse_with_python(text) for text in fuzzed
    }
