"""Tests comparing column expressions with Python's parsers. The malformed JSON is synthetic."""

import json as python_json
import random
from datetime import date, datetime, timezone

from pyspark.sql.functions import array, col, format_string, struct, transform

from postbag.functions import json, utc
from postbag.functions.integers import floor_to_multiple, quotient
from postbag.functions.names import qualify_id, split_qualified_id
from tests.support import to_multiset, make_df, march_utc

VALID_DOCUMENTS = [
    '{"a": 1, "b": "1", "c": [1.50, -2e-3, {"a": "x, 1.5]"}], "d": {"e": null, "e": true}}',
    r'{"a": "q\" ", "b": "\\", "c": "\u0022 x", "\\u0022 ": "\\u0022 ", "\u0061": false}',
    '{"a":12345678901234567890.123456789,"b":{"_end":""},"_end":"","corrupt":[[],{}]}',
    ' {\n\t"a" : null , "b" : " 7" , "a" : -9223372036854775808 } ',
]


def input_column():
    return col("given")


def evaluate(spark, data_type, inputs, expression):
    input_df = make_df(spark, f"n int, given {data_type}", enumerate(inputs))
    return (
        input_df.select("n", expression.alias("found"))
        .toArrow()
        .sort_by("n")["found"]
        .to_pylist()
    )


def parse_strict_json(text):
    """Parse JSON, keeping float literals as their source bytes. Return None for invalid JSON."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return python_json.loads(
            text, parse_constant=reject_constant, parse_float=str.encode
        )
    except ValueError:
        return None


def generate_malformed_documents():
    rng = random.Random(0)
    documents = list(VALID_DOCUMENTS)
    fragments = [
        *'{}[]",:\\ \n\t1.e-x',
        "",
        "",
        "NaN",
        "'a'",
        "]}",
        "},{",
        "],",
        "null",
        "01",
    ]
    for _ in range(8000):
        text = rng.choice(VALID_DOCUMENTS)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(fragments)
                + text[pos + rng.choice([0, 0, 1, 1, 2, 999]) :]
            )
        documents.append(text)
    return documents + [
        "",
        "null",
        "[]",
        "[{}]",
        '""',
        '{},{"_end":""}]}',
        '{"a":[1,]]}',
    ]


def test_json_parsing_matches_strict_python_parser(spark):
    def get_type_and_text(token):
        return array(json.type_of(token), json.as_text(token))

    def to_python_value(json_type, text):
        return text if json_type in ("string", "null") else parse_strict_json(text)

    documents = generate_malformed_documents()
    parsed_col = struct(
        json.is_object(input_column()).alias("is_object"),
        json.parse_members(input_column())["name"].alias("names"),
        transform(json.parse_members(input_column())["token"], get_type_and_text).alias(
            "members"
        ),
        get_type_and_text(json.fields(input_column(), ["a"])["a"]).alias("a"),
    )
    for text, actual in zip(
        documents, evaluate(spark, "string", documents, parsed_col)
    ):
        expected = parse_strict_json(text)
        assert actual["is_object"] == isinstance(expected, dict), text
        assert actual["is_object"] == (actual["names"] is not None), text
        if actual["is_object"]:
            assert sorted(actual["names"]) == sorted(expected), text
            assert [to_python_value(*member) for member in actual["members"]] == [
                expected[name] for name in actual["names"]
            ]
            assert to_python_value(*actual["a"]) == expected.get("a"), text


def test_typed_readers_accept_only_matching_json_type(spark):
    cases = {
        "7": ("number", 7, None, None),
        '"7"': ("string", None, "7", None),
        "7.0": ("number", None, None, None),
        "7e0": ("number", None, None, None),
        str(2**63 - 1): ("number", 2**63 - 1, None, None),
        str(2**63): ("number", None, None, None),
        "true": ("boolean", None, None, True),
        '"true"': ("string", None, "true", None),
        '"{}"': ("string", None, "{}", None),
        "{}": ("object", None, None, None),
        "[7]": ("array", None, None, None),
        "null": ("null", None, None, None),
    }
    token = json.fields(format_string('{"v": %s}', input_column()), ["v"])["v"]
    readers = (json.type_of, json.as_long, json.as_string, json.as_boolean)
    actual = evaluate(
        spark, "string", cases, struct(*(reader(token) for reader in readers))
    )
    assert [tuple(row.values()) for row in actual] == list(cases.values())


def test_nested_json_preserves_key_order_and_float_literals(spark):
    document = r'{"v": {"z": 1.50, "a": [1E5, "1.50", "\"2.5\""]}}'
    actual = evaluate(
        spark,
        "string",
        [document],
        json.as_text(json.fields(input_column(), ["v"])["v"]),
    )
    assert actual == [r'{"z":1.50,"a":[1E5,"1.50","\"2.5\""]}']


def test_large_json_document_is_fully_parsed(spark):
    document = python_json.dumps(
        {"text": '"\\\n' * 200_000, "list": [1, "x"] * 100_000, "v": 0.5}
    )
    last_field = json.as_text(json.fields(input_column(), ["v"])["v"])
    assert evaluate(spark, "string", [document, document[:-1]], last_field) == [
        "0.5",
        None,
    ]


def test_deep_nesting_and_long_numbers_are_valid_json(spark):
    nested_json = '{"a": ' + "[" * 1200 + "]" * 1200 + "}"
    long_number_json = '{"a": ' + "7" * 1200 + "}"
    assert evaluate(
        spark, "string", [nested_json, long_number_json], json.is_object(input_column())
    ) == [True, True]
    assert evaluate(
        spark, "string", [long_number_json], json.fields(input_column(), ["a"])["a"]
    ) == ["7" * 1200]


def test_duplicate_key_in_large_object_keeps_last_position(spark):
    keys = [*range(200_000), 5]
    text = "{" + ",".join(f'"{key}": 0' for key in keys) + "}"
    [actual] = evaluate(
        spark, "string", [text], json.parse_members(input_column())["name"]
    )
    assert actual == [str(key) for key in keys[:5] + keys[6:]]


def test_parse_timestamp_requires_valid_datetime_and_utc_offset(spark):
    cases = {
        "2025-03-01T10:00:00Z": march_utc(1, hours=10),
        "2025-03-01T10:00:00.25+02:00": march_utc(1, hours=8, seconds=0.25),
        "2025-03-01T10:00:00,5-0130": march_utc(1, hours=11.5, seconds=0.5),
        "20250301T1000+01": march_utc(1, hours=9),
        "2025-03-01T10:00Z": march_utc(1, hours=10),
        "2025-03-01T10:00:00": None,
        "2025-03-01 10:00:00Z": None,
        "2025-02-29T10:00:00Z": None,
        "2025-03-01T25:00:00Z": None,
        "2025-03-01T10:00:00Z\n": None,
    }
    assert evaluate(
        spark, "string", cases, utc.parse_timestamp(input_column())
    ) == list(cases.values())


def test_day_and_hour_use_utc_for_pre_epoch_timestamps(spark):
    timestamp = datetime(1969, 12, 31, 0, 59, 59, tzinfo=timezone.utc)
    date_parts = struct(
        utc.day(input_column()),
        utc.hour_start(input_column()),
        utc.hour_of_day(input_column()),
    )
    [actual] = evaluate(spark, "timestamp", [timestamp], date_parts)
    assert list(actual.values()) == [
        date(1969, 12, 31),
        timestamp.replace(minute=0, second=0),
        0,
    ]


def test_integer_division_is_exact_for_large_and_negative_ids(spark):
    quotient_and_floor = array(
        quotient(input_column(), 10), floor_to_multiple(input_column(), 10)
    )
    expected = [[(2**62 + 5) // 10, 2**62 - 4], [0, -10]]
    assert evaluate(spark, "bigint", [2**62 + 5, -1], quotient_and_floor) == expected


def test_qualified_ids_round_trip(spark):
    ids_df = make_df(
        spark, "producer string, id bigint", [("a:b", -1), ("", 0), ("a:", 2**63 - 1)]
    )
    qualified_df = ids_df.select(qualify_id("producer", "id").alias("name"))
    assert to_multiset(
        qualified_df, *split_qualified_id("name", "producer", "id")
    ) == to_multiset(ids_df)
