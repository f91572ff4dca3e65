from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.fields import (
    Field,
    items,
    build_json_object,
    to_json_value,
    number,
    explode_items,
    parse_payload,
    text,
)
from tests.helpers import evaluate, make_df, rows

NOON = datetime(2026, 10, 1, 12, tzinfo=UTC)
PARSE_CASES = {
    "text": {
        '"a b"': "a b",
        '""': "",
        '"{x}"': "{x}",
        "51200009000000000421": "51200009000000000421",
        "true": "true",
    },
    "number": {
        "1234567890123456.789": Decimal("1234567890123456.789"),
        '"-12.50"': Decimal("-12.5"),
        "1.5e10": Decimal(15_000_000_000),
        '"1.5E10"': None,
        '"$1,200.00"': None,
        '"12\\n"': None,
        '""': None,
        "1e30": None,
    },
    "money": {"0.125": Decimal("0.13"), "-0.125": Decimal("-0.13"), '"n/a"': None},
    "integer": {"50": 50, '"50.0"': 50, "12.5": None, "99999999999": None},
    "boolean": {"true": True, "false": False, '"yes"': None, "1": None},
    "date": {
        '"2024-02-29"': date(2024, 2, 29),
        '"2023-02-29"': None,
        '"2026"': None,
        '"2026-1-5"': None,
    },
    "time": {
        '"2026-10-01T12:00:00Z"': NOON,
        '"2026-10-01T08:00:00-04:00"': NOON,
        '"2026-10-01T17:30:00.000+0530"': NOON,
        '"2026-10-01T12:00:00"': NOON,
        '"2026-10-01T13:00+01:00"': NOON,
        '"2026-10-01T25:00:00"': None,
        '"0000-00-00"': None,
    },
}


def read(payloads, *fields):
    parsed_df = parse_payload(
        make_df(enumerate(payloads), "place int, payload string"), fields
    )
    return [value for _, value in sorted(rows(parsed_df, "place", fields[-1].name))]


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_field_parses_to_typed_scalar_or_null(spark, kind):
    cases = PARSE_CASES[kind] | dict.fromkeys(("null", '{"x": 1}', "[1]"))
    payloads = [f'{{"Join $ (x)": {{"v": {value}}}}}' for value in cases]
    assert read(payloads, Field(kind, "value", "Join $ (x).v")) == list(cases.values())


def test_malformed_or_non_object_payload_yields_null_fields(spark):
    # Synthetic payloads, deliberately malformed.
    payloads = ["", "junk", '{"v": 1, "w": [', "{'v': 1}", '[{"v": 1}]', None]
    assert read(payloads, text("value", "v")) == [None] * len(payloads)


def test_only_whitespace_is_allowed_after_json_object(spark):
    # Synthetic payloads, deliberately malformed.
    expected_by_suffix = {
        "": "1",
        " \r\n": "1",
        " junk": None,
        "}": None,
        '{"v": 2}': None,
        ",": None,
    }
    payloads = [f'{{"v": 1}}{suffix}' for suffix in expected_by_suffix]
    assert read(payloads, text("value", "v")) == list(expected_by_suffix.values())


def test_type_mismatch_in_one_field_does_not_affect_others(spark):
    payloads = [
        f'{{"a": {value}, "v": 1}}'
        for value in ("5", '"x"', "[{}]", '{"b": [1]}', "null")
    ]
    assert read(payloads, text("deep", "a.b.c"), text("value", "v")) == ["1"] * len(
        payloads
    )


def test_fallback_paths_skip_objects_but_not_invalid_scalars(spark):
    payloads = [
        '{"a": {"x": 1}, "b": 2}',
        '{"a": "TBD", "b": 2}',
        '{"a": null, "b": "3"}',
        '{"a": 4, "b": 2}',
    ]
    assert read(payloads, number("value", "a | b")) == [2, None, 3, 4]


def test_explode_items_preserves_index_for_any_element_type(spark):
    payloads_df = make_df(
        [('{"l": [{"v": "a"}, null, 5, {"v": "b"}]}',), ('{"l": {"v": "c"}}',)],
        "payload string",
    )
    exploded_df = explode_items(
        parse_payload(payloads_df, [items("l", "l")]), "l", [text("v", "v")]
    )
    assert rows(exploded_df, "_index", "v") == [
        (0, "a"),
        (1, None),
        (2, None),
        (3, "b"),
    ]


def test_filter_on_field_does_not_reparse_payload(spark):
    payloads_df = spark.range(3).selectExpr("to_json(struct(id)) AS payload")
    filtered_df = parse_payload(payloads_df, [number("id", "id")]).filter(
        "id > 0 AND id < 2"
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_builds_json_object_from_serialized_values(spark):
    json_expr = build_json_object(
        name=to_json_value(F.col("value")), record=F.lit('{"a":1.0}')
    )
    assert evaluate(json_expr, ['say "hi"', None]) == [
        '{"name":"say \\"hi\\"","record":{"a":1.0}}',
        '{"name":null,"record":{"a":1.0}}',
    ]
