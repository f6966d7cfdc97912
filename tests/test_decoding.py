"""Golden cases for message decoding, routing and text-to-number reads.

All messages here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json_fields import field_as_double, field_as_int
from tidewater.operators.records import decode_messages, text_fallback
from tidewater.operators.routing import infer_entity_type, route_entities
from tidewater.schemas import RAW_RECORD_SCHEMA

CASES = [
    # value, strict (field -> expected, message), lenient (field -> expected, message)
    ('{"user_id":"u1","name":"Ann"}', {"user_id": "u1", "name": "Ann"}, None, {"user_id": "u1", "name": "Ann"}, None),
    ('{"user_id":42}', {"user_id": "42"}, None, {"user_id": "42"}, None),
    ('{"street":"12 Main St, Apt 4"}', {"street": "12 Main St, Apt 4"}, None, {"street": "12 Main St"}, None),
    ('{"email":null}', {"email": None}, None, {"email": "null"}, None),
    ('{"name":""}', {"name": ""}, None, {"name": None}, None),
    ('{"name": ""}', {"name": ""}, None, {"name": ""}, None),
    ('{"name":" Ann "}', {"name": " Ann "}, None, {"name": "Ann"}, None),
    ('{"name":"A \\"B\\""}', {"name": 'A "B"'}, None, {"name": "A \\"}, None),
    ('{"a":{"name":"x"}}', {"name": None}, None, {"name": "x"}, None),
    ('{"name":{"first":"A"}}', {"name": '{"first":"A"}'}, None, {"name": "{"}, None),
    ('{"name":"x","name":"y"}', {"name": "y"}, None, {"name": "x"}, None),
    ('{"user_id":"u1"}\n', {"user_id": "u1"}, None, {"user_id": None}, '{"user_id":"u1"}\n'),
    ("{garbage}", {"user_id": None}, "{garbage}", {"user_id": None}, None),
    ("hello", {"user_id": None}, "hello", {"user_id": None}, "hello"),
    ("[1]", {"user_id": None}, "[1]", {"user_id": None}, "[1]"),
    ("", {"user_id": None}, "", {"user_id": None}, ""),
    ('{"order_id":"o1"}', {"user_id": None, "name": None}, None, {"user_id": None}, None),
    ('{"name":true,"city":"Ré 東京"}', {"name": "true", "city": "Ré 東京"}, None, {"name": "true", "city": "Ré 東京"}, None),
]


def _records(spark, values):
    rows = [("user-events", 0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_RECORD_SCHEMA)


@pytest.mark.parametrize("mode", ["json", "lenient"])
def test_decoding_golden_cases(spark, mode):
    decoded = decode_messages(_records(spark, [c[0] for c in CASES]), mode).orderBy("offset").collect()
    for case, row in zip(CASES, decoded):
        fields, message = (case[1], case[2]) if mode == "json" else (case[3], case[4])
        for name, expected in fields.items():
            assert row[name] == expected, (mode, case[0], name, row[name])
        assert row["message"] == message, (mode, case[0], row["message"])


def test_null_value_gives_all_nulls(spark):
    row = decode_messages(_records(spark, [None]), "json", keep_flag=True).first()
    assert row["message"] is None and row["user_id"] is None and row["is_object"] is False


def test_text_fallback_modes(spark):
    values = ["{garbage}", '{"user_id":"u1"}\n', "plain", None, '{"a":1}']
    json_mode = {r.message for r in text_fallback(_records(spark, values), "json").collect()}
    lenient = {r.message for r in text_fallback(_records(spark, values), "lenient").collect()}
    assert json_mode == {"{garbage}", "plain"}
    assert lenient == {'{"user_id":"u1"}\n', "plain"}


ROUTES = [
    ('{"entity_type":"user","user_id":"1"}', "user", None),
    ('{"entity_type":"address","user_id":"1","name":"n"}', "address", None),
    ('{"user_id":"1","email":"e"}', "user", None),
    ('{"user_id":"1","street":"s"}', "address", None),
    ('{"user_id":"1","address_id":"a"}', "address", None),
    ('{"user_id":"1","name":"n","street":"s"}', "user", None),
    ('{"user_id":"1","city":"c"}', "rejected", "unknown_type"),
    ('{"entity_type":"USER","user_id":"1","email":"e"}', "rejected", "unknown_type"),
    ('{"entity_type":"order","user_id":"1","email":"e"}', "rejected", "unknown_type"),
    ('{"user_id":"1","street":"s","email":null}', "address", None),
    ('{"entity_type":"user"}', "rejected", "no_user_id"),
    ("not json", "rejected", "not_json"),
    ('{"user_id":"1","name":""}', "user", None),
]


def test_routing_cases(spark):
    decoded = decode_messages(_records(spark, [r[0] for r in ROUTES]), "json", keep_flag=True)
    rows = route_entities(decoded).orderBy("offset").collect()
    for (value, route, reason), row in zip(ROUTES, rows):
        assert (row["route"], row["reason"]) == (route, reason), value


def test_lenient_null_email_routes_as_user(spark):
    decoded = decode_messages(_records(spark, ['{"user_id":"1","street":"s","email":null}']), "lenient",
                              keep_flag=True)
    assert route_entities(decoded).first()["route"] == "user"


def test_inferred_type_is_not_written_back(spark):
    decoded = decode_messages(_records(spark, ['{"user_id":"1","email":"e"}']), "json")
    row = infer_entity_type(decoded).first()
    assert row["entity_type"] is None and row["resolved_type"] == "user"


NUMBERS = [("7", 7, 7.0), ("+7", 7, 7.0), (" 7", None, 7.0), ("7.0", None, 7.0), ("2147483648", None, 2147483648.0),
           ("1e3", None, 1000.0), ("abc", None, None), ("", None, None), (None, None, None), ("-12", -12, -12.0),
           (".5", None, 0.5), ("Infinity", None, float("inf")), ("-2147483648", -2147483648, -2147483648.0)]


def test_text_to_number(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "t string")
    rows = df.select("t", field_as_int("t").alias("i"), field_as_double("t").alias("d")).collect()
    for (text, as_int, as_double), row in zip(NUMBERS, rows):
        assert row["i"] == as_int and row["d"] == as_double, text


def test_nan_text_reads_as_nan(spark):
    row = spark.createDataFrame([("NaN",)], "t string").select(F.isnan(field_as_double("t")).alias("n")).first()
    assert row["n"] is True


def test_text_behind_an_object_is_never_dropped(spark):
    # Texts made up for the test: each tail tries to close what the reader puts around the text.
    broken = ['{"user_id":"1"},{}]', '{"user_id":"1"},{}] junk', '{"user_id":"1"},{}],[{}', '{"user_id":"1"},"end":"1"}',
              '{"user_id":"1"},"end":"1"} ]}', '{"user_id":"1"},{}] {"end":"1"}']
    whole = ['{"user_id":"1","meta":{"a":[{"b":1},{}]}}', '{"user_id":"1","name":"},{}] junk"}\n']
    rows = decode_messages(_records(spark, broken + whole), "json", keep_flag=True).orderBy("offset").collect()
    assert [r.is_object for r in rows] == [False] * len(broken) + [True] * len(whole)
    assert [r.message for r in rows[:len(broken)]] == broken and all(r.user_id == "1" for r in rows[len(broken):])
