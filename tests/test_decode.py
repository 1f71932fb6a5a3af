"""Decoding raw payloads: wrong types, non-objects, bad bytes, large ids."""

import datetime as dt
import json

from meetflow import schemas
from meetflow.operators import decode
from tests import fixtures

T0 = dt.datetime(2024, 1, 1, 10, 0)

# Deliberately malformed payloads, made up for the test.
PAYLOADS = [
    json.dumps({"rsvp_id": 5000000000, "group": {"group_country": "us", "group_id": 9999999999}}).encode(),
    json.dumps({"rsvp_id": "not a number", "guests": "2", "group": {"group_country": "gb"}}).encode(),
    b"{oops",
    b"",
    b'{"group": {"group_country": "us", "group_name": "trunc',
    b"[1, 2]",
    b'"just text"',
    b'{"event": {"event_name": "caf\xe9"}, "group": {"group_country": "de"}}',
    b'{"group": {"group_country": "US"}}',
    b'{"group": null}',
]


def decoded(spark):
    rows = [(0, i, T0, 1, p) for i, p in enumerate(PAYLOADS)]
    log = spark.createDataFrame(rows, schemas.RAW_LOG)
    return {r["offset"]: r for r in decode.decode_rsvp(log).collect()}, log


def test_fields_decode_with_bigint_ids_and_nulls_for_wrong_types(spark):
    rows, _ = decoded(spark)
    assert rows[0]["rsvp_id"] == 5000000000 and rows[0]["group"]["group_id"] == 9999999999
    assert rows[1]["rsvp_id"] is None and rows[1]["guests"] is None
    assert rows[1]["group"]["group_country"] == "gb"
    for i in (2, 3, 4, 5, 6):
        r = rows[i]
        assert all(r[f.name] is None for f in schemas.RSVP.fields), i


def test_invalid_utf8_is_replaced(spark):
    rows, _ = decoded(spark)
    assert rows[7]["event"]["event_name"] == "caf�"


def test_validity_flag(spark):
    _, log = decoded(spark)
    flags = {
        r["offset"]: r["valid"]
        for r in log.select("offset", decode.is_json_object(decode.payload_text("value")).alias("valid")).collect()
    }
    assert [flags[i] for i in range(len(PAYLOADS))] == [True, True, False, False, False, False, False, True, True, True]


def test_decode_rejects_reasons(spark):
    _, log = decoded(spark)
    rejects = {r["offset"]: (r["reason"], r["group_country"])
               for r in decode.decode_rejects(log.unionByName(log), fixtures.countries(spark)).collect()}
    assert rejects == {
        2: ("unparseable", None),
        3: ("unparseable", None),
        4: ("unparseable", None),
        5: ("unparseable", None),
        6: ("unparseable", None),
        8: ("unknown_country", "US"),
        9: ("unknown_country", None),
    }


def test_topic_names_keep_order_repeats_and_nulls(spark):
    payload = json.dumps({"group": {"group_topics": [
        {"topic_name": "b"}, {"topic_name": None}, {"topic_name": "a"}, {"topic_name": "b"}]}}).encode()
    log = spark.createDataFrame([(0, 0, T0, 1, payload)], schemas.RAW_LOG)
    (row,) = decode.decode_rsvp(log).select(decode.topic_names("group.group_topics").alias("t")).collect()
    assert row["t"] == ["b", None, "a", "b"]


def test_object_followed_by_stray_bytes_is_not_one_object(spark):
    # made-up payloads: a complete object with trailing bytes, single quotes, blanks
    payloads = [b'{"group": {"group_country": "us"}}\xff', b'{"a": 1}{"b": 2}', b"{'a': 1}",
                b' \n{"group": {"group_country": "us"}}\r\n']
    log = spark.createDataFrame([(0, i, T0, 1, p) for i, p in enumerate(payloads)], schemas.RAW_LOG)
    flags = [r["v"] for r in log.orderBy("offset").select(
        decode.is_json_object(decode.payload_text("value")).alias("v")).collect()]
    assert flags == [False, False, False, True]
    rows = {r["offset"]: r for r in decode.decode_rsvp(log).collect()}
    assert rows[0]["group"] is None
    assert rows[3]["group"]["group_country"] == "us"


def test_wrongly_typed_text_is_null(spark):
    # made-up payload: a number, an object and a list where text belongs
    payload = b'{"event": {"event_id": 123, "event_name": {"a": 1}}, "group": {"group_city": ["x"], "group_name": "12", "group_topics": [{"topic_name": 5}, {"topic_name": "Art"}, null]}}'
    log = spark.createDataFrame([(0, 0, dt.datetime(2024, 1, 1), 1, payload)], schemas.RAW_LOG)
    row = decode.decode_rsvp(log).select("event", "group.*").first()
    assert (row["event"]["event_id"], row["event"]["event_name"], row["group_city"], row["group_name"]) == (None, None, None, "12")
    assert [t and t["topic_name"] for t in row["group_topics"]] == [None, "Art", None]
