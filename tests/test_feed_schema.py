"""Fields and types found in a log, and the hourly forecast, against plain Python."""

import collections
import datetime as dt
import json

import pytest

from meetflow import schemas, session
from meetflow.operators.feed_schema import feed_schema, fields, known_fields
from meetflow.plans import jobs
from meetflow.sources import tables


def walk(value, path=""):
    """The same paths, found by recursion."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path:
        yield path, names.get(type(value), "number")
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from walk(inner, f"{path}.{name}" if path else name)
    if isinstance(value, list):
        for inner in value:
            yield from walk(inner, path + "[]")


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_counts_every_record_that_holds_a_field(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    session.prepare(spark)
    seen = collections.defaultdict(list)
    for r in tables.raw_log(spark, folder).dropDuplicates(["partition", "offset"]).collect():
        try:
            record = json.loads(bytes(r["value"] or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(record, dict):
            for key in set(walk(record)):
                seen[key].append(r["timestamp"])
    found = {(r["path"], r["json_type"]): (r["records"], r["first_seen"], r["last_seen"]) for r in jobs.feed_schema_job(spark, folder).collect()}
    assert found == {key: (len(times), min(times), max(times)) for key, times in seen.items()}


def test_odd_records(spark):
    session.prepare(spark)
    at = dt.datetime(2024, 1, 1)
    texts = ['{"Guests": 1, "guests": [1, [null, {"a": true}]]}', '{"guests": ' + "9" * 5000 + "}", '{"\\ud800": 1, "": {"b": 1}}', "{}", None, "{oops"]
    log = spark.createDataFrame([(t.encode() if t else None, at, i < 4) for i, t in enumerate(texts)], "value binary, timestamp timestamp, valid boolean")
    found = {(r["path"], r["json_type"], r["known"]) for r in feed_schema(log).collect()}
    assert found == {
        ("Guests", "number", False), ("guests", "array", True), ("guests[]", "number", True), ("guests[]", "array", True),
        ("guests[][]", "null", True), ("guests[][]", "object", True), ("guests[][].a", "boolean", False),
        ("guests", "number", True), ("?", "number", False), ("", "object", False), (".b", "number", False),
    }
    assert feed_schema(log.limit(0)).count() == 0


def test_known_fields():
    known = known_fields(schemas.RSVP)
    assert {"group", "group.group_topics", "group.group_topics[].topic_name", "venue.lat"} <= known and "log_ts" not in known
    assert fields({"a": {"b": None}}) == {("a", "object"), ("a.b", "null")}
