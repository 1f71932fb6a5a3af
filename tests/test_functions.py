"""Scalar functions: time labels, epoch formatting, JSON encoding."""

import datetime as dt
import json

from meetflow.functions import clock_label, epoch_ms_to_text, iso_millis, rows_to_json


def test_clock_labels_are_unpadded(spark):
    times = [dt.datetime(2024, 1, 1, 9, 0), dt.datetime(2024, 1, 1, 12, 5), dt.datetime(2024, 1, 1, 0, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    assert [r[0] for r in df.select(clock_label("t")).collect()] == ["9:0", "12:5", "0:30"]


def test_iso_millis(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12, 0),)], "t timestamp")
    assert df.select(iso_millis("t")).first()[0] == "2024-01-01T12:00:00.000Z"


def test_epoch_ms_rounds_down_to_the_second(spark):
    df = spark.createDataFrame([(1704067199999,), (0,), (-1,), (None,)], "ms bigint")
    assert [r[0] for r in df.select(epoch_ms_to_text("ms")).collect()] == [
        "2023-12-31 23:59:59", "1970-01-01 00:00:00", "1969-12-31 23:59:59", None]


def test_rows_to_json_keeps_nulls_and_escapes(spark):
    # made-up row with a quote, an accent and a null
    df = spark.createDataFrame([("e1", "Côte d'Ivoire \"x\"", None, ["a", None])], "id string, name string, t string, topics array<string>")
    doc = json.loads(df.select(rows_to_json("id", "name", "t", "topics")).first()[0])
    assert doc == {"id": "e1", "name": "Côte d'Ivoire \"x\"", "t": None, "topics": ["a", None]}
