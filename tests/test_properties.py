"""Properties of the rolling reports and the upsert views on generated feeds."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meetflow import schemas
from meetflow.operators import views
from meetflow.operators.feed import enriched_records
from meetflow.operators.windows import EVENT_TIME
from meetflow.plans import rolling
from meetflow.streaming import sinks
from tests import fixtures

T0 = dt.datetime(2024, 3, 1)

# generated records: minute offset, country code, topics, event id, rsvp id, group name (all made up)
record = st.tuples(
    st.integers(0, 60 * 30),
    st.sampled_from(["us", "gb", "jp", "US", "zz"]),
    st.lists(st.sampled_from(["Data", "data", "Art", "art", "Zoo"]), max_size=3),
    st.sampled_from(["e1", "e2", "e3"]),
    st.one_of(st.none(), st.integers(1, 5)),
    st.sampled_from(["A", "B", None]),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def to_records(spark, rows):
    data = [
        (T0 + dt.timedelta(minutes=m), rid, None, "yes", None, None, None, None,
         ("n", eid, None, None), ([(t, t) for t in topics], "City", country, 7, gname, None, None, None, None))
        for m, country, topics, eid, rid, gname in rows
    ]
    return spark.createDataFrame(data, schemas.RECORDS)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25))
def test_each_row_lands_in_six_windows_and_two_levels_equal_one(spark, rows):
    feed = enriched_records(to_records(spark, rows), fixtures.countries(spark))
    two_level = rolling.rolling_country_counts(feed)
    kept = feed.where("country_name IS NOT NULL").count()
    assert two_level.agg(F.sum("rsvp_count")).first()[0] == (6 * kept or None)
    shifted = feed.where("country_name IS NOT NULL").withColumn("t", F.col("timestamp") + F.expr("INTERVAL 1 HOUR"))
    direct = shifted.groupBy(F.window(F.date_trunc("hour", "t"), "6 hours", "1 hour"), "country_name").count()
    a = sorted((r["window_start"], r["country_name"], r["rsvp_count"]) for r in two_level.collect())
    b = sorted((r["window"]["start"], r["country_name"], r["count"]) for r in direct.collect())
    assert a == b


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25))
def test_event_time_windows_hold_exactly_their_rows(spark, rows):
    feed = enriched_records(to_records(spark, rows), fixtures.countries(spark))
    got = rolling.rolling_country_counts(feed, align=EVENT_TIME).collect()
    kept = [r for r in feed.collect() if r["country_name"] is not None]
    for w in got:
        inside = [r for r in kept if w["window_start"] <= r["timestamp"] < w["window_end"] and r["country_name"] == w["country_name"]]
        assert len(inside) == w["rsvp_count"]


@SETTINGS
@given(st.lists(record, min_size=1, max_size=25), st.integers(0, 2**31 - 1))
def test_event_view_does_not_depend_on_batches(spark, rows, seed):
    feed = enriched_records(to_records(spark, rows), fixtures.countries(spark)).withColumn(
        "_batch", F.pmod(F.xxhash64("timestamp", "rsvp_id", "event_id", F.lit(seed)), F.lit(4))
    )
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "events")
    sink = sinks.UpsertSink(table, ["event_id"], views.UPSERT_ORDER, views.EVENT_VALUES)
    for b in (3, 1, 0, 2):  # batches arrive out of order
        sink.write(feed.where(F.col("_batch") == b), b)
    streamed = views.render_event_view(sink.read(feed.sparkSession))
    whole = views.view_events(feed)
    a = sorted(map(tuple, streamed.collect()), key=repr)
    b = sorted(map(tuple, whole.collect()), key=repr)
    assert a == b
