"""Nearest events against a comparison with all events."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from meetflow import schemas, session
from meetflow.operators import nearby
from meetflow.plans import catalog
from meetflow.sources import tables

WEEK = nearby.WEEK_MS


def check(places, found, top=10):
    """Every event has the right distances, each to the event it names."""
    events = [tuple(r) for r in places.collect()]
    ids, times = [e[0] for e in events], np.array([e[1] for e in events])
    at = np.array([e[2:] for e in events]).reshape(-1, 3)
    number = {event: i for i, event in enumerate(ids)}
    rows = {}
    for r in found.collect():
        rows.setdefault(r["event_id"], {})[r["rank"]] = (r["nearby_event_id"], r["distance_km"])
    for i, event in enumerate(ids):
        apart = 2 * 6371 * np.arcsin(np.minimum(np.sqrt(((at - at[i]) ** 2).sum(1)) / 2, 1))
        near = np.abs(times - times[i]) <= WEEK
        near[i] = False
        mine = [rows.get(event, {})[rank] for rank in range(1, len(rows.get(event, {})) + 1)]
        assert np.allclose([d for _, d in mine], np.sort(apart[near])[:top], atol=1e-6)
        assert len({other for other, _ in mine}) == len(mine)
        for other, distance in mine:
            assert near[number[other]] and abs(apart[number[other]] - distance) < 1e-6


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_matches_comparison_with_all_events(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    session.prepare(spark)
    check(nearby.event_places(tables.records(spark, folder)), catalog.nearby_events(spark, folder))


def made_up(spark, events):
    """Records of made-up events: id, start, longitude and latitude."""
    rows = [{"log_ts": "2024-01-01", "event": {"event_id": e, "time": t}, "venue": {"lon": lon, "lat": lat}} for e, t, lon, lat in events]
    text = spark.createDataFrame([(json.dumps(r),) for r in rows], "value string")
    return text.select(F.from_json("value", schemas.RECORDS).alias("r")).select("r.*")


def test_full_venues_poles_and_the_date_line(spark):
    session.prepare(spark)
    rng = np.random.default_rng(3)
    events = [(f"hall{i}", int(t), 10.0, 50.0) for i, t in enumerate(rng.integers(-2 * WEEK, 2 * WEEK, 300))]
    events += [(f"town{i}", int(t), 10 + float(x), 50 + float(y)) for i, (t, x, y) in enumerate(zip(rng.integers(0, WEEK, 60), *rng.normal(0, 0.05, (2, 60))))]
    events += [(f"line{i}", i * 1000, (179.99 + i * 0.002 + 180) % 360 - 180, -17.0) for i in range(12)]
    events += [(f"pole{i}", WEEK, 30.0 * i - 180, 90.0 - i * 0.01) for i in range(12)]
    events += [("later", 2**62, 10.0, 50.0), ("edge", -WEEK, 0.0, 0.0), ("other edge", 0, 0.0, 0.0)]
    places = nearby.event_places(made_up(spark, events))
    assert places.count() == len(events)
    check(places, nearby.nearby_events(places))
    check(places, nearby.nearby_events(places, top=2), top=2)
    assert nearby.nearby_events(places.limit(0)).count() == 0


def test_an_event_is_where_its_newest_full_record_says(spark):
    session.prepare(spark)
    rows = made_up(spark, [("a", 5, 0.0, 0.0), ("a", 6, 90.0, 0.0), ("a", None, 1.0, 1.0), ("b", 1, 181.0, 0.0), ("c", 1, None, 0.0), (None, 1, 0.0, 0.0)])
    assert [(r["event_id"], r["time"], round(r["y"], 9)) for r in nearby.event_places(rows).collect()] == [("a", 6, 1.0)]
