"""Raw-log jobs against a plain-Python reading of their rules, on the odd-rows tables."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from meetflow.plans import jobs
from tests.compare import normalize

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _text(v):
    return v if isinstance(v, str) else None


def _long(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX else None


def _obj(v):
    return v if isinstance(v, dict) else {}


def _topics(group):
    topics = group.get("group_topics")
    if not isinstance(topics, list):
        return None
    return [_text(t.get("topic_name")) if isinstance(t, dict) else None for t in topics]


def decode(value: bytes | None):
    if value is None:
        return None
    try:
        doc = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


@pytest.fixture(scope="module")
def brute(odd):
    raw = pq.read_table(os.path.join(odd, "rsvp_raw.parquet")).to_pylist()
    codes = {r["country_code"]: r["country_name"] for r in pq.read_table(os.path.join(odd, "country_codes.parquet")).to_pylist()}
    positions = {}
    for r in raw:
        positions[(r["partition"], r["offset"])] = r
    rows = []
    for (p, o), r in positions.items():
        doc = decode(r["value"]) or {}
        event, group = _obj(doc.get("event")), _obj(doc.get("group"))
        country = _text(group.get("group_country"))
        if country not in codes:
            continue
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rows.append({
            "partition": p, "offset": o, "timestamp": ts,
            "event_id": _text(event.get("event_id")), "event_name": _text(event.get("event_name")),
            "time": _long(event.get("time")), "group_id": _long(group.get("group_id")),
            "group_country": country, "group_state": _text(group.get("group_state")),
            "group_city": _text(group.get("group_city")), "topic_name": _topics(group),
            "group_name": _text(group.get("group_name")), "country_code": country,
            "country_name": codes[country], "rsvp_id": _long(doc.get("rsvp_id")),
        })
    return rows


def test_enriched_feed(spark, odd, brute):
    got = jobs.enriched_feed_job(spark, odd)
    cols = got.columns
    expected = sorted((tuple(normalize(r[c]) for c in cols) for r in brute), key=repr)
    actual = sorted((tuple(normalize(v) for v in r) for r in got.collect()), key=repr)
    assert actual == expected


def test_country_counts(spark, odd, brute):
    kept = [r for r in brute if r["country_name"] is not None]
    counts = {}
    for r in kept:
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        for i in range(6):
            start = h + dt.timedelta(hours=1 - i)
            counts[(start, r["country_name"])] = counts.get((start, r["country_name"]), 0) + 1
    bound = max(r["timestamp"] for r in kept) + dt.timedelta(hours=1) - dt.timedelta(minutes=1)
    expected = sorted((s, s + dt.timedelta(hours=6), c, n) for (s, c), n in counts.items()
                      if s + dt.timedelta(hours=6) <= bound)
    actual = sorted(tuple(r) for r in jobs.country_counts_job(spark, odd).collect())
    assert actual == expected


def test_event_view(spark, odd, brute):
    latest = {}
    for r in brute:
        if r["event_id"] is None:
            continue
        key = (r["timestamp"], -1 if r["rsvp_id"] is None else 0, r["rsvp_id"] or 0)
        if r["event_id"] not in latest or key > latest[r["event_id"]][0]:
            latest[r["event_id"]] = (key, r)

    def text_time(ms):
        if ms is None:
            return None
        return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)).strftime("%Y-%m-%d %H:%M:%S")

    expected = sorted(
        (e, r["event_name"], text_time(r["time"]), normalize(r["topic_name"]), r["group_name"], r["country_name"], r["group_city"])
        for e, (_, r) in latest.items()
    )
    actual = sorted(tuple(normalize(v) for v in r) for r in jobs.views_refresh_job(spark, odd).collect())
    assert actual == expected


@pytest.fixture(scope="module")
def positions(odd):
    raw = pq.read_table(os.path.join(odd, "rsvp_raw.parquet")).to_pylist()
    return {(r["partition"], r["offset"]): r for r in raw}


def test_landing_and_rejects(spark, odd, positions):
    codes = {r["country_code"] for r in pq.read_table(os.path.join(odd, "country_codes.parquet")).to_pylist()}
    valid = {k: decode(r["value"]) is not None for k, r in positions.items()}
    landed = {(r["partition"], r["offset"]): r["valid"] for r in jobs.raw_landing_job(spark, odd).collect()}
    assert landed == valid
    expected = {}
    for k, r in positions.items():
        doc = decode(r["value"])
        if doc is None:
            expected[k] = ("unparseable", None)
        else:
            country = _text(_obj(doc.get("group")).get("group_country"))
            if country not in codes:
                expected[k] = ("unknown_country", country)
    got = {(r["partition"], r["offset"]): (r["reason"], r["group_country"]) for r in jobs.decode_rejects_job(spark, odd).collect()}
    assert got == expected


def test_top_topics(spark, odd, brute):
    kept = [r for r in brute if r["country_name"] is not None and r["topic_name"]]
    counts = {}
    for r in kept:
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        for t in r["topic_name"]:
            if t is None:
                continue
            for i in range(6):
                key = (h + dt.timedelta(hours=1 - i), r["country_name"])
                counts.setdefault(key, {})
                counts[key][t] = counts[key].get(t, 0) + 1
    bound = max(r["timestamp"] for r in kept) + dt.timedelta(hours=1) - dt.timedelta(minutes=1)
    expected = []
    for (s, c), topics in counts.items():
        if s + dt.timedelta(hours=6) <= bound:
            n, t = max((n, t.encode("utf-8")) for t, n in topics.items())
            expected.append((s, s + dt.timedelta(hours=6), c, t.decode("utf-8"), n))
    actual = sorted(tuple(r) for r in jobs.top_topics_job(spark, odd).collect())
    assert actual == sorted(expected)
