"""Requests answered from stored views, headcounts and report corrections, against plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from meetflow.plans import jobs


def read(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def lowest_null(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_requests(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    codes = {r["country_code"]: r["country_name"] for r in read(folder, "country_codes")}
    countries, cities, groups, group_events, events = set(), defaultdict(set), defaultdict(dict), defaultdict(set), {}
    rows = [r for r in read(folder, "rsvp_records") if r["group"] and r["group"]["group_country"] in codes]
    rows.sort(key=lambda r: lowest_null(r["log_ts"], r["rsvp_id"]))
    for r in rows:
        g, e, country = r["group"], r["event"] or {}, codes[r["group"]["group_country"]]
        city, group, event = g["group_city"], g["group_id"], e.get("event_id")
        if country is not None:
            countries.add(country)
            if city is not None:
                cities[country].add(city)
        if city is not None and group is not None:
            groups[city][str(group)] = g["group_name"]
        if event is None:
            continue
        if group is not None:
            group_events[str(group)].add(event)
        ms, topics = e["time"], g["group_topics"]
        events[event] = {
            "event_id": event,
            "event_name": e["event_name"],
            "event_time": None if ms is None else str(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)),
            "topics": None if topics is None else [t and t["topic_name"] for t in topics],
            "group_name": g["group_name"],
            "country_name": country,
            "group_city": city,
        }

    def answer(route, arg):
        return {
            "list_of_countries": lambda: [{"country_name": c} for c in sorted(countries)],
            "cities_in_country": lambda: [{"country_name": arg, "group_city": c} for c in sorted(cities.get(arg, ()))],
            "list_of_groups_by_city": lambda: [
                {"group_city": arg, "group_id": i, "group_name": n} for i, n in sorted(groups.get(arg, {}).items())
            ],
            "get_event": lambda: events.get(arg),
            "events_by_group": lambda: [events[e] for e in sorted(group_events.get(arg, ()))],
        }.get(route, lambda: None)()

    got = {r["request_id"]: r["document"] and json.loads(r["document"]) for r in jobs.request_answers_job(spark, folder).collect()}
    expected = {r["request_id"]: answer(r["route"], r["argument"]) for r in read(folder, "lookup_requests")}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_headcounts_follow_the_current_answers(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    current = {}
    for r in read(folder, "rsvp_records"):
        if r["rsvp_id"] is not None:
            answer = lowest_null(r["log_ts"], r["mtime"], (r["event"] or {}).get("event_id"), r["response"], r["guests"])
            current[r["rsvp_id"]] = max(current.get(r["rsvp_id"], answer), answer)
    expected = defaultdict(lambda: [0, 0, 0])
    for _, _, (known, event), (_, response), (_, guests) in current.values():
        if known:
            counts = expected[event]
            counts[0] += response == "yes"
            counts[1] += response == "no"
            counts[2] += guests if response == "yes" else 0
    got = {r["event_id"]: tuple(r)[1:] for r in jobs.event_headcount_job(spark, folder).collect()}
    assert got == {e: (yes, no, guests, yes + guests) for e, (yes, no, guests) in expected.items()}


def test_corrections_list_what_late_records_add(spark, odd):
    enriched = {(r["partition"], r["offset"]): r["country_name"] for r in jobs.enriched_feed_job(spark, odd).collect()}
    kept = {}
    for r in read(odd, "rsvp_raw"):
        if country := enriched.get((r["partition"], r["offset"])):
            kept[r["partition"], r["offset"]] = r["batch_id"], r["timestamp"].replace(tzinfo=None), country
    hour, minute = dt.timedelta(hours=1), dt.timedelta(minutes=1)
    before = newest = None
    batch, counts = None, defaultdict(lambda: [0, 0])
    for batch_id, time, country in sorted(kept.values()):
        if batch_id != batch:
            batch, before = batch_id, newest
        start = time.replace(minute=0, second=0, microsecond=0)
        late = before is not None and start + hour <= before - minute
        newest = max(newest or time, time)
        for i in range(6):
            window = counts[start + hour - i * hour, country]
            window[0] += not late
            window[1] += 1
    expected = sorted(
        (start, start + 6 * hour, country, published, complete)
        for (start, country), (published, complete) in counts.items()
        if published != complete and start + 6 * hour <= newest + hour - minute
    )
    assert sorted(tuple(r) for r in jobs.report_corrections_job(spark, odd).collect()) == expected
