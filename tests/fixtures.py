"""Small hand-written inputs. All records, names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from meetflow import schemas

COUNTRIES = [
    ("us", "United States of America"),
    ("gb", "United Kingdom"),
    ("de", "Germany"),
    ("ci", "Côte d'Ivoire"),
    ("au", "Australia"),
    ("ua", "Ukraine"),
    ("jp", "Japan"),
]

STATES = [("CA", "California"), ("NY", "New York"), ("WA", "Washington")]


def at(hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hh, mm, ss)


# seq, arrival, country, state, city, group id, group name, event id, event name, event.time, topics
GOLDEN = [
    (1, at(10, 0), "us", "CA", "San Jose", 9, "Bay Data", "e1", "Intro", 1704067199999, ["Data", "Python"]),
    (2, at(10, 59, 59), "us", "CA", "San Jose", 9, "Bay Data II", "e1", "Intro v2", None, ["Data", "Data"]),
    (3, at(11, 0), "us", "NY", "Albany", 20, "Capital Py", "e2", "Sprint", 1704067199999, ["Python"]),
    (4, at(11, 10), "us", None, "San Jose", 10, "Sketch", "e3", "Draw", 1704153600000, ["Art"]),
    (5, at(11, 20), "au", "WA", "Albany", 30, "Wild", "e4", "Walk", 1704153600000, ["Zoo", "art"]),
    (6, at(11, 30), "ci", None, "Abidjan", 40, "Lagune", "e5", "Social", 1704153600000, []),
    (7, at(12, 15), "us", "CA", "Oakland", 9, "East Bay Data", "e3", "Draw v2", 1704153600000, ["Python"]),
    (8, at(12, 20), "zz", None, "Nowhere", 50, "Lost", "e6", "Gone", None, ["Art"]),
    (9, at(12, 21), "US", "CA", "Fresno", 60, "Caps", "e7", "Loud", None, ["Art"]),
]


def rsvp(seq, country, state, city, gid, gname, eid, ename, etime, topics) -> dict:
    return {
        "rsvp_id": seq,
        "response": "yes",
        "event": {"event_name": ename, "event_id": eid, "time": etime},
        "group": {
            "group_topics": [{"urlkey": t.lower(), "topic_name": t} for t in topics],
            "group_city": city,
            "group_country": country,
            "group_id": gid,
            "group_name": gname,
            "group_state": state,
        },
    }


def golden_records(spark):
    rows = []
    for seq, ts, country, state, city, gid, gname, eid, ename, etime, topics in GOLDEN:
        r = rsvp(seq, country, state, city, gid, gname, eid, ename, etime, topics)
        g = r["group"]
        rows.append(
            (
                ts, seq, None, "yes", None, None, None, None,
                (ename, eid, etime, None),
                ([(t.lower(), t) for t in topics], city, country, gid, gname, None, None, state, None),
            )
        )
    return spark.createDataFrame(rows, schemas.RECORDS)


def golden_log(spark, extra_payloads=()):
    """The golden records as raw log rows, plus any extra ``(ts, payload bytes)``."""
    rows = []
    for i, (seq, ts, country, state, city, gid, gname, eid, ename, etime, topics) in enumerate(GOLDEN):
        payload = json.dumps(rsvp(seq, country, state, city, gid, gname, eid, ename, etime, topics)).encode()
        rows.append((0, i, ts, 1 + i // 3, payload))
    for j, (ts, payload) in enumerate(extra_payloads):
        rows.append((1, j, ts, 10 + j, payload))
    return spark.createDataFrame(rows, schemas.RAW_LOG)


def countries(spark):
    return spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)


def states(spark):
    return spark.createDataFrame(STATES, schemas.US_STATES)
