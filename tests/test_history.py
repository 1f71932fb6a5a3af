"""The history of event details, against plain Python."""

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meetflow.functions.text import epoch_ms_to_text
from meetflow.operators.feed import enriched_records
from meetflow.plans import jobs
from meetflow.sources import tables
from meetflow.streaming.history import EventHistory, hour_changes
from meetflow.streaming.sinks import read_table


def lowest_null(value):
    if isinstance(value, (list, tuple)):
        return True, [lowest_null(v) for v in value]
    return value is not None, value if value is not None else 0


def runs(feed):
    """Unbroken runs of equal details of each event, from the rows of the enriched feed."""
    states = defaultdict(dict)
    rows = feed.where("event_id is not null").withColumn("time", epoch_ms_to_text("time"))
    for r in rows.select("event_id", "timestamp", "rsvp_id", "event_name", "time", "topic_name", "group_name", "country_name", "group_city").collect():
        event, at, state = r[0], r[1], tuple(r)[2:]
        states[event][at] = max(states[event].get(at, state), state, key=lowest_null)
    found = []
    for event, by_time in states.items():
        changes = []
        for at in sorted(by_time):
            if not changes or changes[-1][1] != by_time[at][1:]:
                changes.append((at, by_time[at][1:]))
        ends = [at for at, _ in changes[1:]] + [None]
        found += [(event, at, end, *details) for (at, details), end in zip(changes, ends)]
    return sorted(found, key=lambda r: r[:2])


def rows(history):
    return sorted((tuple(r) for r in history.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_history_lists_every_run_of_details(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    history = jobs.event_history_job(spark, folder)
    assert rows(history) == runs(enriched_records(tables.records(spark, folder), tables.countries(spark, folder)))


def test_late_batches_and_replays_correct_the_history(spark, sf0001):
    feed = enriched_records(tables.records(spark, sf0001), tables.countries(spark, sf0001)).persist()
    history = EventHistory(os.path.join(tempfile.mkdtemp(prefix="run-"), "t"), fold_every=1)
    # records of any time come in every batch, and the last batch comes twice
    for epoch, part in enumerate([2, 0, 1]):
        history(feed.where(F.pmod(F.xxhash64("timestamp", "rsvp_id"), F.lit(3)) == part), epoch)
    history(feed.where(F.pmod(F.xxhash64("timestamp", "rsvp_id"), F.lit(3)) == 1), 2)
    assert rows(history.read(spark)) == runs(feed)
    feed.unpersist()


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_details_are_shuffled_once_to_write_and_once_to_read(spark, sf0001):
    history = EventHistory(os.path.join(tempfile.mkdtemp(prefix="run-"), "t"))
    history(enriched_records(tables.records(spark, sf0001), tables.countries(spark, sf0001)), 0)
    assert shuffles(hour_changes(read_table(spark, history.states.table))) == 1
    assert shuffles(history.read(spark)) == 1
