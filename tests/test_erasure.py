"""Erasing members from the stored log. All members and records are made up."""

import datetime as dt
import glob
import json
import tempfile

import pytest

from meetflow import session
from meetflow.plans import jobs as plan_jobs
from meetflow.sources import tables
from meetflow.streaming import erasure, folding, jobs, sinks
from meetflow.streaming.jobs import JobFolder


def payload(member):
    return json.dumps({"member": member}).encode()


RECORDS = [
    payload({"member_id": 1, "member_name": "Ann"}),
    payload({"member_id": 2, "member_name": "Ben"}),
    payload({"member_id": None}),
    payload({"member_id": "1"}),  # not a number, so nobody's id
    payload(None),
    b'{"member": {"member_id": 3',
    payload({"member_id": 3}) + b" x",
    None,
    b"",
    payload({"member_id": 3, "member_name": "\udcff"}),
]


@pytest.fixture
def stored(spark):
    session.prepare(spark)
    jf = JobFolder(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sink = jobs.landing_sink(jf, announced=True, quarantine=False)
    rows = [(0, i, dt.datetime(2024, 1, 1, i), 1, value) for i, value in enumerate(RECORDS)]
    batches = [spark.createDataFrame(part, "partition int, offset bigint, timestamp timestamp, batch_id bigint, value binary") for part in (rows[:2], rows[2:5], rows[5:])]
    for epoch, batch in enumerate(batches):
        sink(batch, epoch)
    return jf, sink, batches


def offsets(spark, jf):
    return sorted(r["offset"] for r in erasure.records(spark, jf.table("landed")).collect())


def erase(spark, jf, members, name):
    requests = spark.createDataFrame([(m,) for m in members], "member_id long")
    return erasure.erase(spark, jf.table("landed"), requests, jf.table(name))


def test_erased_records_stay_away(spark, stored):
    jf, sink, batches = stored
    log = jf.table("landed")
    assert erase(spark, jf, [1, None], "first") == 5  # one record of member 1, four that can't be read
    assert offsets(spark, jf) == [1, 2, 3, 4, 9]
    assert {r["offset"]: bytes(r["value"]) for r in erasure.records(spark, log).collect()} == {i: RECORDS[i] for i in (1, 2, 3, 4, 9)}
    # the same request again finds nothing, and a replay or a second landing brings nothing back
    before = folding.runs(spark, log)
    assert erase(spark, jf, [1], "again") == 0 and folding.runs(spark, log) == before
    sink(batches[0], 0)
    sink(batches[0].unionByName(batches[2]), 3)
    assert offsets(spark, jf) == [1, 2, 3, 4, 9]
    # a later request reaches records that were folded long ago
    assert erase(spark, jf, [2], "later") == 1
    assert offsets(spark, jf) == [2, 3, 4, 9]
    assert set(folding.retired(spark, log)).isdisjoint(folding.run_path(log, r) for r in folding.runs(spark, log))


def test_open_epochs_are_folded_without_the_erased_records(spark, stored):
    jf = stored[0]
    erase(spark, jf, [1], "found")
    # written once: no clean copy of a run that was folded with them
    assert folding.runs(spark, jf.table("landed")) == [(0, 2)]
    rows = folding.read(spark, jf.table("landed")).where("timestamp is null").collect()
    assert sorted((r["offset"], r["epoch"], r["value"], r["valid"]) for r in rows) == [(0, 0, None, None)] + [(i, 2, None, None) for i in (5, 6, 7, 8)]


def test_a_stream_that_lags_receives_no_erased_record(spark, stored):
    jf = stored[0]
    erase(spark, jf, [1], "found")
    jobs.run_until_caught_up(jobs.copy_landed_log(spark, jf, "received"))
    assert sorted(r["offset"] for r in sinks.read_table(spark, jf.table("received")).collect()) == [1, 2, 3, 4, 9]
    assert [r["offset"] for r in jobs.landed_epoch(spark, jf, 0).collect()] == [1]


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_no_file_of_the_log_holds_an_erased_record(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    session.prepare(spark)
    raw = tables.raw_log(spark, folder)
    expected, asked = {}, set()
    for r in raw.dropDuplicates(["partition", "offset"]).collect():
        try:
            record = json.loads(bytes(r["value"] or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        if isinstance(record, dict):
            member = record.get("member")
            member = member.get("member_id") if isinstance(member, dict) else None
            if type(member) is int and member % 20 == 0:
                asked.add(member)
            else:
                expected[r["partition"], r["offset"]] = (r["timestamp"], r["value"])
    assert asked
    left = plan_jobs.member_erasure_job(spark, folder, spark.createDataFrame([(m,) for m in asked], "member_id long"))
    assert {(r["partition"], r["offset"]): (r["timestamp"], r["value"]) for r in left.collect()} == expected
    run = left.inputFiles()[0].removeprefix("file://").split("/landed")[0]
    files = glob.glob(f"{run}/landed*/**/*.parquet", recursive=True)
    stored = spark.read.parquet(*files).where("value is not null")
    assert stored.count() == len(expected)
