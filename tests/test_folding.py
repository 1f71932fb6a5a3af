"""Folding the epochs of logs and views while readers and streams go on."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meetflow import session
from meetflow.operators import enrich
from meetflow.plans import catalog, lookups
from meetflow.plans import jobs as plan_jobs
from meetflow.sources import tables
from meetflow.streaming import folding, jobs, sinks
from meetflow.streaming.jobs import JobFolder, run_until_caught_up
from tests.compare import assert_same_rows, spark_rows
from tests.test_plans import formatted


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_stream_receives_every_record_once_across_folds(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    received = plan_jobs.landed_log_compaction(spark, folder)
    assert_same_rows(spark_rows(received), spark_rows(plan_jobs.raw_landing_job(spark, folder)))


def positions(spark, table):
    return sorted(tuple(r) for r in folding.read(spark, table).select("partition", "offset").collect())


def test_folding_a_log_changes_nothing_for_readers(spark, root):
    session.prepare(spark)
    sink = sinks.PositionLogSink(root, fold_every=100, announced=True)
    batches = [spark.createDataFrame([(p, 10 * e + i) for p in (0, 1) for i in range(3)], "partition int, offset bigint") for e in range(9)]
    for epoch in range(5):
        sink(batches[epoch], epoch)
    before, old_reader = positions(spark, root), folding.read(spark, root)
    assert folding.fold(spark, root, sinks.POSITION) == (0, 3)
    assert positions(spark, root) == before
    # a run cut short by a failure doesn't count
    os.makedirs(folding.run_path(root, (0, 4)))
    assert folding.runs(spark, root) == [(0, 3)] and positions(spark, root) == before
    # replayed epochs add nothing, whether they were folded or not
    for epoch in (2, 4):
        sink(batches[epoch], epoch)
    # records landed again in a later epoch are known from the folded ones
    sink(batches[5].unionByName(batches[0]), 5)
    assert positions(spark, root) == sorted([*before, *((p, 50 + i) for p in (0, 1) for i in range(3))])
    for epoch in range(6, 9):
        sink(batches[epoch], epoch)
    assert folding.fold(spark, root, sinks.POSITION) == (0, 7)  # takes in the run before it, which is no larger
    assert folding.runs(spark, root) == [(0, 7)] and folding.open_epochs(spark, root, [(0, 7)]) == [8]
    assert len(positions(spark, root)) == len(set(positions(spark, root))) == 54
    assert old_reader.count() == len(before)
    assert folding.epoch_path(root, 8) not in folding.retired(spark, root) and folding.run_path(root, (0, 3)) in folding.retired(spark, root)


def test_a_stream_that_lags_reads_folded_epochs(spark, root):
    session.prepare(spark)
    jf = JobFolder(root)
    sink = jobs.landing_sink(jf, fold_every=1, announced=True)
    for epoch in range(4):
        sink(spark.createDataFrame([(0, epoch, at(epoch), 1, b"{}")], "partition int, offset bigint, timestamp timestamp, batch_id bigint, value binary"), epoch)
        if epoch in (0, 3):
            run_until_caught_up(jobs.copy_landed_log(spark, jf, "received"))
    assert folding.runs(spark, jf.table("landed")) == [(0, 1), (2, 2)]
    assert sorted(r["offset"] for r in sinks.read_table(spark, jf.table("received")).collect()) == [0, 1, 2, 3]


def test_views_keep_one_row_per_key_and_few_runs(spark, root):
    session.prepare(spark)
    sink = sinks.UpsertSink(root, ["key"], ["timestamp"], ["name"], fold_every=2)
    cities = sinks.DistinctSink(f"{root}_cities", ["name"], fold_every=2)
    for epoch in range(12):
        batch = spark.createDataFrame([("a", at(epoch), f"a{epoch}"), (f"k{epoch % 3}", at(epoch), None)], "key string, timestamp timestamp, name string")
        sink.write(batch, epoch)
        cities.write(batch, epoch)
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [("a", "a11"), ("k0", None), ("k1", None), ("k2", None)]
    assert cities.read(spark).count() == 12
    runs = folding.runs(spark, root)
    assert len(runs) <= 4 and len(folding.open_epochs(spark, root, runs)) <= 2
    for run in runs:
        assert spark.read.parquet(folding.run_path(root, run)).groupBy("key").count().where(F.col("count") > 1).isEmpty()


def rows_read(df):
    """Rows that the scan of a plan without shuffles hands on once it ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_a_lookup_reads_only_files_that_can_hold_its_key(spark, root):
    session.prepare(spark)
    sink = sinks.DistinctSink(root, ["event_id"])
    sink.write(spark.range(0, 80_000, 2).select(F.col("id").cast("string").alias("event_id")), 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        folding.fold(spark, root, ["event_id"], keep=0)
    finally:
        session.prepare(spark)
    stored = folding.read(spark, root)
    assert rows_read(stored.where("event_id = '4242'")) < 10_000
    assert rows_read(stored.where("event_id = '4243'")) == 0  # between others, but not in the Bloom filter
    found = lookups.lookup_event(sink.read(spark), spark.createDataFrame([("4242",), ("4243",), (None,)], "event_id string"))
    assert [tuple(r) for r in found.collect()] == [("4242",)]
    many = spark.range(5_000).select(F.col("id").cast("string").alias("event_id"))
    assert lookups.lookup_event(sink.read(spark), many).count() == 2_500


def test_newest_record_is_found_without_reading_payloads(spark, odd):
    raw = tables.raw_log(spark, odd)
    newest = max(raw.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    found = catalog.latest_record(spark, odd)
    assert [tuple(r) for r in found.collect()] == [(newest["partition"], newest["offset"], newest["timestamp"], newest["value"])]
    plan = formatted(found)
    assert "EqualTo(offset," in plan and "EqualTo(timestamp," in plan
    assert enrich.latest_position(raw.limit(0)).count() == 0


def test_only_ids_of_stored_events_are_shuffled(spark):
    events = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "event_id string, n int")
    ids = spark.createDataFrame([("a",)] * 50 + [(f"x{i}",) for i in range(500)] + [(None,)], "event_id string")
    found = enrich.event_semi_join(events, ids)
    assert [tuple(r) for r in found.collect()] == [("a", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 2
