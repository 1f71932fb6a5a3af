"""Streaming jobs: exactly-once landing, late data, restarts, replays, stream equals batch."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from meetflow import schemas, session
from meetflow.operators.feed import enriched_log
from meetflow.operators.windows import BUCKET_END, closed_before
from meetflow.plans import jobs as plan_jobs
from meetflow.plans import rolling
from meetflow.sources import tables
from meetflow.streaming import jobs, late, sinks
from meetflow.streaming.jobs import JobFolder, run_until_caught_up
from meetflow.streaming.sources import log_stream
from tests import fixtures
from tests.compare import assert_same_rows, spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def at(hh, mm):
    return dt.datetime(2024, 1, 1, hh, mm)


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.RAW_LOG).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_records_never_change_a_published_hour(spark):
    session.prepare(spark)
    # made-up arrivals: the times of each landing batch
    batches = [[at(10, 10), at(10, 50)], [at(10, 20)], [at(11, 2)], [at(10, 30)], [at(12, 5)]]
    rows = [(0, 10 * b + i, t, b, b"{}") for b, times in enumerate(batches, 1) for i, t in enumerate(times)]
    # one landing batch for each run of the stream, or several together; copies don't count
    for runs in ([1, 2, 3, 4, 5], [2, 5], [5]):
        root = scratch()
        src, jf = os.path.join(root, "src"), JobFolder(os.path.join(root, "job"))
        for first, last in zip([0, *runs], runs):
            new = [r for r in rows if first < r[3] <= last]
            write_batch(spark, src, f"batch={last:03d}", new + new[:1])
            run_until_caught_up(jobs.hourly_log_report(log_stream(spark, f"{src}/batch=*"), jf))
        published = sinks.read_table(spark, jf.table("hourly_records")).collect()
        assert sorted((r["hour_start"].hour, r["record_count"]) for r in published) == [(10, 3), (11, 1)]
        tallies = sinks.read_table(spark, jf.table("hourly_tallies"))
        assert [tuple(r) for r in late.dropped_as_late(tallies).collect()] == [(4, 1)]


def test_landing_writes_each_position_once_and_quarantines(spark):
    session.prepare(spark)
    root = scratch()
    src, jf = os.path.join(root, "src"), JobFolder(os.path.join(root, "job"))
    good = json.dumps({"group": {"group_country": "us"}}).encode()
    first = [(0, 0, at(10, 0), 1, good), (0, 1, at(10, 1), 1, b"{oops"), (0, 1, at(10, 1), 1, b"{oops")]
    second = [(0, 1, at(10, 1), 2, b"{oops"), (0, 2, at(10, 2), 2, good), (1, 0, at(10, 3), 2, b"")]
    write_batch(spark, src, "batch=001", first)
    run_until_caught_up(jobs.land_raw_log(log_stream(spark, f"{src}/batch=*", max_files_per_trigger=1), jf))
    write_batch(spark, src, "batch=002", second)
    run_until_caught_up(jobs.land_raw_log(log_stream(spark, f"{src}/batch=*", max_files_per_trigger=1), jf))
    landed = sinks.read_table(spark, jf.table("landed"))
    positions = sorted((r["partition"], r["offset"], r["valid"]) for r in landed.collect())
    assert positions == [(0, 0, True), (0, 1, False), (0, 2, True), (1, 0, False)]
    quarantined = sorted((r["partition"], r["offset"]) for r in sinks.read_table(spark, jf.table("quarantine")).collect())
    assert quarantined == [(0, 1), (1, 0)]
    # replaying the second micro-batch rewrites the same rows
    replay = spark.createDataFrame(second, schemas.RAW_LOG)
    epochs = sorted(r[0] for r in spark.read.parquet(jf.table("landed")).select("epoch").distinct().collect())
    sink = sinks.PositionLogSink(jf.table("landed"))
    sink(replay.select("partition", "offset", "timestamp", "value", F.lit(True).alias("valid")), epochs[-1])
    assert sinks.read_table(spark, jf.table("landed")).count() == 4


def test_each_batch_is_landed_uncached_and_checks_only_new_records(spark):
    session.prepare(spark)
    checked, cached = [], []

    def derive(rows):
        checked.append(rows.count())
        cached.append(rows.storageLevel.useMemory or "InMemoryTableScan" in rows._jdf.queryExecution().toString())
        return rows

    sink = sinks.PositionLogSink(JobFolder(scratch()).table("landed"), derive=derive)
    # made-up records; the second batch brings one again and holds another twice
    for epoch, offsets in enumerate([[0, 1], [1, 2, 2], [0, 1, 2]]):
        sink(spark.createDataFrame([(0, offset, "x") for offset in offsets], "partition int, offset bigint, value string"), epoch)
    assert checked == [2, 1, 0] and not any(cached)
    assert sorted(r["offset"] for r in sinks.read_table(spark, sink.table).collect()) == [0, 1, 2]


def test_upserts_do_not_depend_on_batch_order_or_replays(spark):
    session.prepare(spark)
    rows = [("k", at(10, 0), 1, "old"), ("k", at(11, 0), None, "newer"), ("k", at(11, 0), 2, "newest"),
            ("j", at(9, 0), 5, None)]
    df = spark.createDataFrame(rows, "key string, timestamp timestamp, rsvp_id bigint, name string")
    results = []
    for order in ([0, 1], [1, 0]):
        table = os.path.join(scratch(), "t")
        sink = sinks.UpsertSink(table, ["key"], ["timestamp", "rsvp_id"], ["name"])
        parts = [df.limit(2), df.subtract(df.limit(2))]
        for epoch, i in enumerate(order):
            sink.write(parts[i], epoch)
        sink.write(parts[order[-1]], len(order) - 1)  # replay of the last batch
        results.append(sorted(tuple(r) for r in sink.read(spark).collect()))
    assert results[0] == results[1] == [("j", None), ("k", "newest")]


def test_country_report_stream_equals_batch_on_closed_windows(spark, sf0001):
    streamed = plan_jobs.country_counts_job(spark, sf0001)
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed = enriched_log(raw, tables.countries(spark, sf0001))
    max_ts = rolling.country_rows(feed).agg(F.max("timestamp")).scalar()
    expected = rolling.rolling_country_counts(feed).where(F.col("window_end") <= closed_before(max_ts, BUCKET_END))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def test_topics_are_read_from_payloads_parsed_once(spark, sf0001):
    feed = enriched_log(tables.raw_log(spark, sf0001), tables.countries(spark, sf0001))
    plan = rolling.topic_rows(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_records_without_topics_add_no_topic_rows(spark):
    # made-up records
    rows = [("A", None), ("A", []), ("A", [None, "x", "x"]), (None, ["y"])]
    feed = spark.createDataFrame([(at(10, 0), *r) for r in rows], "timestamp timestamp, country_name string, topic_name array<string>")
    assert [r["topic"] for r in rolling.topic_rows(feed).collect()] == [None, "x", "x"]


def test_top_topic_stream_equals_batch_on_closed_windows(spark, sf0001):
    streamed = plan_jobs.top_topics_job(spark, sf0001)
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed = enriched_log(raw, tables.countries(spark, sf0001))
    max_ts = rolling.topic_rows(feed).agg(F.max("timestamp")).scalar()
    expected = rolling.top_topic_per_country(feed).where(F.col("window_end") <= closed_before(max_ts, BUCKET_END))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def test_views_job_equals_batch_views(spark, sf0001):
    from meetflow.operators import views

    streamed = plan_jobs.views_refresh_job(spark, sf0001)
    feed = enriched_log(tables.raw_log(spark, sf0001), tables.countries(spark, sf0001))
    assert_same_rows(spark_rows(streamed), spark_rows(views.view_events(feed.where("event_id IS NOT NULL"))))


def test_enriched_job_holds_each_position_once(spark, sf0001):
    enriched = plan_jobs.enriched_feed_job(spark, sf0001)
    assert enriched.count() == enriched.select("partition", "offset").distinct().count()
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    expected = enriched_log(raw, tables.countries(spark, sf0001)).select(*enriched.columns)
    assert_same_rows(spark_rows(enriched), spark_rows(expected))


def test_state_report_stream_equals_batch_on_closed_windows(spark, sf0001):
    streamed = plan_jobs.state_topics_job(spark, sf0001)
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed = enriched_log(raw, tables.countries(spark, sf0001))
    states = tables.us_states(spark, sf0001)
    # every US record with topics closes windows, known state or not
    max_ts = rolling.us_topic_rows(feed).agg(F.max("timestamp")).scalar()
    expected = rolling.rolling_state_topics(feed, states).where(F.col("window_end") <= closed_before(max_ts, BUCKET_END))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))


def test_streamed_documents_equal_batch_documents_on_closed_windows(spark, sf0001):
    from meetflow.plans import reports

    session.prepare(spark)
    jf = JobFolder(os.path.join(scratch(), "job"))
    run_until_caught_up(jobs.land_raw_log(log_stream(spark, sf0001, file_glob="rsvp_raw.parquet"), jf))
    countries, states = tables.countries(spark, sf0001), tables.us_states(spark, sf0001)
    for q in jobs.report_documents(jobs.landed_log(spark, jf), countries, states, jf):
        run_until_caught_up(q)
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed = enriched_log(raw, countries)
    max_ts = rolling.country_rows(feed).agg(F.max("timestamp")).scalar()
    expected = reports.report_country_counts(feed).where(F.col("window_end") <= closed_before(max_ts, BUCKET_END))
    streamed = sorted(json.loads(r[0])["time_end"] + r[0] for r in spark.read.text(jf.table("country_counts_documents")).collect())
    batch = sorted(json.loads(r["document"])["time_end"] + r["document"] for r in expected.collect())
    assert streamed == batch


def test_pipeline_runs_continuously_and_resumes(spark, sf0001):
    from meetflow.streaming.pipeline import start_pipeline

    session.prepare(spark)
    root = os.path.join(scratch(), "pipeline")
    countries, states = tables.countries(spark, sf0001), tables.us_states(spark, sf0001)
    raw = log_stream(spark, sf0001, file_glob="rsvp_raw.parquet")
    running = start_pipeline(spark, raw, countries, states, root, trigger="1 second", documents=False)
    try:
        for q in running:
            q.processAllAvailable()
    finally:
        for q in running:
            q.stop()
    # resume every report from its checkpoint to the end of the input
    jf = JobFolder(root)
    run_until_caught_up(jobs.country_report(jobs.enriched_feed(spark, jf), countries, jf))
    streamed = spark.read.parquet(jf.table("country_counts"))
    dedup = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed = enriched_log(dedup, countries)
    max_ts = rolling.country_rows(feed).agg(F.max("timestamp")).scalar()
    expected = rolling.rolling_country_counts(feed).where(F.col("window_end") <= closed_before(max_ts, BUCKET_END))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))
    assert jobs.read_view(spark, jf, "view_events").count() > 0


def test_records_without_topic_or_state_close_windows(spark):
    """The newest record advances the watermark even if it adds nothing to a report."""
    session.prepare(spark)

    def record(state, topics):  # made-up RSVP
        group = {"group_country": "us", "group_state": state, "group_topics": [{"topic_name": t} for t in topics]}
        return json.dumps({"group": group}).encode()

    countries = spark.createDataFrame([("us", "United States")], "country_code string, country_name string")
    states = spark.createDataFrame([("NY", "New York")], "code string, state_name string")
    for newest in (record("NY", [None]), record(None, ["hiking"])):
        root = scratch()
        src, jf = os.path.join(root, "src"), JobFolder(os.path.join(root, "job"))
        write_batch(spark, src, "batch=001", [(0, 0, at(10, 0), 1, record("NY", ["hiking"])), (0, 1, at(16, 0), 1, newest)])
        log = log_stream(spark, f"{src}/batch=*")
        run_until_caught_up(jobs.top_topic_report(log, countries, jf))
        run_until_caught_up(jobs.state_report(log, countries, states, jf))
        assert spark.read.parquet(jf.table("top_topics")).count() == 5
        assert spark.read.parquet(jf.table("state_topics")).count() == 3


def test_landing_batches_keep_the_sessions_shuffle_partitions(spark, monkeypatch):
    session.prepare(spark)
    root = scratch()
    src, jf = os.path.join(root, "src"), JobFolder(os.path.join(root, "job"))
    write_batch(spark, src, "batch=001", [(0, 0, at(10, 0), 1, b"{}")])
    seen, write = [], sinks.PositionLogSink.__call__

    def spy(self, batch, epoch):
        seen.append(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        write(self, batch, epoch)

    monkeypatch.setattr(sinks.PositionLogSink, "__call__", spy)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "77")
    try:
        run_until_caught_up(jobs.land_raw_log(log_stream(spark, f"{src}/batch=*"), jf))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(seen) == {"77"}
