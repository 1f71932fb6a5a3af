"""Laws of the table-writing jobs on the smallest dataset."""

import json

from pyspark.sql import functions as F

from meetflow.operators import views
from meetflow.operators.feed import enriched_log
from meetflow.operators.windows import BUCKET_END, closed_before
from meetflow.plans import catalog, jobs, rolling
from meetflow.sources import tables
from meetflow.streaming import jobs as streams
from meetflow.streaming import sinks
from tests.compare import assert_same_rows, spark_rows


def test_feed_ingest_appends_every_line_unchanged(spark, sf0001):
    out = jobs.feed_ingest(spark, sf0001)
    expected = tables.raw_log(spark, sf0001).select("timestamp", "value")
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_log_source_has_every_position_once(spark, sf0001):
    out = jobs.log_source(spark, sf0001)
    raw = tables.raw_log(spark, sf0001)
    assert out.count() == out.select("partition", "offset").distinct().count()
    expected = raw.select("partition", "offset", "timestamp", "value").distinct()
    assert_same_rows(spark_rows(out), spark_rows(expected))


def test_landing_quarantines_exactly_the_invalid_positions(spark, sf0001):
    landed = jobs.raw_landing_job(spark, sf0001)
    raw = tables.raw_log(spark, sf0001)
    assert landed.count() == raw.select("partition", "offset").distinct().count()
    rejects = catalog.decode_rejects(spark, sf0001).where("reason = 'unparseable'")
    invalid = landed.where(~F.col("valid")).select("partition", "offset")
    assert sorted(map(tuple, invalid.collect())) == sorted(map(tuple, rejects.select("partition", "offset").collect()))


def test_rows_to_json_round_trips(spark, sf0001):
    snap = {r["event_id"]: r.asDict() for r in tables.event_snapshot(spark, sf0001).collect()}
    for r in catalog.rows_to_json_query(spark, sf0001).collect():
        doc = json.loads(r["json"])
        assert list(doc) == ["event_id", "event_name", "event_time", "topics", "group_name", "country_name", "group_city"]
        assert doc == snap[r["event_id"]]


def test_json_log_records_parse_to_hourly_counts(spark, sf0001):
    hourly = {(r["hour_start"], r["country_name"]): r["rsvp_count"]
              for r in catalog.hourly_country_counts(spark, sf0001).collect()}
    logged = jobs.json_log_sink(spark, sf0001).collect()
    assert len(logged) == len(hourly)
    for r in logged:
        doc = json.loads(r["value"])
        assert set(doc) == {"datetime_start", "datetime_end", "map_item"}
        assert doc["datetime_start"] == r["hour_start"].strftime("%Y-%m-%dT%H:%M:%S.000Z")
        assert doc["map_item"] == {r["country_name"]: hourly[(r["hour_start"], r["country_name"])]}


def test_compaction_keeps_what_readers_see(spark, sf0001):
    compacted = jobs.view_compaction(spark, sf0001)
    raw = tables.raw_log(spark, sf0001)
    feed = enriched_log(raw, tables.countries(spark, sf0001))
    assert_same_rows(spark_rows(compacted), spark_rows(views.view_groups(feed)))


def test_dimension_scan_keys_are_unique(spark, sf0001):
    dims = catalog.dimension_scan(spark, sf0001)
    assert dims.count() == dims.select("kind", "code").distinct().count() == 308


def test_fan_out_equals_batch_results(spark, sf0001, monkeypatch):
    decoded, decode = [], streams.enriched_log
    monkeypatch.setattr(streams, "enriched_log", lambda log, *rest, **named: decoded.append(log) or decode(log, *rest, **named))
    counts = {r["output"]: r["rows"] for r in jobs.stream_fan_out(spark, sf0001).collect()}
    assert len(decoded) == 1  # one micro-batch, decoded once for all outputs
    raw = tables.raw_log(spark, sf0001).dropDuplicates(["partition", "offset"])
    feed, states = enriched_log(raw, tables.countries(spark, sf0001)).cache(), tables.us_states(spark, sf0001)
    reports = {
        "country_counts": (rolling.rolling_country_counts(feed), rolling.country_rows(feed)),
        "state_topics": (rolling.rolling_state_topics(feed, states), rolling.us_topic_rows(feed)),
        "top_topics": (rolling.top_topic_per_country(feed), rolling.topic_rows(feed)),
    }
    expected = {}
    for name, (windows, rows) in reports.items():
        newest = rows.agg(F.max("timestamp")).scalar()
        expected[name] = windows.where(F.col("window_end") <= closed_before(newest, BUCKET_END)).count()
    for name in streams.VIEW_SINKS:
        expected[name] = getattr(views, name)(feed).count()
    assert counts == expected
    feed.unpersist()


def test_upsert_sink_replay_changes_nothing(spark, sf0001, tmp_path):
    records = tables.records(spark, sf0001).select(
        F.col("log_ts").alias("timestamp"), "rsvp_id", "group.group_id", "group.group_name"
    )
    sink = sinks.UpsertSink(str(tmp_path / "groups"), ["group_id"], views.UPSERT_ORDER, ["group_name"])
    halves = records.randomSplit([0.5, 0.5], seed=7)
    sink.write(halves[0], 0)
    sink.write(halves[1], 1)
    once = spark_rows(sink.read(spark))
    sink.write(halves[1], 1)
    assert sorted(spark_rows(sink.read(spark)), key=repr) == sorted(once, key=repr)
    assert_same_rows(once, spark_rows(jobs.upsert_sink(spark, sf0001)))


def test_report_document_log_publishes_each_closed_window_once(spark, sf0001):
    logged = jobs.report_document_log(spark, sf0001).collect()
    by_report = {}
    for r in logged:
        doc = json.loads(r["document"])
        assert set(doc) == {"time_start", "time_end", "statistics"}
        by_report.setdefault(r["report"], []).append(doc["time_end"])
    countries = by_report["country_counts"]
    assert len(countries) == len(set(countries))  # one document per window (ends are ISO times)
    assert set(by_report) == {"country_counts", "state_topics", "top_topics"}
    assert len(by_report["top_topics"]) == len(countries)


def test_jobs_read_tables_stored_as_folders_of_files(spark, sf0001, tmp_path):
    # the same tables, rewritten as folders of several part files
    folder = str(tmp_path / "dataset")
    for name in ("rsvp_raw", "country_codes", "us_states", "event_snapshot", "rsvp_records"):
        tables.read(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    from_folders = jobs.country_counts_job(spark, folder)
    from_files = jobs.country_counts_job(spark, sf0001)
    assert_same_rows(spark_rows(from_folders), spark_rows(from_files))


def test_dimension_scan_copies_values_unchanged(spark, sf0001):
    dims = {(r["kind"], r["code"]): r["name"] for r in catalog.dimension_scan(spark, sf0001).collect()}
    countries = {r["country_code"]: r["country_name"] for r in tables.countries(spark, sf0001).collect()}
    states = {r["code"]: r["state_name"] for r in tables.us_states(spark, sf0001).collect()}
    assert {c: dims[("country", c)] for c in countries} == countries
    assert {c: dims[("state", c)] for c in states} == states
    assert any(name is None for name in countries.values())
