"""The table-writing jobs as functions of ``(spark, folder)``.

Each call runs its job in a fresh folder below ``spark.checkpoint.dir``
(checkpoints and tables together), drives its streams to the end of the
available input, and returns the table the job wrote, read back from storage.
Streams read the dataset folder's Parquet tables as file streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from meetflow import schemas, session
from meetflow.functions.maps import entry_map
from meetflow.functions.text import iso_millis
from meetflow.operators import headcount, views
from meetflow.operators.feed_schema import feed_schema
from meetflow.operators.feed import enriched_log, enriched_records, flat_records
from meetflow.operators.latest import latest_per_key
from meetflow.operators.windows import BUCKET_END, EVENT_TIME, bucket_bounds, hourly, slide, window_bounds
from meetflow.plans import answers, catalog, forecast, lookups, reports, rolling
from meetflow.sources import tables
from meetflow.streaming import erasure, folding, jobs, late, refresh, sinks
from meetflow.streaming.jobs import JobFolder, run_until_caught_up
from meetflow.streaming.sources import dataset_stream

LATENESS = jobs.LATENESS
DAY = dt.timedelta(days=1)


def _job(spark: SparkSession, name: str) -> JobFolder:
    session.prepare(spark)
    return JobFolder(session.job_folder(spark, name))


def _raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return dataset_stream(spark, folder, tables.RAW_LOG, schemas.RAW_LOG, max_files_per_trigger)


def _records_stream(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_stream(spark, folder, tables.RECORDS, schemas.RECORDS)


def _land(spark: SparkSession, folder: str, jf: JobFolder) -> None:
    run_until_caught_up(jobs.land_raw_log(_raw_stream(spark, folder), jf))


def _enriched_feed(spark: SparkSession, folder: str, jf: JobFolder, countries: DataFrame) -> DataFrame:
    """Decode and enrich the raw log into a table, once for all jobs that then stream it."""
    run_until_caught_up(jobs.enrich_log(_raw_stream(spark, folder), countries, jf, columns=jobs.FEED_COLUMNS))
    return jobs.enriched_feed(spark, jf)


def _log_parts(raw: DataFrame, parts: int) -> list[DataFrame]:
    """The raw log in ``parts`` runs of landing batches, in their order."""
    first, last = raw.agg(F.min("batch_id"), F.max("batch_id")).first()
    size = ((last or 0) - (first or 0)) // parts + 1
    starts = [(first or 0) + part * size for part in range(parts)]
    return [raw.where((F.col("batch_id") >= start) & (F.col("batch_id") < start + size)) for start in starts]


# ------------------------------------------------------------ log and landing


def raw_landing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw log once per position, flagging and quarantining unreadable records."""
    jf = _job(spark, "raw_landing")
    _land(spark, folder, jf)
    return sinks.read_table(spark, jf.table("landed")).select("partition", "offset", "timestamp", "value", "valid")


def landed_log_compaction(spark: SparkSession, folder: str, epochs: int = 8, fold_every: int = 2) -> DataFrame:
    """What a running stream receives from the landed log while old epochs are folded under it.

    The raw log is landed in ``epochs`` parts, in the order of its landing batches.
    """
    jf = _job(spark, "landed_log_compaction")
    sink = jobs.landing_sink(jf, fold_every, announced=True)
    reader = None
    try:
        for epoch, part in enumerate(_log_parts(tables.raw_log(spark, folder), epochs)):
            sink(part, epoch)
            reader = reader or jobs.copy_landed_log(spark, jf, "received", processing_time="0 seconds")
        reader.processAllAvailable()
    finally:
        if reader:
            reader.stop()
    return sinks.read_table(spark, jf.table("received")).select("partition", "offset", "timestamp", "value", "valid")


def country_activity_refresh_job(spark: SparkSession, folder: str, refreshes: int = 4, fold_every: int = 2) -> DataFrame:
    """RSVPs and top topic per country and six-hour window, refreshed as the log grows.

    The log arrives in ``refreshes`` parts, in the order of its landing batches. Each
    refresh reads only the records that its part adds to the landed log.
    """
    jf = _job(spark, "country_activity")
    countries = tables.countries(spark, folder)
    landing = jobs.landing_sink(jf, fold_every)
    activity = refresh.CountryActivity(jf.table("country_activity"), fold_every)
    for epoch, part in enumerate(_log_parts(tables.raw_log(spark, folder), refreshes)):
        landing(part, epoch)
        activity(enriched_log(jobs.landed_epoch(spark, jf, epoch), countries), epoch)
    return activity.read(spark)


def member_erasure_job(spark: SparkSession, folder: str, requests: DataFrame, parts: int = 3) -> DataFrame:
    """The landed log after the members in ``requests`` (``member_id``) were erased from it.

    The log is landed in ``parts`` parts and, after the erasure, once more: erased
    records don't come back. The files that held them are deleted.
    """
    jf = _job(spark, "member_erasure")
    log = jf.table("landed")
    # a quarantine would hold copies of what has to go
    landing = jobs.landing_sink(jf, quarantine=False)
    raw = tables.raw_log(spark, folder)
    for epoch, part in enumerate(_log_parts(raw, parts)):
        landing(part, epoch)
    requests.select("member_id").distinct().write.parquet(jf.table("erasure_requests"))
    erasure.erase(spark, log, spark.read.parquet(jf.table("erasure_requests")), jf.table("erased_positions"))
    for path in folding.retired(spark, log):  # all written above, in this job's own new folder
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
    landing(raw, parts)
    return erasure.records(spark, log).select("partition", "offset", "timestamp", "value")


def feed_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type in the raw log, and whether the decoding schema knows the field."""
    jf = _job(spark, "feed_schema")
    _land(spark, folder, jf)
    return feed_schema(sinks.read_table(spark, jf.table("landed")))


def country_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast RSVPs per country and hour, tested on the last seven full days.

    The forecast for the seven days after the feed is written as the table
    ``coming_week`` in the job's folder.
    """
    jf = _job(spark, "country_forecast")
    feed = enriched_records(tables.records(spark, folder), tables.countries(spark, folder))
    forecast.hourly_counts(feed).write.parquet(jf.table("hourly"))
    hourly = spark.read.parquet(jf.table("hourly"))
    newest = forecast.last_day(hourly)
    if newest is None:
        return hourly.select("hour_start", "country_name", F.lit(0.0).alias("forecast"), "rsvp_count")
    complete = hourly.where(F.col("hour_start") < F.lit(newest))
    forecast.forecast(complete, newest, days=8).where(F.col("hour_start") >= F.lit(newest + DAY)).write.parquet(jf.table("coming_week"))
    return forecast.tested(hourly, newest)


def log_source(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log from its earliest record, each position once."""
    jf = _job(spark, "log_source")
    _land(spark, folder, jf)
    return sinks.read_table(spark, jf.table("landed")).select("partition", "offset", "timestamp", "value")


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append each landed feed line, stamped with its time, to the raw log unchanged."""
    jf = _job(spark, "feed_ingest")
    run_until_caught_up(jobs.append_feed(_raw_stream(spark, folder), jf))
    return spark.read.parquet(jf.table("raw"))


def enriched_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, flatten and enrich the raw log into a table keyed by log position."""
    jf = _job(spark, "enriched_feed")
    countries = tables.countries(spark, folder)
    run_until_caught_up(jobs.enrich_log(_raw_stream(spark, folder), countries, jf))
    return sinks.read_table(spark, jf.table("enriched"))


def decode_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table of records no report can use (see ``decode_rejects``)."""
    from meetflow.operators.decode import decode_rejects

    jf = _job(spark, "decode_rejects")
    rejects = decode_rejects(tables.raw_log(spark, folder), tables.countries(spark, folder))
    rejects.write.parquet(jf.table("rejects"))
    return spark.read.parquet(jf.table("rejects"))


# ------------------------------------------------------------------- reports


def _report_job(spark: SparkSession, folder: str, name: str, start) -> DataFrame:
    jf = _job(spark, name)
    _land(spark, folder, jf)
    run_until_caught_up(start(jobs.landed_log(spark, jf), jf))
    return spark.read.parquet(jf.table(name))


def country_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour RSVP counts per country from the raw log, closed windows only."""
    countries = tables.countries(spark, folder)
    return _report_job(spark, folder, "country_counts", lambda log, jf: jobs.country_report(log, countries, jf))


def state_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-hour distinct topics per US state from the raw log, closed windows only."""
    countries, states = tables.countries(spark, folder), tables.us_states(spark, folder)
    return _report_job(spark, folder, "state_topics", lambda log, jf: jobs.state_report(log, countries, states, jf))


def top_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Six-hour top topic per country from the raw log, closed windows only."""
    countries = tables.countries(spark, folder)
    return _report_job(spark, folder, "top_topics", lambda log, jf: jobs.top_topic_report(log, countries, jf))


# --------------------------------------------------------------------- views


def _keyed_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    jf = _job(spark, name)
    feed = enriched_records(tables.records(spark, folder), tables.countries(spark, folder))
    return jobs.upsert_view(feed, jf, name)


def view_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries seen, upserted into a keyed table."""
    return _keyed_view(spark, folder, "view_countries")


def view_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities seen per country, upserted into a keyed table."""
    return _keyed_view(spark, folder, "view_cities")


def view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Latest details per event, upserted into a keyed table."""
    return _keyed_view(spark, folder, "view_events")


def view_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Latest group name per city and group id, upserted into a keyed table."""
    return _keyed_view(spark, folder, "view_groups")


def view_group_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events seen per group, upserted into a keyed table."""
    return _keyed_view(spark, folder, "view_group_events")


def _stored_views(spark: SparkSession, folder: str, job: str, names=tuple(jobs.VIEW_SINKS)) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The enriched feed and the views ``names``, both stored: the feed is read once."""
    jf = _job(spark, job)
    feed = enriched_records(tables.records(spark, folder), tables.countries(spark, folder))
    if len(names) > 1:
        feed.write.parquet(jf.table("enriched"))
        feed = spark.read.parquet(jf.table("enriched"))
    return feed, {name: jobs.upsert_view(feed, jf, name) for name in names}


def lookup_countries(spark: SparkSession, folder: str) -> DataFrame:
    """All countries seen."""
    _, stored = _stored_views(spark, folder, "lookup_countries", ("view_countries",))
    return stored["view_countries"]


def lookup_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities of the country whose code is ``us``, asked for by its full name."""
    _, stored = _stored_views(spark, folder, "lookup_cities", ("view_cities",))
    names = tables.countries(spark, folder).where(F.col("country_code") == "us")
    return lookups.lookup_cities(stored["view_cities"], names)


def lookup_event(spark: SparkSession, folder: str) -> DataFrame:
    """Details of every event id of the stored event table that the feed knows."""
    _, stored = _stored_views(spark, folder, "lookup_event", ("view_events",))
    return lookups.lookup_event(stored["view_events"], tables.event_snapshot(spark, folder))


def lookup_city_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of every city named in the stored event table."""
    _, stored = _stored_views(spark, folder, "lookup_city_groups", ("view_groups",))
    return lookups.lookup_city_groups(stored["view_groups"], tables.event_snapshot(spark, folder))


def lookup_group_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the busiest group (most enriched rows, ties to the smallest id text)."""
    feed, stored = _stored_views(spark, folder, "lookup_group_events", ("view_group_events", "view_events"))
    return lookups.lookup_group_events(stored["view_group_events"], stored["view_events"], lookups.busiest_group(feed))


def request_answers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five keyed views, then answer the file of lookup requests from them."""
    _, stored = _stored_views(spark, folder, "request_answers")
    return answers.answer_requests(tables.lookup_requests(spark, folder), stored)


def event_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected people per event, from the current answer to every RSVP."""
    jf = _job(spark, "event_headcount")
    run_until_caught_up(jobs.current_answers(_records_stream(spark, folder), jf))
    headcount.event_headcounts(jobs.read_answers(spark, jf)).write.parquet(jf.table("headcounts"))
    return spark.read.parquet(jf.table("headcounts"))


def event_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every event's stored details were at any moment, and from when to when."""
    jf = _job(spark, "event_history")
    run_until_caught_up(jobs.event_history(_records_stream(spark, folder), tables.countries(spark, folder), jf))
    jobs.read_event_history(spark, jf).write.parquet(jf.table("history"))
    return spark.read.parquet(jf.table("history"))


def views_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the five keyed views current from the raw log; returns the event view."""
    jf = _job(spark, "views_refresh")
    run_until_caught_up(jobs.refresh_views(_raw_stream(spark, folder), tables.countries(spark, folder), jf))
    return jobs.read_view(spark, jf, "view_events")


def stream_views_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the event view by per-batch upserts from the raw log stream."""
    jf = _job(spark, "stream_views_upsert")
    stream = jobs.refresh_views(_raw_stream(spark, folder), tables.countries(spark, folder), jf, names=("view_events",))
    run_until_caught_up(stream)
    return jobs.read_view(spark, jf, "view_events")


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """One decoded, enriched stream into the three reports and the five views at once.

    Returns the number of rows each output holds after the streams caught up.
    """
    jf = _job(spark, "stream_fan_out")
    countries, states = tables.countries(spark, folder), tables.us_states(spark, folder)
    feed = _enriched_feed(spark, folder, jf, countries)
    running = [
        jobs.country_report(feed, countries, jf),
        jobs.state_report(feed, countries, states, jf),
        jobs.top_topic_report(feed, countries, jf),
        jobs.refresh_views(feed, countries, jf),
    ]
    for q in running:
        run_until_caught_up(q)
    outputs = [(name, spark.read.parquet(jf.table(name))) for name in ("country_counts", "state_topics", "top_topics")]
    outputs += [(name, jobs.read_view(spark, jf, name)) for name in jobs.VIEW_SINKS]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in outputs]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ------------------------------------------------------------ stream families


def _records_report(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    jf = _job(spark, name)
    writer = (
        df.writeStream.format("parquet")
        .option("path", jf.table(name))
        .option("checkpointLocation", jf.checkpoint(name))
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with session.stream_start_conf(spark):
        query = writer.start()
    run_until_caught_up(query)
    return spark.read.parquet(jf.table(name))


def stream_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages per clock hour as a stream; each hour emitted once closed."""
    session.prepare(spark)
    rows = _records_stream(spark, folder).select(F.col("log_ts").alias("timestamp"))
    counts = hourly(rows, "timestamp", [], [F.count(F.lit(1)).alias("rsvp_count")], EVENT_TIME, LATENESS)
    return _records_report(spark, folder, "stream_tumbling", counts.select(*bucket_bounds(EVENT_TIME), "rsvp_count"))


def stream_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages over six-hour sliding windows as a stream, closed windows only."""
    session.prepare(spark)
    rows = _records_stream(spark, folder).select(F.col("log_ts").alias("timestamp"))
    buckets = hourly(rows, "timestamp", [], [F.count(F.lit(1)).alias("n")], BUCKET_END, LATENESS)
    windows = slide(buckets, [], [F.sum("n").alias("rsvp_count")], rolling.COUNTRY_WINDOW_HOURS)
    return _records_report(spark, folder, "stream_sliding", windows.select(*window_bounds(), "rsvp_count"))


def stream_chained_aggs(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts, six-hour sums and the top topic per country chained in one stream."""
    session.prepare(spark)
    feed = enriched_records(_records_stream(spark, folder), tables.countries(spark, folder))
    tops = rolling.top_topic_per_country(feed, BUCKET_END, LATENESS)
    return _records_report(spark, folder, "stream_chained_aggs", tops)


def stream_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topics per US state over three-hour windows as a stream, closed windows only."""
    session.prepare(spark)
    feed = flat_records(_records_stream(spark, folder))
    windows = rolling.rolling_state_topics(feed, tables.us_states(spark, folder), BUCKET_END, LATENESS)
    return _records_report(spark, folder, "stream_state_topics", windows)


def _hourly_log_run(spark: SparkSession, folder: str, name: str) -> JobFolder:
    jf = _job(spark, name)
    run_until_caught_up(jobs.hourly_log_report(_raw_stream(spark, folder), jf))
    return jf


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records per hour as a stream, each hour published once; late records don't count."""
    jf = _hourly_log_run(spark, folder, "stream_late_data")
    return sinks.read_table(spark, jf.table("hourly_records"))


# ------------------------------------------------------------------ sinks, merges


def json_log_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-country counts appended to a log as one JSON record per row.

    The counts, open hours included, are written as a table first. A stream with
    a checkpoint then appends the table's rows to the log, so a restart adds
    nothing twice.
    """
    jf = _job(spark, "json_log_sink")
    hourly_counts = rolling.country_hourly(enriched_records(tables.records(spark, folder), tables.countries(spark, folder)))
    record = F.to_json(
        F.struct(
            iso_millis("bucket.start").alias("datetime_start"),
            iso_millis("bucket.end").alias("datetime_end"),
            entry_map("country_name", "rsvp_count").alias("map_item"),
        )
    )
    records = hourly_counts.select(F.col("bucket.start").alias("hour_start"), "country_name", record.alias("value"))
    return _append_to_log(spark, jf, "hourly_counts", records)


def _append_to_log(spark: SparkSession, jf: JobFolder, name: str, records: DataFrame) -> DataFrame:
    """Write ``records`` as a table, stream it into the log ``<name>_log`` and read the log."""
    records.write.parquet(jf.table(name))
    run_until_caught_up(jobs.append_table(spark, jf, name, records.schema))
    return spark.read.parquet(jf.table(f"{name}_log"))


def report_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per six-hour window, RSVPs per country, appended to the report's log."""
    documents = catalog.report_country_counts(spark, folder)
    return _append_to_log(spark, _job(spark, "report_country_counts"), "country_counts", documents)


def report_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per three-hour window, topics per US state, appended to the report's log."""
    documents = catalog.report_state_topics(spark, folder)
    return _append_to_log(spark, _job(spark, "report_state_topics"), "state_topics", documents)


def report_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per six-hour window, top topics, appended to the report's log."""
    documents = catalog.report_top_topics(spark, folder)
    return _append_to_log(spark, _job(spark, "report_top_topics"), "top_topics", documents)


def upsert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Latest name of every group, written to a keyed table by upsert."""
    jf = _job(spark, "upsert_sink")
    records = tables.records(spark, folder).select(
        F.col("log_ts").alias("timestamp"), "rsvp_id", "group.group_id", "group.group_name"
    )
    sink = sinks.UpsertSink(jf.table("groups"), ["group_id"], views.UPSERT_ORDER, ["group_name"])
    sink.write(records, 0)
    return sink.read(spark)


def view_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Groups-by-city upserts written per landing batch, then compacted to one row per key.

    Each landing batch's output is its latest row per key, tagged with the
    batch; readers reduce across batches, and compaction folds them into one
    table with the same rows.
    """
    jf = _job(spark, "view_compaction")
    feed = enriched_log(tables.raw_log(spark, folder), tables.countries(spark, folder), extra=("batch_id",))
    keyed = feed.select(
        F.col("batch_id").alias(sinks.EPOCH),
        "group_city",
        F.col("group_id").cast("string").alias("group_id"),
        "group_name",
        *views.UPSERT_ORDER,
    )
    return _compact_groups(spark, jf, keyed)


def _compact_groups(spark: SparkSession, jf: JobFolder, keyed: DataFrame) -> DataFrame:
    keys, order = ["group_city", "group_id"], views.UPSERT_ORDER
    per_batch = latest_per_key(keyed, [sinks.EPOCH, *keys], order, ["group_name"])
    # each landing batch's upsert output, tagged with its batch, kept in one table
    per_batch.sortWithinPartitions(sinks.EPOCH).write.parquet(jf.table("groups_by_batch"))
    compacted = sinks.compact_upserts(spark, jf.table("groups_by_batch"), jf.table("groups"), keys, order, ["group_name"])
    return compacted.select(*keys, "group_name")


def event_view_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's latest event details into the stored event table."""
    jf = _job(spark, "event_view_merge")
    feed_view = views.view_events(enriched_records(tables.records(spark, folder), tables.countries(spark, folder)))
    merged = lookups.merge_event_view(tables.event_snapshot(spark, folder), feed_view)
    merged.write.parquet(jf.table("events"))
    return spark.read.parquet(jf.table("events"))


def late_drops_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Records that came after their hour was published, per landing batch."""
    jf = _hourly_log_run(spark, folder, "late_drops_per_batch")
    return late.dropped_as_late(sinks.read_table(spark, jf.table("hourly_tallies")))


def report_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Closed six-hour windows whose published country counts missed late records.

    The stream keeps one tally for each landing batch, hour and country. Corrections
    compare the sums with and without late records and are written to a table.
    """
    jf = _job(spark, "report_corrections")
    run_until_caught_up(jobs.country_tallies(_raw_stream(spark, folder), tables.countries(spark, folder), jf))
    tallies = sinks.read_table(spark, jf.table("country_tallies"))
    reports.country_corrections(tallies, LATENESS).write.parquet(jf.table("corrections"))
    return spark.read.parquet(jf.table("corrections"))


def report_document_log(spark: SparkSession, folder: str) -> DataFrame:
    """The three reports' JSON documents as their streams append them to the report logs.

    One row per published (closed) window and report: ``report`` names the log
    (``country_counts``, ``state_topics``, ``top_topics``) and ``document`` is
    the record, exactly as appended.
    """
    jf = _job(spark, "report_document_log")
    countries, states = tables.countries(spark, folder), tables.us_states(spark, folder)
    feed = _enriched_feed(spark, folder, jf, countries)
    for q in jobs.report_documents(feed, countries, states, jf):
        run_until_caught_up(q)
    logs = [
        spark.read.text(jf.table(f"{name}_documents")).select(F.lit(name).alias("report"), F.col("value").alias("document"))
        for name in ("country_counts", "state_topics", "top_topics")
    ]
    return logs[0].unionByName(logs[1]).unionByName(logs[2])
