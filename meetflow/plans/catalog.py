"""Every query of the library as a function of ``(spark, folder)``.

``folder`` is a dataset folder holding the Parquet tables ``rsvp_records``,
``rsvp_raw``, ``country_codes``, ``us_states`` and ``event_snapshot``. Each
function pins the session to UTC, reads the tables it needs and returns a
DataFrame; nothing is collected. Jobs that write tables (sinks, streams,
compaction) keep them in a fresh folder below ``spark.checkpoint.dir`` and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from meetflow import session
from meetflow.functions.json import rows_to_json
from meetflow.functions.maps import entry_map, merge_count_maps, merge_set_maps
from meetflow.functions.text import clock_label, epoch_ms_to_text, iso_millis
from meetflow.operators import decode, enrich, nearby, related, views
from meetflow.operators.feed import enriched_records, flat_records
from meetflow.operators.windows import BUCKET_END, EVENT_TIME, bucket_bounds, slide, window_bounds
from meetflow.plans import approx, lookups, reports, rolling, trends
from meetflow.sources import dimensions, tables

US = "us"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return enriched_records(tables.records(spark, folder), tables.countries(spark, folder))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.records(spark, folder)


def _feed_us_states(spark: SparkSession, folder: str) -> DataFrame:
    """Flat feed rows for the state reports, which need no country join."""
    return tables.spread(flat_records(_records(spark, folder)))


# ------------------------------------------------------------ sources, scans


def dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Both dimensions as ``(kind, code, name)`` rows, values unchanged."""
    session.prepare(spark)
    return dimensions.dimension_scan(tables.countries(spark, folder), tables.us_states(spark, folder))


def latest_record(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record of the raw log: greatest timestamp, then partition, then offset."""
    session.prepare(spark)
    return enrich.latest_position(tables.raw_log(spark, folder)).select("partition", "offset", "timestamp", "value")


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log records no report or view can use, with the reason (one row per position)."""
    session.prepare(spark)
    return decode.decode_rejects(tables.raw_log(spark, folder), tables.countries(spark, folder))


# ---------------------------------------------------- projections, generators


def rsvp_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's time plus the nine event and group fields the jobs use."""
    return decode.rsvp_flatten(_records(spark, folder), ts="log_ts")


def topic_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's list of topic names, in order, repeats and nulls kept."""
    return _records(spark, folder).select("log_ts", "rsvp_id", decode.topic_names().alias("topic_names"))


def country_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records of groups in the US (code ``us``, matched exactly)."""
    kept = enrich.country_filter(_records(spark, folder), US)
    return kept.select("log_ts", "rsvp_id", "event.event_id", "group.group_id", "group.group_state")


def topic_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic record of each record's group."""
    rows = enrich.topic_explode(_records(spark, folder))
    return rows.select("log_ts", "rsvp_id", "event.event_id", "group.group_id", "topic")


def country_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a known country code, with the country's name."""
    rows = enrich.country_enrich(_records(spark, folder), tables.countries(spark, folder))
    return rows.select("log_ts", "rsvp_id", "event.event_id", "group.group_id", "country_code", "country_name")


def state_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """US records with a known state code, with the state's name."""
    us = enrich.country_filter(_records(spark, folder), US)
    rows = enrich.state_enrich(us, tables.us_states(spark, folder))
    return rows.select("log_ts", "rsvp_id", "group.group_id", "group.group_state", "state_name")


def event_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events whose id occurs in the feed."""
    ids = _records(spark, folder).select(F.col("event.event_id").alias("event_id"))
    return enrich.event_semi_join(tables.event_snapshot(spark, folder), ids)


# ------------------------------------------------------------ scalar functions


def epoch_ms_to_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event start time in epoch ms, as UTC ``yyyy-MM-dd HH:mm:ss``."""
    times = _records(spark, folder).select(F.col("event.time").alias("time_ms")).where("time_ms IS NOT NULL").distinct()
    return times.select("time_ms", epoch_ms_to_text("time_ms").alias("event_time"))


def clock_label_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct minute of the feed with its unpadded ``H:m`` label."""
    minutes = _records(spark, folder).select(F.date_trunc("minute", "log_ts").alias("minute_ts")).distinct()
    return minutes.select("minute_ts", clock_label("minute_ts").alias("label"))


def rows_to_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored event as a JSON document, nulls written out."""
    session.prepare(spark)
    snap = tables.event_snapshot(spark, folder)
    return snap.select("event_id", rows_to_json(*snap.columns).alias("json"))


def entry_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-country counts as single-entry maps."""
    hourly = rolling.country_hourly(_feed(spark, folder))
    return hourly.select(
        F.col("bucket.start").alias("hour_start"), "country_name", entry_map("country_name", "rsvp_count").alias("map_item")
    )


def merge_count_maps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly single-entry count maps, gathered per six-hour window and merged by country."""
    hourly = rolling.country_hourly(_feed(spark, folder), BUCKET_END).withColumn(
        "map_item", entry_map("country_name", "rsvp_count")
    )
    windows = slide(hourly, [], [F.collect_list("map_item").alias("maps")], rolling.COUNTRY_WINDOW_HOURS)
    return windows.select(*window_bounds(), merge_count_maps("maps").alias("statistics"))


def merge_set_maps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly single-entry state-to-topics maps, gathered per three-hour window and merged by state."""
    feed = _feed_us_states(spark, folder)
    hourly = rolling.state_hourly(feed, tables.us_states(spark, folder), BUCKET_END).withColumn(
        "map_item", entry_map("state_name", F.array_sort("topics"))
    )
    windows = slide(hourly, [], [F.collect_list("map_item").alias("maps")], rolling.STATE_WINDOW_HOURS)
    return windows.select(*window_bounds(), merge_set_maps("maps").alias("statistics"))


# ------------------------------------------------------------- aggregations


def hourly_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages per UTC hour and country."""
    return rolling.hourly_country_counts(_feed(spark, folder))


def rolling_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages per country over six-hour windows, labelled by bucket ends."""
    return rolling.rolling_country_counts(_feed(spark, folder), BUCKET_END)


def rolling_country_counts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages per country over six-hour windows aligned to record times."""
    return rolling.rolling_country_counts(_feed(spark, folder), EVENT_TIME)


def hourly_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topics per UTC hour and US state."""
    return rolling.hourly_state_topics(_feed_us_states(spark, folder), tables.us_states(spark, folder))


def rolling_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct topics per US state over three-hour windows, labelled by bucket ends."""
    return rolling.rolling_state_topics(_feed_us_states(spark, folder), tables.us_states(spark, folder), BUCKET_END)


def hourly_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mentions per UTC hour, country and topic."""
    return rolling.hourly_topic_counts(_feed(spark, folder))


def rolling_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic mentions per country and topic over six-hour windows."""
    return rolling.rolling_topic_counts(_feed(spark, folder), BUCKET_END)


def window_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each six-hour window's per-country counts as one sorted list."""
    return rolling.window_collect(_feed(spark, folder), BUCKET_END)


def top_topic_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Most mentioned topic per country and six-hour window (ties: greatest name)."""
    return rolling.top_topic_per_country(_feed(spark, folder), BUCKET_END)


def top_topic_per_country_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Most mentioned topic per country over six-hour windows aligned to record times."""
    return rolling.top_topic_per_country(_feed(spark, folder), EVENT_TIME)


# ----------------------------------------------------------------- documents


def report_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per six-hour window: RSVPs per country."""
    return reports.report_country_counts(_feed(spark, folder))


def report_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per three-hour window: distinct topics per US state."""
    return reports.report_state_topics(_feed_us_states(spark, folder), tables.us_states(spark, folder))


def report_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document per six-hour window: each country's top topic."""
    return reports.report_top_topics(_feed(spark, folder))


def latest_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest closed country-count document."""
    return reports.latest_country_counts(_feed(spark, folder))


def latest_state_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The newest closed topics-per-state document."""
    return reports.latest_state_topics(_feed_us_states(spark, folder), tables.us_states(spark, folder))


def latest_top_topics(spark: SparkSession, folder: str) -> DataFrame:
    """The newest closed top-topic document."""
    return reports.latest_top_topics(_feed(spark, folder))


# --------------------------------------------------------------------- views


def view_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries seen (``jobs.view_countries`` also upserts them into a keyed table)."""
    return views.view_countries(_feed(spark, folder))


def view_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Cities seen per country."""
    return views.view_cities(_feed(spark, folder))


def view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Latest details per event."""
    return views.view_events(_feed(spark, folder))


def view_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Latest group name per city and group id."""
    return views.view_groups(_feed(spark, folder))


def view_group_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events seen per group."""
    return views.view_group_events(_feed(spark, folder))


def group_city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Groups listed under more than one city."""
    return lookups.group_city_moves(_feed(spark, folder))


def event_view_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What upserting the feed would do to each event id: insert, keep, same or update."""
    feed = _feed(spark, folder)
    return lookups.event_view_changes(tables.event_snapshot(spark, folder), views.view_events(feed))


def event_rsvp_counts(spark: SparkSession, folder: str) -> DataFrame:
    """RSVP messages, 'yes' answers and distinct members per event of a known country.

    The distinct count is planned as two aggregations (distinct event-member
    pairs, then counts), each with partial aggregation, so an event holding a
    large share of the feed is still spread over many tasks.
    """
    records = _records(spark, folder)
    kept = enrich.country_enrich(records, tables.countries(spark, folder)).where(F.col("event.event_id").isNotNull())
    return kept.groupBy(F.col("event.event_id").alias("event_id")).agg(
        F.count(F.lit(1)).alias("rsvp_count"),
        F.count(F.when(F.col("response") == "yes", 1)).alias("yes_count"),
        F.count_distinct(F.col("member.member_id")).alias("member_count"),
    )


# ---------------------------------------------------------------- estimates


def approx_state_topic_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct topics per US state and three-hour window (HLL)."""
    return approx.approx_state_topic_cardinality(_feed_us_states(spark, folder), tables.us_states(spark, folder))


def approx_distinct_events_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct events per country and six-hour window (HLL)."""
    return approx.approx_distinct_events_per_country(_feed(spark, folder))


def approx_top_topics_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Topics with at least 1% of a country's mentions, with estimated counts."""
    return approx.approx_top_topics_per_country(_feed(spark, folder))


# ------------------------------------------------------------- recommendations


def related_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The ten groups whose members overlap most with each group's own."""
    return related.related_groups(_records(spark, folder))


def rising_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and country, the ten topics whose share of mentions grew most against the week before."""
    return trends.rising_topics(_feed(spark, folder))


def nearby_events(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other events within a week of each event."""
    return nearby.nearby_events(nearby.event_places(_records(spark, folder)))
