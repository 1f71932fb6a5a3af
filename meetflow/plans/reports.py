"""Report documents: one JSON document per window, as readers of a report get it.

Documents are rendered last, from the long-form results of
``meetflow.plans.rolling``. A window's statistics list is bounded by the number
of countries or states, so gathering it per window is safe at any feed size.

Document shapes (``statistics`` sorted by key in code point order):

* country counts:  ``{"time_start": "6:0", "time_end": "2024-01-01T12:00:00.000Z",
  "statistics": [{"Japan": 3}, ...]}``
* state topics:    ``{"time_start": "9:0", "time_end": "12:0",
  "statistics": [{"California": ["Data", "Python"]}, ...]}``
* top topics:      ``{"time_start": "6:0", "time_end": "12:0",
  "statistics": [{"Japan": {"Data": 3}}, ...]}``
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window, functions as F

from meetflow.operators.enrich import country_filter, state_enrich

from meetflow.functions.maps import entry_map, sorted_entry_maps
from meetflow.functions.text import clock_label, iso_millis
from meetflow.operators.windows import BUCKET_END, closed_before, hour_start, hours, window_bounds
from meetflow.plans import rolling


def _document(time_start: Column, time_end: Column, statistics: Column) -> Column:
    return F.to_json(F.struct(time_start.alias("time_start"), time_end.alias("time_end"), statistics.alias("statistics")))


def country_documents(windows: DataFrame) -> DataFrame:
    """Render ``(window, country_name, rsvp_count)`` rows as one document per window."""
    gathered = windows.groupBy("window").agg(F.collect_list(F.struct("country_name", "rsvp_count")).alias("_e"))
    return gathered.select(
        *window_bounds(),
        _document(clock_label("window.start"), iso_millis("window.end"), sorted_entry_maps("_e", "country_name", "rsvp_count")).alias("document"),
    )


def state_documents(windows: DataFrame) -> DataFrame:
    """Render ``(window, state_name, topics)`` rows as one document per window."""
    gathered = windows.groupBy("window").agg(F.collect_list(F.struct("state_name", "topics")).alias("_e"))
    return gathered.select(
        *window_bounds(),
        _document(clock_label("window.start"), clock_label("window.end"), sorted_entry_maps("_e", "state_name", "topics")).alias("document"),
    )


def top_topic_documents(tops: DataFrame) -> DataFrame:
    """Render ``(window, country_name, topic, topic_count)`` rows as one document per window."""
    gathered = tops.groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct("country_name", "topic", "topic_count"))).alias("_e")
    )
    statistics = F.transform("_e", lambda e: entry_map(e["country_name"], entry_map(e["topic"], e["topic_count"])))
    return gathered.select(
        *window_bounds(),
        _document(clock_label("window.start"), clock_label("window.end"), statistics).alias("document"),
    )


def report_country_counts(feed: DataFrame, align: str = BUCKET_END) -> DataFrame:
    return country_documents(rolling.country_windows(feed, align))


def report_state_topics(feed: DataFrame, us_states: DataFrame, align: str = BUCKET_END) -> DataFrame:
    return state_documents(rolling.state_windows(feed, us_states, align))


def report_top_topics(feed: DataFrame, align: str = BUCKET_END) -> DataFrame:
    return top_topic_documents(rolling.top_topic_windows(feed, align))


def country_corrections(tallies: DataFrame, lateness: str = "1 minute") -> DataFrame:
    """Windows and countries of the country report whose count missed late records.

    ``tallies`` are those of ``meetflow.streaming.late``, keyed by country.
    ``published_count`` leaves late records out, ``complete_count`` has them all.
    """
    hours_held = tallies.groupBy("hour_start", "country_name").agg(
        F.sum("record_count").alias("complete_count"),
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("record_count"))).alias("published_count"),
    )
    newest = tallies.agg(F.max("newest"))
    # an hour's rows lie in the windows that start from one hour after it, backwards
    starts = F.explode(F.sequence(F.col("hour_start") - hours(rolling.COUNTRY_WINDOW_HOURS - 2), F.col("hour_start") + hours(1), hours(1)))
    windows = (
        hours_held.select(starts.alias("window_start"), "country_name", "published_count", "complete_count")
        .groupBy("window_start", (F.col("window_start") + hours(rolling.COUNTRY_WINDOW_HOURS)).alias("window_end"), "country_name")
        .agg(F.sum("published_count").alias("published_count"), F.sum("complete_count").alias("complete_count"))
        .where("published_count != complete_count")
    )
    return windows.where(F.col("window_end") <= closed_before(newest.scalar(), BUCKET_END, lateness))


# ------------------------------------------------------------ latest published


def latest_closed_end(rows: DataFrame, length_hours: int, align: str = BUCKET_END, lateness: str = "1 minute",
                      entry: Column | None = None):
    """End (epoch microseconds) of the newest closed window that holds an entry, or None.

    ``rows`` are the report's input rows (``timestamp``); every row advances
    the closing time, while only rows where ``entry`` holds put data into a
    window. One narrow pass reduces the rows to one row per clock hour; the
    answer is a single timestamp brought back to the driver.
    """
    has_entry = (entry if entry is not None else F.lit(True)).alias("_entry")
    per_hour = rows.groupBy(hour_start("timestamp").alias("_h")).agg(
        F.max("timestamp").alias("_max"), F.max(has_entry).alias("_entry")
    )
    # one row per clock hour of the feed, so the whole-table maximum is cheap
    per_hour = per_hour.withColumn("_all_max", F.max("_max").over(Window.partitionBy()))
    bound = closed_before(F.col("_all_max"), align, lateness)
    first, last = (2, length_hours + 1) if align == BUCKET_END else (1, length_hours)
    # the latest hour boundary a window may end on, and the windows an hour reaches
    candidate = F.least(F.col("_h") + hours(last), F.date_trunc("hour", bound))
    feasible = F.col("_entry") & (candidate >= F.col("_h") + hours(first))
    # as epoch microseconds, so no local time zone touches the value on its way
    return per_hour.where(feasible).agg(F.unix_micros(F.max(candidate))).first()[0]


def _rows_of_window(feed: DataFrame, window_end_us: int, length_hours: int, align: str) -> DataFrame:
    """Feed rows that can fall in the window ending at ``window_end_us`` (epoch µs).

    The bounds fold to constants, so the time filter reaches the Parquet scan
    and only those hours of the feed are read.
    """
    end = F.timestamp_micros(F.lit(window_end_us))
    shift = 1 if align == BUCKET_END else 0
    lo, hi = end - hours(length_hours + shift), end - hours(shift)
    return feed.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


def _latest(feed: DataFrame, rows: DataFrame, render, length_hours: int, align: str, lateness: str,
            entry: Column | None = None) -> DataFrame:
    end = latest_closed_end(rows, length_hours, align, lateness, entry)
    if end is None:
        return render(feed).limit(0)
    docs = render(_rows_of_window(feed, end, length_hours, align))
    return docs.where(F.col("window_end") == F.timestamp_micros(F.lit(end)))


def _with_topics(rows: DataFrame) -> DataFrame:
    """Rows whose topic list is non-empty: the rows that advance a topic report."""
    return rows.where(F.size("topic_name") > 0)


def _names_a_topic() -> Column:
    return F.exists("topic_name", lambda t: t.isNotNull())


def latest_country_counts(feed: DataFrame, align: str = BUCKET_END, lateness: str = "1 minute") -> DataFrame:
    """The newest closed six-hour country-count document."""
    return _latest(feed, rolling.country_rows(feed), lambda f: report_country_counts(f, align),
                   rolling.COUNTRY_WINDOW_HOURS, align, lateness)


def latest_state_topics(feed: DataFrame, us_states: DataFrame, align: str = BUCKET_END,
                        lateness: str = "1 minute") -> DataFrame:
    """The newest closed three-hour topics-per-state document."""
    us = state_enrich(country_filter(feed, "us", country_col="group_country"), us_states, state_col="group_state")
    return _latest(feed, _with_topics(us), lambda f: report_state_topics(f, us_states, align),
                   rolling.STATE_WINDOW_HOURS, align, lateness, entry=_names_a_topic())


def latest_top_topics(feed: DataFrame, align: str = BUCKET_END, lateness: str = "1 minute") -> DataFrame:
    """The newest closed six-hour top-topic document."""
    named = feed.where(F.col("country_name").isNotNull())
    return _latest(feed, _with_topics(named), lambda f: report_top_topics(f, align),
                   rolling.TOPIC_WINDOW_HOURS, align, lateness, entry=_names_a_topic())
