"""Rolling reports over the enriched feed, in long form.

Three families, each with an hourly stage and a sliding stage (see
``meetflow.operators.windows``):

* RSVP messages per country (six hours);
* distinct group topics per US state (three hours);
* topic mentions per country and topic, and the top topic per country (six hours).

Inputs are enriched-feed rows (``timestamp``, ``country_name``, ``topic_name``,
``group_country``, ``group_state``, ...). Every function works on batch and on
streaming input; on a stream pass ``lateness`` so the stages carry a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.operators.enrich import country_filter, state_enrich
from meetflow.operators.windows import (
    BUCKET_END,
    EVENT_TIME,
    bucket_bounds,
    hourly,
    slide,
    top_by_count,
    window_bounds,
)

COUNTRY_WINDOW_HOURS = 6
STATE_WINDOW_HOURS = 3
TOPIC_WINDOW_HOURS = 6


# ---------------------------------------------------------------- row sources


def country_rows(feed: DataFrame) -> DataFrame:
    """Rows counted by the country report: a known country with a name."""
    return feed.where(F.col("country_name").isNotNull()).select("timestamp", "country_name", "event_id")


def topic_rows(feed: DataFrame) -> DataFrame:
    """One row per topic record of a named-country row (``topic`` may be null).

    Null names are kept here so that they still advance a stream's watermark;
    the aggregations drop them.
    """
    named = feed.where(F.col("country_name").isNotNull())
    # Spark would look for empty lists in a plain column first, and parse each payload once more for it
    topics = F.coalesce("topic_name", F.array())
    return named.select("timestamp", "country_name", F.explode(topics).alias("topic"))


def us_topic_rows(feed: DataFrame, code: str = "us") -> DataFrame:
    """One row per topic record of a US row (``topic`` may be null), with its state code."""
    us = country_filter(feed, code, country_col="group_country")
    # a null state would be filtered out below the watermark; no code is empty
    state = F.coalesce("group_state", F.lit("")).alias("group_state")
    return us.select("timestamp", state, F.explode("topic_name").alias("topic"))


def name_states(rows: DataFrame, us_states: DataFrame) -> DataFrame:
    """Attach ``state_name``; rows whose state code is unknown drop."""
    return state_enrich(rows, us_states, state_col="group_state").drop("group_state")


def state_topic_rows(feed: DataFrame, us_states: DataFrame, code: str = "us") -> DataFrame:
    """One row per topic record of a US row with a known state (``topic`` may be null).

    The state is looked up once per record, before the topics are exploded.
    """
    us = country_filter(feed, code, country_col="group_country").select("timestamp", "group_state", "topic_name")
    return name_states(us, us_states).select("timestamp", "state_name", F.explode("topic_name").alias("topic"))


# ------------------------------------------------------------ country counts


def country_hourly(feed: DataFrame, align: str = EVENT_TIME, lateness: str | None = None) -> DataFrame:
    return hourly(country_rows(feed), "timestamp", ["country_name"], [F.count(F.lit(1)).alias("rsvp_count")], align, lateness)


def hourly_country_counts(feed: DataFrame) -> DataFrame:
    """RSVP messages per UTC hour and country name."""
    return country_hourly(feed).select(*bucket_bounds(EVENT_TIME), "country_name", "rsvp_count")


def country_windows(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None,
                    length_hours: int = COUNTRY_WINDOW_HOURS) -> DataFrame:
    """``window`` struct, country name and RSVP count per sliding window."""
    return slide(
        country_hourly(feed, align, lateness), ["country_name"], [F.sum("rsvp_count").alias("rsvp_count")], length_hours
    )


def rolling_country_counts(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None) -> DataFrame:
    """RSVP messages per country over six-hour windows sliding by one hour."""
    return country_windows(feed, align, lateness).select(*window_bounds(), "country_name", "rsvp_count")


def window_collect(feed: DataFrame, align: str = BUCKET_END) -> DataFrame:
    """Each window's per-country counts gathered into one sorted list of entries.

    The list per window is bounded by the number of countries.
    """
    per_window = country_windows(feed, align).groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct("country_name", "rsvp_count"))).alias("entries")
    )
    return per_window.select(*window_bounds(), "entries")


# --------------------------------------------------------------- state topics


def state_hourly(feed: DataFrame, us_states: DataFrame, align: str = EVENT_TIME, lateness: str | None = None,
                 any_state_advances: bool = False) -> DataFrame:
    """Distinct topics per hourly bucket and state.

    On a stream, ``any_state_advances`` lets US rows with an unknown state code
    advance the watermark too (they still add no topics).
    """
    if any_state_advances:
        rows, then = us_topic_rows(feed), (lambda d: name_states(d, us_states))
    else:
        rows, then = state_topic_rows(feed, us_states), None
    return hourly(
        rows,
        "timestamp",
        ["state_name"],
        [F.collect_set("topic").alias("topics")],
        align,
        lateness,
        then=then,
    ).where(F.size("topics") > 0)


def hourly_state_topics(feed: DataFrame, us_states: DataFrame) -> DataFrame:
    """Distinct topics per UTC hour and US state, ascending by code point."""
    return state_hourly(feed, us_states).select(
        *bucket_bounds(EVENT_TIME), "state_name", F.array_sort("topics").alias("topics")
    )


def state_windows(feed: DataFrame, us_states: DataFrame, align: str = BUCKET_END, lateness: str | None = None,
                  length_hours: int = STATE_WINDOW_HOURS, any_state_advances: bool = False) -> DataFrame:
    """``window`` struct, state name and its distinct topics per sliding window.

    The sliding stage unions the hourly sets, so each hour's topics are
    shuffled once per window rather than once per mention.
    """
    return slide(
        state_hourly(feed, us_states, align, lateness, any_state_advances),
        ["state_name"],
        [F.array_sort(F.array_distinct(F.flatten(F.collect_list("topics")))).alias("topics")],
        length_hours,
    )


def rolling_state_topics(feed: DataFrame, us_states: DataFrame, align: str = BUCKET_END,
                         lateness: str | None = None, any_state_advances: bool = False) -> DataFrame:
    return state_windows(feed, us_states, align, lateness, any_state_advances=any_state_advances).select(
        *window_bounds(), "state_name", "topics"
    )


# --------------------------------------------------------------- topic counts


def topic_hourly(feed: DataFrame, align: str = EVENT_TIME, lateness: str | None = None) -> DataFrame:
    return hourly(
        topic_rows(feed),
        "timestamp",
        ["country_name", "topic"],
        [F.count("topic").alias("topic_count")],
        align,
        lateness,
    ).where("topic_count > 0")


def hourly_topic_counts(feed: DataFrame) -> DataFrame:
    """Topic mentions per UTC hour, country name and topic."""
    return topic_hourly(feed).select(*bucket_bounds(EVENT_TIME), "country_name", "topic", "topic_count")


def topic_windows(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None,
                  length_hours: int = TOPIC_WINDOW_HOURS) -> DataFrame:
    return slide(
        topic_hourly(feed, align, lateness), ["country_name", "topic"], [F.sum("topic_count").alias("topic_sum")], length_hours
    )


def rolling_topic_counts(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None) -> DataFrame:
    return topic_windows(feed, align, lateness).select(*window_bounds(), "country_name", "topic", "topic_sum")


def top_topic_windows(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None) -> DataFrame:
    """``window`` struct, country name, its top topic and that topic's count."""
    sums = topic_windows(feed, align, lateness).withColumnRenamed("topic_sum", "topic_count")
    return top_by_count(sums, ["window", "country_name"], "topic_count", "topic")


def top_topic_per_country(feed: DataFrame, align: str = BUCKET_END, lateness: str | None = None) -> DataFrame:
    """Most mentioned topic per country and window; ties go to the greatest name."""
    return top_topic_windows(feed, align, lateness).select(*window_bounds(), "country_name", "topic", "topic_count")
