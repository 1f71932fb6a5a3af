"""The five keyed views of the enriched feed.

Each view is what a keyed table holds after every enriched record has been
upserted into it, in any order and any split into batches:

* countries seen, keyed by ``country_name``;
* cities seen per country, keyed by ``(country_name, group_city)``;
* latest details per event, keyed by ``event_id``;
* latest group name per city and group, keyed by ``(group_city, group_id)``;
* events seen per group, keyed by ``(group_id, event_id)``.

Inputs are enriched-feed rows (see ``meetflow.operators.feed``): flat columns
plus ``country_name`` and the ordering columns ``timestamp`` and ``rsvp_id``.
Ids are written as decimal text, as the views store them. Null key parts skip.
Nothing is ever deleted, so a group that moved city stays under both cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.functions.text import epoch_ms_to_text
from meetflow.operators.latest import latest_per_key

# A later record overwrites an earlier one; ties on time go to the greater id.
UPSERT_ORDER = ["timestamp", "rsvp_id"]

EVENT_VALUES = ["event_name", "time", "topic_name", "group_name", "country_name", "group_city"]


def view_countries(feed: DataFrame) -> DataFrame:
    return feed.select("country_name").where(F.col("country_name").isNotNull()).distinct()


def view_cities(feed: DataFrame) -> DataFrame:
    return (
        feed.select("country_name", "group_city")
        .where(F.col("country_name").isNotNull() & F.col("group_city").isNotNull())
        .distinct()
    )


def event_view_latest(feed: DataFrame) -> DataFrame:
    """Latest raw values per event id, with the ordering columns kept."""
    return latest_per_key(feed, ["event_id"], UPSERT_ORDER, EVENT_VALUES)


def render_event_view(latest: DataFrame) -> DataFrame:
    """Format reduced event rows as the stored view (all text but the topics)."""
    return latest.select(
        "event_id",
        "event_name",
        epoch_ms_to_text("time").alias("event_time"),
        F.col("topic_name").alias("topics"),
        "group_name",
        "country_name",
        "group_city",
    )


def view_events(feed: DataFrame) -> DataFrame:
    return render_event_view(event_view_latest(feed))


def groups_keyed(feed: DataFrame) -> DataFrame:
    """Feed rows keyed for the groups view: ``group_id`` as decimal text."""
    return feed.select(
        "group_city",
        F.col("group_id").cast("string").alias("group_id"),
        "group_name",
        *UPSERT_ORDER,
    )


def view_groups(feed: DataFrame, keep_order: bool = False) -> DataFrame:
    latest = latest_per_key(groups_keyed(feed), ["group_city", "group_id"], UPSERT_ORDER, ["group_name"])
    return latest if keep_order else latest.drop(*UPSERT_ORDER)


def view_group_events(feed: DataFrame) -> DataFrame:
    return (
        feed.select(F.col("group_id").cast("string").alias("group_id"), "event_id")
        .where(F.col("group_id").isNotNull() & F.col("event_id").isNotNull())
        .distinct()
    )
