"""Read queries over the stored views, and change tracking of the event table.

Lookups take a view's table and their keys as DataFrames, so a thousand requests
cost one Spark job, and an unknown key simply gives no row. Few keys become a filter
that reaches the view's files, which are sorted by key and carry Bloom filters once
they are folded. More keys are joined, and adaptive execution picks the kind of join
from the size they turn out to have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.schemas import EVENT_VIEW_COLUMNS

# Requested keys up to this many become a filter.
MAX_FILTER_KEYS = 1_000


def _lookup(view: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``view`` for the requested ``keys`` (null keys ask for nothing)."""
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    few = [r[0] for r in wanted.limit(MAX_FILTER_KEYS + 1).collect()]
    if len(few) <= MAX_FILTER_KEYS:
        return view.where(F.col(key).isin(few))
    return view.join(wanted, key, "left_semi")


def lookup_cities(cities: DataFrame, country_names: DataFrame) -> DataFrame:
    """Cities seen in the countries named in ``country_names``, by city.

    Countries are asked for by their full name; asking by code matches nothing.
    """
    return _lookup(cities, country_names, "country_name").orderBy("country_name", "group_city")


def lookup_event(events: DataFrame, keys: DataFrame) -> DataFrame:
    """Event details for each requested ``event_id`` present in the event view."""
    return _lookup(events, keys, "event_id")


def lookup_city_groups(groups: DataFrame, cities: DataFrame) -> DataFrame:
    """Groups of each requested ``group_city``, by city then group id as text."""
    return _lookup(groups, cities, "group_city").orderBy("group_city", "group_id")


def busiest_group(feed: DataFrame) -> DataFrame:
    """The group id (as text) with the most rows; ties go to the smallest text."""
    counts = (
        feed.where(F.col("group_id").isNotNull())
        .groupBy(F.col("group_id").cast("string").alias("group_id"))
        .count()
    )
    return counts.orderBy(F.desc("count"), F.asc("group_id")).limit(1).select("group_id")


def lookup_group_events(group_events: DataFrame, events: DataFrame, groups: DataFrame) -> DataFrame:
    """Full event-view details of every event seen for the requested groups.

    An event later seen under another group shows that later record's details.
    """
    return _lookup(events, _lookup(group_events, groups, "group_id"), "event_id")


def event_view_changes(snapshot: DataFrame, feed_view: DataFrame) -> DataFrame:
    """What an upsert of ``feed_view`` would do to each event id of either table.

    ``insert``: feed only; ``keep``: snapshot only; ``same``: both, with equal
    values (null equals null, arrays element by element); else ``update``.
    """
    value_cols = [c for c in EVENT_VIEW_COLUMNS if c != "event_id"]
    old = snapshot.select("event_id", F.struct(*value_cols).alias("_old"), F.lit(True).alias("_in_old"))
    new = feed_view.select("event_id", F.struct(*value_cols).alias("_new"), F.lit(True).alias("_in_new"))
    both = old.join(new, "event_id", "full_outer")
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col("_old").getField(c).eqNullSafe(F.col("_new").getField(c))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "keep")
        .when(same, "same")
        .otherwise("update")
    )
    return both.select("event_id", change.alias("change"))


def merge_event_view(snapshot: DataFrame, feed_view: DataFrame) -> DataFrame:
    """The event table after upserting ``feed_view`` into ``snapshot``.

    Feed events replace their snapshot rows whole (nulls included); snapshot
    rows the feed does not touch stay unchanged. Applying the merge to its own
    result changes nothing.
    """
    old = snapshot.select("event_id", F.struct(*EVENT_VIEW_COLUMNS).alias("_old"))
    new = feed_view.select("event_id", F.struct(*EVENT_VIEW_COLUMNS).alias("_new"))
    return old.join(new, "event_id", "full_outer").select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def group_city_moves(feed: DataFrame) -> DataFrame:
    """Groups listed under more than one city, with their cities ascending."""
    pairs = (
        feed.select(F.col("group_id").cast("string").alias("group_id"), "group_city")
        .where(F.col("group_id").isNotNull() & F.col("group_city").isNotNull())
        .distinct()
    )
    per_group = pairs.groupBy("group_id").agg(
        F.sort_array(F.collect_list("group_city")).alias("cities"), F.count(F.lit(1)).alias("city_count")
    )
    return per_group.where(F.col("city_count") >= 2)
