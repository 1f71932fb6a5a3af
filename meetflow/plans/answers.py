"""Answer lookup requests from the stored views, one JSON document per request.

A request names a route and an argument:

* ``list_of_countries``: every country seen; the argument is ignored;
* ``cities_in_country``: the cities of a country, by its full name;
* ``list_of_groups_by_city``: the groups of a city;
* ``get_event``: the details of one event, by its id;
* ``events_by_group``: the details of every event seen for a group, by its id.

Requests are answered together. Each different question is looked up once, by
joins with the views, and its document goes to every request that asks it. An
answer is an array ordered by its key, empty if nothing matches; ``get_event``
gives an object, or null for an unknown event. An unknown route gives null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from meetflow.schemas import EVENT_VIEW_COLUMNS
from meetflow.sources.dimensions import bounded_broadcast

COUNTRIES, CITIES, GROUPS, EVENT, GROUP_EVENTS = (
    "list_of_countries",
    "cities_in_country",
    "list_of_groups_by_city",
    "get_event",
    "events_by_group",
)
LISTS = [COUNTRIES, CITIES, GROUPS, GROUP_EVENTS]


def _json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def answer_requests(requests: DataFrame, views: Mapping[str, DataFrame]) -> DataFrame:
    """``request_id``, ``route``, ``argument`` and ``document`` of every request.

    ``views`` holds the five keyed views by name.
    """
    asked = F.when(F.col("route") == COUNTRIES, "").otherwise(F.col("argument"))
    questions = requests.select("route", asked.alias("asked")).where("asked is not null").distinct()

    def of(route: str, key: str) -> DataFrame:
        wanted = questions.where(F.col("route") == route).select(F.col("asked").alias(key))
        return bounded_broadcast(wanted)

    def items(route: str, rows: DataFrame, key: Column, order: str, item: Column) -> DataFrame:
        return rows.select(F.lit(route).alias("route"), key.alias("asked"), F.col(order).alias("at"), item.alias("item"))

    events = views["view_events"].select("event_id", _json(*EVENT_VIEW_COLUMNS).alias("event"))
    of_groups = views["view_group_events"].join(of(GROUP_EVENTS, "group_id"), "group_id")
    cities = views["view_cities"].join(of(CITIES, "country_name"), "country_name")
    groups = views["view_groups"].join(of(GROUPS, "group_city"), "group_city")
    found = [
        items(COUNTRIES, views["view_countries"], F.lit(""), "country_name", _json("country_name")),
        items(CITIES, cities, F.col("country_name"), "group_city", _json("country_name", "group_city")),
        items(GROUPS, groups, F.col("group_city"), "group_id", _json("group_city", "group_id", "group_name")),
        items(EVENT, events.join(of(EVENT, "event_id"), "event_id"), F.col("event_id"), "event_id", F.col("event")),
        items(GROUP_EVENTS, of_groups.join(events, "event_id"), F.col("group_id"), "event_id", F.col("event")),
    ]
    every = found[0]
    for rows in found[1:]:
        every = every.unionByName(rows)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("at", "item"))), lambda e: e["item"])
    documents = every.groupBy("route", "asked").agg(F.array_join(listed, ",").alias("_found"))
    answered = requests.withColumn("asked", asked).join(documents, ["route", "asked"], "left")
    array = F.concat(F.lit("["), F.coalesce("_found", F.lit("")), F.lit("]"))
    document = F.when(F.col("route").isin(LISTS), array).when(F.col("route") == EVENT, F.col("_found"))
    return answered.select("request_id", "route", "argument", document.alias("document"))
