"""Filters, the topic generator and the joins with the dimensions.

Dimension joins are inner equi-joins on exact, case-sensitive codes: a null,
upper-case, empty or unknown code matches nothing and the row drops. The
dimension side broadcasts behind a size check, so the feed is never shuffled
for enrichment and a hot country costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.sources.dimensions import bounded_broadcast, is_small


def country_filter(df: DataFrame, code: str = "us", country_col: str = "group.group_country") -> DataFrame:
    """Keep rows whose group country equals ``code`` exactly."""
    return df.where(F.col(country_col) == F.lit(code))


def country_enrich(df: DataFrame, countries: DataFrame, country_col: str = "group.group_country") -> DataFrame:
    """Attach ``country_code`` and ``country_name`` by the group's country code."""
    dim = bounded_broadcast(countries.select("country_code", "country_name"))
    return df.join(dim, F.col(country_col) == dim["country_code"], "inner")


def state_enrich(df: DataFrame, us_states: DataFrame, state_col: str = "group.group_state") -> DataFrame:
    """Attach ``state_name`` by the group's state code (call on US rows)."""
    dim = bounded_broadcast(us_states.select(F.col("code").alias("_state_code"), "state_name"))
    return df.join(dim, F.col(state_col) == dim["_state_code"], "inner").drop("_state_code")


def topic_explode(df: DataFrame, topics: str = "group.group_topics", alias: str = "topic") -> DataFrame:
    """One row per topic record of the group; no topics, no row.

    The new column holds the element's ``topic_name`` (null if the element's
    name is null).
    """
    exploded = df.withColumn("_topic_record", F.explode(F.col(topics)))
    return exploded.withColumn(alias, F.col("_topic_record").getField("topic_name")).drop("_topic_record")


def event_semi_join(events: DataFrame, ids: DataFrame, key: str = "event_id") -> DataFrame:
    """Keep ``events`` whose ``key`` occurs in ``ids``; each event at most once.

    The stored events are the smaller side. If their keys can be broadcast, ids that
    none of them has are dropped where they are read. The rest is reduced to
    distinct values before the join, so a hot id that repeats a million times in
    the feed becomes one row.
    """
    known = events.select(key).where(F.col(key).isNotNull())
    ids = ids.select(key).where(F.col(key).isNotNull())
    if is_small(known):
        ids = ids.join(F.broadcast(known), key, "left_semi")
    return events.join(ids.distinct(), key, "left_semi")


def latest_position(log: DataFrame) -> DataFrame:
    """The record with the greatest timestamp, then partition, then offset.

    Its place is found from these three narrow columns; only then are the other
    columns read, with filters that skip the rest of the log.
    """
    newest = log.agg(F.max(F.struct("timestamp", "partition", "offset")).alias("at")).select(
        F.unix_micros("at.timestamp").alias("micros"), "at.partition", "at.offset"
    ).first()
    if newest["offset"] is None:
        return log.limit(0)
    here = (F.col("partition") == newest["partition"]) & (F.col("offset") == newest["offset"])
    return log.where(here & (F.col("timestamp") == F.timestamp_micros(F.lit(newest["micros"])))).limit(1)
