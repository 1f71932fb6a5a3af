"""Approximate measures that stay cheap for long windows and large feeds.

Distinct counts use mergeable HLL sketches: one sketch per hour and key, and
each sliding window unions the sketches of its hours, so an hour is sketched
once however many windows cover it. Heavy hitters use a frequent-items sketch
per country, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meetflow.operators.windows import BUCKET_END, hourly, slide, window_bounds
from meetflow.plans import rolling

# log2 of the HLL bucket count: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14

# Items a frequent-items sketch tracks per country. Counts are exact while a
# country has fewer distinct topics than this; beyond it, a count is off by at
# most 3.5 / 65536 of the country's mentions (about 0.005%), well inside 1% of
# any topic holding 0.9% or more of them.
TOP_ITEMS_TRACKED = 65536


def _window_estimate(rows: DataFrame, key: str, item: str, length_hours: int, align: str, alias: str) -> DataFrame:
    sketches = hourly(rows, "timestamp", [key], [F.hll_sketch_agg(item, HLL_LG_K).alias("_sk")], align)
    merged = slide(sketches, [key], [F.hll_union_agg("_sk").alias("_sk")], length_hours)
    return merged.select(*window_bounds(), key, F.hll_sketch_estimate("_sk").cast("double").alias(alias))


def approx_state_topic_cardinality(feed: DataFrame, us_states: DataFrame, align: str = BUCKET_END) -> DataFrame:
    """Estimated distinct topics per US state and three-hour window."""
    rows = rolling.state_topic_rows(feed, us_states).where(F.col("topic").isNotNull())
    return _window_estimate(rows, "state_name", "topic", rolling.STATE_WINDOW_HOURS, align, "topics_estimate")


def approx_distinct_events_per_country(feed: DataFrame, align: str = BUCKET_END) -> DataFrame:
    """Estimated distinct events with RSVPs per country and six-hour window."""
    rows = rolling.country_rows(feed).where(F.col("event_id").isNotNull())
    return _window_estimate(rows, "country_name", "event_id", rolling.COUNTRY_WINDOW_HOURS, align, "events_estimate")


def approx_top_topics_per_country(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Topics holding at least ``min_share`` of a country's mentions, with estimated counts.

    At most ``1 / min_share`` topics can pass, so the sketch reports that many
    candidates per country.
    """
    k = int(1 / min_share)
    rows = rolling.topic_rows(feed).where(F.col("topic").isNotNull())
    per_country = rows.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(topic, {k}, {TOP_ITEMS_TRACKED})").alias("_top"),
    )
    items = per_country.select("country_name", "_total", F.explode("_top").alias("_t"))
    est = F.col("_t").getField("count").cast("double")
    return items.where(est >= F.lit(min_share) * F.col("_total")).select(
        "country_name",
        F.col("_t").getField("item").alias("topic"),
        est.alias("count_estimate"),
        (est / F.col("_total")).alias("share"),
    )
