"""Approximate measures stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from meetflow.operators.feed import enriched_records, flat_records
from meetflow.plans import approx, rolling
from meetflow.sources import tables


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    records = tables.records(spark, sf0001)
    return (
        enriched_records(records, tables.countries(spark, sf0001)),
        flat_records(records),
        tables.us_states(spark, sf0001),
    )


def test_state_topic_cardinality_within_ten_percent(feeds):
    feed, flat, states = feeds
    est = approx.approx_state_topic_cardinality(flat, states)
    exact = rolling.rolling_state_topics(flat, states).select(
        "window_start", "state_name", F.size("topics").alias("exact")
    )
    joined = est.join(exact, ["window_start", "state_name"], "full_outer").collect()
    assert joined and all(r["exact"] is not None and r["topics_estimate"] is not None for r in joined)
    assert all(abs(r["topics_estimate"] - r["exact"]) <= 0.1 * r["exact"] for r in joined)


def test_distinct_events_within_ten_percent(feeds):
    feed, _, _ = feeds
    est = approx.approx_distinct_events_per_country(feed)
    rows = rolling.country_rows(feed).where("event_id IS NOT NULL")
    from meetflow.operators.windows import hourly, slide

    hourly_sets = hourly(rows, "timestamp", ["country_name"], [F.collect_set("event_id").alias("ids")], "bucket_end")
    exact = slide(hourly_sets, ["country_name"], [F.size(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("exact")], 6)
    exact = exact.select(F.col("window.start").alias("window_start"), "country_name", "exact")
    joined = est.join(exact, ["window_start", "country_name"], "full_outer").collect()
    assert joined and all(r["exact"] is not None and r["events_estimate"] is not None for r in joined)
    assert all(abs(r["events_estimate"] - r["exact"]) <= 0.1 * r["exact"] for r in joined)


def test_heavy_hitters(feeds):
    feed, _, _ = feeds
    got = {(r["country_name"], r["topic"]): r for r in approx.approx_top_topics_per_country(feed).collect()}
    rows = rolling.topic_rows(feed).where("topic IS NOT NULL")
    counts = rows.groupBy("country_name", "topic").count()
    totals = rows.groupBy("country_name").agg(F.count(F.lit(1)).alias("total"))
    for r in counts.join(totals, "country_name").collect():
        key, c, t = (r["country_name"], r["topic"]), r["count"], r["total"]
        if c >= 0.01 * t:
            assert key in got, key
        if key in got:
            assert c >= 0.009 * t
            assert abs(got[key]["count_estimate"] - c) <= 0.01 * c
            assert abs(got[key]["share"] - c / t) <= 0.01 * c / t
