"""Single-entry map merges agree with the long-form rolling results."""

from pyspark.sql import functions as F

from meetflow.functions.maps import merge_count_maps, merge_set_maps


def test_merge_count_maps_sums_by_key(spark):
    df = spark.createDataFrame([([{"b": 1}, {"a": 2}, {"b": 3}],)], "maps array<map<string,bigint>>")
    (row,) = df.select(merge_count_maps("maps").alias("m")).collect()
    assert row["m"] == [{"a": 2}, {"b": 4}]


def test_merge_set_maps_unions_by_key(spark):
    df = spark.createDataFrame([([{"CA": ["x", "y"]}, {"NY": ["z"]}, {"CA": ["y", "w"]}],)], "maps array<map<string,array<string>>>")
    (row,) = df.select(merge_set_maps("maps").alias("m")).collect()
    assert row["m"] == [{"CA": ["w", "x", "y"]}, {"NY": ["z"]}]


def test_merged_maps_equal_window_collect(spark, sf0001):
    from meetflow.plans import catalog

    merged = catalog.merge_count_maps_query(spark, sf0001)
    collected = catalog.window_collect(spark, sf0001).select(
        "window_start", F.transform("entries", lambda e: F.create_map(e["country_name"], e["rsvp_count"])).alias("statistics")
    )
    a = sorted((r["window_start"], [tuple(m.items()) for m in r["statistics"]]) for r in merged.collect())
    b = sorted((r["window_start"], [tuple(m.items()) for m in r["statistics"]]) for r in collected.collect())
    assert a == b


def test_merged_set_maps_equal_rolling_state_topics(spark, sf0001):
    from meetflow.plans import catalog

    merged = catalog.merge_set_maps_query(spark, sf0001)
    a = sorted((r["window_start"], k, tuple(v)) for r in merged.collect() for m in r["statistics"] for k, v in m.items())
    b = sorted((r["window_start"], r["state_name"], tuple(r["topics"])) for r in catalog.rolling_state_topics(spark, sf0001).collect())
    assert a == b
