"""Refreshed reports equal reports computed anew."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meetflow.operators.feed import enriched_log
from meetflow.plans import jobs, rolling
from meetflow.sources import tables
from meetflow.streaming.refresh import RefreshedCounts
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_refreshed_activity_equals_a_full_run(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    refreshed = jobs.country_activity_refresh_job(spark, folder)
    log = tables.raw_log(spark, folder).dropDuplicates(["partition", "offset"])
    feed = enriched_log(log, tables.countries(spark, folder)).persist()
    window = ["window_start", "window_end", "country_name"]
    full = rolling.rolling_country_counts(feed).join(rolling.top_topic_per_country(feed), window, "left")
    assert_same_rows(spark_rows(refreshed), spark_rows(full.select(refreshed.columns)))
    feed.unpersist()


def test_a_refresh_rewrites_only_windows_with_new_records(spark):
    counts = RefreshedCounts(tempfile.mkdtemp(prefix="run-") + "/t", ["k"], 2, lambda rows: rows)

    def add(epoch, *hours):
        rows = [(dt.datetime(2024, 1, 1, h, 30), "a") for h in hours]
        counts(spark.createDataFrame(rows, "timestamp timestamp, k string"), epoch)

    def seen():
        return {r["window_start"].hour: r["total"] for r in counts.read(spark).collect()}

    add(0, 3, 3, 4, 9)
    assert seen() == {3: 2, 4: 3, 5: 1, 9: 1, 10: 1}
    add(1)  # a batch without records
    add(2, 3)  # a late record
    add(2, 3)  # and its replay
    assert seen() == {3: 3, 4: 4, 5: 1, 9: 1, 10: 1}
    windows = spark.read.parquet(counts.windows_sink.table).where(F.col("epoch") == 2)
    assert sorted(r["window_start"].hour for r in windows.collect()) == [3, 4]
