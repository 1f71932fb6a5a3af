"""Rolling reports that are refreshed with new records instead of computed anew.

A report keeps two tables. ``<table>_hours`` holds what each epoch of new records
adds to an hour and key; sums over the epochs give the hour. ``<table>_windows``
holds the sliding windows, and the newest refresh of a window counts. A refresh adds
up only the windows that hold an hour with new records, late ones included, from the
stored hours: no earlier record is read again.

Windows are labelled like those of ``meetflow.operators.windows`` with ``BUCKET_END``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from meetflow.operators.windows import hour_start, hours, top_by_count
from meetflow.plans import rolling
from meetflow.sources.dimensions import bounded_broadcast
from meetflow.streaming import folding
from meetflow.streaming.sinks import UpsertSink


class RefreshedCounts:
    """Counts of rows by ``keys`` over windows of ``length_hours``, sliding by one hour.

    ``rows`` turns feed rows into the rows to count: ``timestamp`` and the keys, which
    are not null. Call it with each batch of new records and its epoch (from 0, without
    gaps), also as a ``foreachBatch`` function. The last epoch may be replayed.
    """

    def __init__(self, table: str, keys: Sequence[str], length_hours: int, rows: Callable[[DataFrame], DataFrame], fold_every: int | None = None):
        self.hours_table, self.keys, self.length, self.rows = f"{table}_hours", list(keys), length_hours, rows
        self.fold_every = fold_every
        self.windows_sink = UpsertSink(f"{table}_windows", ["window_start", *keys], ["refreshed"], ["total"], fold_every)

    def _sum(self, tallies: DataFrame) -> DataFrame:
        return tallies.groupBy("hour_start", *self.keys).agg(F.sum("n").alias("n"))

    def _windows(self, of_hours: DataFrame) -> DataFrame:
        """Each hour once for every window that holds it."""
        latest = F.col("hour_start") + hours(1)
        starts = F.sequence(latest - hours(self.length - 1), latest, hours(1))
        return of_hours.withColumn("window_start", F.explode(starts))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        target = folding.epoch_path(self.hours_table, epoch_id)
        new = self.rows(batch).groupBy(hour_start("timestamp").alias("hour_start"), *self.keys).agg(F.count(F.lit(1)).alias("n"))
        new.write.mode("overwrite").parquet(target)
        touched = spark.read.schema(new.schema).parquet(target).select("hour_start").distinct()
        first, last = touched.agg(F.min("hour_start") - hours(self.length - 1), F.max("hour_start") + hours(self.length - 1)).first()
        stored = folding.read(spark, self.hours_table).where(F.col("hour_start").between(first, last))
        stale = self._windows(touched).select("window_start").distinct()
        windows = self._windows(self._sum(stored)).join(bounded_broadcast(stale), "window_start", "left_semi")
        totals = windows.groupBy("window_start", *self.keys).agg(F.sum("n").alias("total"))
        self.windows_sink.write(totals.withColumn("refreshed", F.lit(int(epoch_id))), epoch_id)
        folding.fold_if_due(spark, self.hours_table, self.fold_every, ["hour_start", *self.keys], self._sum)

    def read(self, spark: SparkSession) -> DataFrame:
        """``(window_start, window_end, *keys, total)`` as of the last refresh."""
        end = (F.col("window_start") + hours(self.length)).alias("window_end")
        return self.windows_sink.read(spark).select("window_start", end, *self.keys, "total")


class CountryActivity:
    """RSVPs and the most mentioned topic of each country, over refreshed windows."""

    def __init__(self, root: str, fold_every: int | None = None):
        self.rsvps = RefreshedCounts(f"{root}/rsvps", ["country_name"], rolling.COUNTRY_WINDOW_HOURS, rolling.country_rows, fold_every)
        self.topics = RefreshedCounts(
            f"{root}/topics",
            ["country_name", "topic"],
            rolling.TOPIC_WINDOW_HOURS,
            lambda feed: rolling.topic_rows(feed).where("topic is not null"),
            fold_every,
        )

    def __call__(self, feed: DataFrame, epoch_id: int) -> None:
        """Add enriched feed rows that no earlier epoch held."""
        rows = feed.select("timestamp", "country_name", "event_id", "topic_name").persist()
        try:
            self.rsvps(rows, epoch_id)
            self.topics(rows, epoch_id)
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        window = ["window_start", "window_end", "country_name"]
        tops = top_by_count(self.topics.read(spark).withColumnRenamed("total", "topic_count"), window, "topic_count", "topic")
        return self.rsvps.read(spark).withColumnRenamed("total", "rsvp_count").join(tops, window, "left")
