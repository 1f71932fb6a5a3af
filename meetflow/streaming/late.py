"""Hourly counts with allowed lateness, for a log delivered in landing batches.

A record of landing batch ``b`` is late if its hour had already closed: if the
hour ends at or before the greatest record time of all earlier batches, less the
allowed lateness. Late records are counted apart and never change an hour that
was published.

``HourlyTallySink`` applies this rule in ``foreachBatch``. A micro-batch may hold
any number of whole landing batches, in ascending order: its records are first
reduced to one tally for each landing batch, hour and key, and the rule needs
nothing else. Each epoch leaves a snapshot for the next one: the hours that are
still open and the greatest record time so far. An epoch reads the snapshot before
it and its own tallies, however long the stream has run; a restart goes on from the
last snapshot, and a replayed epoch rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import Window

from meetflow.operators.windows import hour_start, hours
from meetflow.sources.dimensions import bounded_broadcast
from meetflow.streaming.sinks import epoch_path

# Landing batches in one micro-batch up to which their closing times are broadcast.
MAX_BATCHES_BROADCAST = 1_000_000


def tally(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Records of each landing batch, hour and key, each log position once."""
    records = log.select("partition", "offset", "timestamp", "batch_id", *keys).dropDuplicates(["partition", "offset"])
    return records.groupBy("batch_id", hour_start("timestamp").alias("hour_start"), *keys).agg(
        F.count(F.lit(1)).alias("record_count"), F.max("timestamp").alias("_newest")
    )


def mark_late(tallies: DataFrame, newest_before: Column, lateness: str) -> DataFrame:
    """Add ``late``, and ``newest``: the greatest record time up to each batch.

    ``newest_before`` is the greatest record time of all batches before these, or
    null. The running maximum orders one row for each landing batch.
    """
    per_batch = tallies.groupBy("batch_id").agg(F.max("_newest").alias("_newest"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_id",
        F.greatest(newest_before, F.max("_newest").over(earlier)).alias("_before"),
        F.greatest(newest_before, F.max("_newest").over(earlier), "_newest").alias("newest"),
    )
    closed = F.col("hour_start") + hours(1) <= F.col("_before") - F.expr(f"INTERVAL {lateness}")
    return (
        tallies.drop("_newest")
        .join(bounded_broadcast(marks, MAX_BATCHES_BROADCAST), "batch_id")
        .withColumn("late", F.coalesce(closed, F.lit(False)))
        .drop("_before")
    )


class HourlyTallySink:
    """Keep tallies in ``table`` and append each hour to ``published`` once it closes.

    ``transform`` turns log rows into the rows to count (with ``keys``). Without
    ``published`` only the tallies are kept. Snapshots lie beside the table, in
    ``<table>.open``; only the newest one is needed.
    """

    def __init__(
        self,
        table: str,
        published: str | None = None,
        keys: Sequence[str] = (),
        transform: Callable[[DataFrame], DataFrame] | None = None,
        lateness: str = "1 minute",
    ):
        self.table, self.published, self.keys = table, published, list(keys)
        self.transform, self.lateness = transform, lateness

    def _snapshot(self, epoch_id: int) -> str:
        return epoch_path(f"{self.table}.open", epoch_id)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        earlier = spark.read.parquet(self._snapshot(epoch_id - 1)) if epoch_id else None
        before = _newest(earlier) if earlier is not None else None
        tallies = tally(self.transform(batch) if self.transform else batch, self.keys).persist()
        try:
            marked = mark_late(tallies, _time(before), self.lateness)
            marked.write.mode("overwrite").parquet(epoch_path(self.table, epoch_id))
        finally:
            tallies.unpersist()
        written = spark.read.schema(marked.schema).parquet(epoch_path(self.table, epoch_id))
        after = _newest(written)
        self._close_hours(spark, earlier, written, _time(before if after is None else after), epoch_id)

    def _close_hours(self, spark: SparkSession, earlier: DataFrame | None, written: DataFrame, newest: Column, epoch_id: int) -> None:
        """Publish the hours that ``newest`` closes and carry the others on."""
        hour = ["hour_start", *self.keys]
        counts = written.where("not late").select(*hour, "record_count")
        if earlier is not None:
            counts = counts.unionByName(earlier.where("hour_start is not null").select(*hour, "record_count"))
        end = F.col("hour_start") + hours(1)
        closes = F.coalesce(end <= newest - F.expr(f"INTERVAL {self.lateness}"), F.lit(False))
        # the row without an hour keeps the record time when no hour is open
        clock = spark.range(1).select(newest.alias("newest"))
        carried = counts.limit(0)
        if self.published:
            hourly = counts.groupBy(*hour).agg(F.sum("record_count").alias("record_count"))
            closed = hourly.where(closes).select("hour_start", end.alias("hour_end"), *self.keys, "record_count")
            closed.write.mode("overwrite").parquet(epoch_path(self.published, epoch_id))
            carried = hourly.where(~closes)
        carried = carried.unionByName(clock, allowMissingColumns=True)
        carried.coalesce(1).write.mode("overwrite").parquet(self._snapshot(epoch_id))


def _newest(rows: DataFrame) -> int | None:
    """Greatest record time in epoch microseconds, or None."""
    return rows.agg(F.unix_micros(F.max("newest"))).first()[0]


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def dropped_as_late(tallies: DataFrame) -> DataFrame:
    """Late records of each landing batch that has any."""
    return tallies.where("late").groupBy("batch_id").agg(F.sum("record_count").alias("dropped"))
