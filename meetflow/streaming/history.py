"""The history of every event's details, which the event view overwrites.

An event's details at a moment are those of its record with the greatest
``rsvp_id`` at that time. ``<table>_states`` keeps the details that records gave; once
folded, one row per event and record time. ``<table>_changes`` keeps, for each event and
hour, the first state and those that differ from the one before; the newest revision of
an hour counts. A batch of records revises only the hours it touches, so late records
correct what was written, and neither their order nor a replay matters.

A reader joins the hours up. It compares the few changes of an event and never all
its records, however many mention it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from meetflow.functions.text import epoch_ms_to_text
from meetflow.operators.windows import hour_start
from meetflow.streaming import folding
from meetflow.streaming.sinks import UpsertSink, read_table

DETAILS = ["event_name", "event_time", "topics", "group_name", "country_name", "group_city"]
HOUR = ["hour_start", "event_id"]
ORDER = ["rsvp_id", *DETAILS]


def event_states(feed: DataFrame) -> DataFrame:
    """Enriched feed rows as an event's details at a record time."""
    return feed.where("event_id is not null").select(
        hour_start("timestamp").alias("hour_start"),
        "event_id",
        "timestamp",
        "rsvp_id",
        "event_name",
        epoch_ms_to_text("time").alias("event_time"),
        F.col("topic_name").alias("topics"),
        "group_name",
        "country_name",
        "group_city",
    )


def _changes(states: DataFrame, *keys: str) -> DataFrame:
    """The first state of each key, and those whose details differ from the one before."""
    order = Window.partitionBy(*keys).orderBy("timestamp")
    now = F.struct(*DETAILS)
    marked = states.withColumn("_first", F.row_number().over(order) == 1).withColumn("_before", F.lag(now).over(order))
    return marked.where(F.col("_first") | ~F.col("_before").eqNullSafe(now)).drop("_first", "_before")


def hour_changes(states: DataFrame) -> DataFrame:
    """The changes of each event and hour, from the greatest state of each record time.

    Both steps take rows dealt by hour and sorted by time, so the details are shuffled once.
    """
    order = Window.partitionBy(*HOUR).orderBy("timestamp", *[F.desc(c) for c in ORDER])
    above = F.lag("timestamp").over(order)
    greatest = states.withColumn("_above", above).where(~F.col("_above").eqNullSafe(F.col("timestamp"))).drop("_above")
    return _changes(greatest, *HOUR).drop("rsvp_id")


def _newest(changes: DataFrame) -> DataFrame:
    """The changes of each hour's newest revision."""
    newest = F.max("revision").over(Window.partitionBy("event_id", "hour_start"))
    return changes.withColumn("_newest", newest).where("revision = _newest").drop("_newest")


class EventHistory:
    """Keeps the history up to date; call it with enriched feed rows and their epoch.

    Epochs count from 0 without gaps, as those of ``foreachBatch`` do, and the last
    one may be replayed.
    """

    def __init__(self, table: str, fold_every: int | None = None):
        self.states = UpsertSink(f"{table}_states", [*HOUR, "timestamp"], ORDER, [], fold_every, reduce_batches=False)
        self.changes, self.fold_every = f"{table}_changes", fold_every

    def __call__(self, feed: DataFrame, epoch_id: int) -> None:
        spark = feed.sparkSession
        self.states.write(event_states(feed), epoch_id)
        touched = folding.read(spark, self.states.table, epochs=[epoch_id]).select(*HOUR).distinct()
        first, last = touched.agg(F.min("hour_start"), F.max("hour_start")).first()
        stored = read_table(spark, self.states.table).where(F.col("hour_start").between(first, last))
        changes = hour_changes(stored.join(touched, HOUR, "left_semi"))
        changes.withColumn("revision", F.lit(int(epoch_id))).write.mode("overwrite").parquet(folding.epoch_path(self.changes, epoch_id))
        folding.fold_if_due(spark, self.changes, self.fold_every, HOUR, _newest)

    def read(self, spark: SparkSession) -> DataFrame:
        """``event_id``, ``valid_from``, ``valid_to`` (null: still valid) and the details."""
        # dealt by event once, for the hours' revisions and for the event's runs
        runs = _changes(_newest(read_table(spark, self.changes).repartition("event_id")), "event_id")
        until = F.lead("timestamp").over(Window.partitionBy("event_id").orderBy("timestamp"))
        return runs.select("event_id", F.col("timestamp").alias("valid_from"), until.alias("valid_to"), *DETAILS)
