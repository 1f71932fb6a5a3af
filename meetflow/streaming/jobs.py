"""The streaming jobs: landing, enrichment, rolling reports and keyed views.

Every job is a function that starts a query and returns its
``StreamingQuery``; ``run_until_caught_up`` drives one to the end of the
available input. Each job keeps its checkpoint in ``<folder>/_checkpoints/<sink>``
and its tables in ``<folder>/<table>``, so a restart with the same folder
resumes after the last committed micro-batch and a replayed batch rewrites the
same rows.

Pipeline (mirroring a log broker feeding independent consumers)::

    raw log --land (each position once)--> landed log
    raw or landed log --decode+enrich (each position once)--> enriched table
    enriched table --> country, state and top-topic reports, five keyed views

Several jobs that run together share one enriched table, so each record is
decoded once; a job that runs alone may also take the raw or the landed log and
decode it itself. The reports need each log position exactly once before they
aggregate, so they read the enriched table or the landed log rather than
deduplicating in streaming state, which would either grow without bound or drop
records that are late but still countable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meetflow import schemas, session
from meetflow.operators import decode, headcount, views
from meetflow.operators.feed import ENRICHED_COLUMNS, enriched_log, enriched_records
from meetflow.operators.windows import BUCKET_END, EVENT_TIME
from meetflow.plans import rolling
from meetflow.streaming import folding, history, late, sinks
from meetflow.sources.tables import spread
from meetflow.streaming.sources import table_stream

LATENESS = "1 minute"

# Open epochs from which on a log or view folds its old ones.
FOLD_EVERY = 32

# An erased record leaves its position in the landed log, without a time.
NOT_ERASED = "timestamp is not null"

# The landed log: the raw log's position, time and payload, plus the validity flag.
LANDED_SCHEMA = T.StructType([f for f in schemas.RAW_LOG.fields if f.name != "batch_id"]).add("valid", T.BooleanType())

# The enriched table that reports and views share: one row per log position of a known country.
FEED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, rsvp_id bigint, event_id string, event_name string, time bigint, "
    "group_id bigint, group_country string, group_state string, group_city string, topic_name array<string>, "
    "group_name string, country_code string, country_name string"
)
FEED_COLUMNS = [field.split()[0] for field in FEED_SCHEMA.split(", ")]


@dataclass(frozen=True)
class JobFolder:
    """Where one deployment of the jobs keeps its tables and checkpoints."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/_checkpoints/{sink}"


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def _start_stateful(df: DataFrame, writer) -> StreamingQuery:
    """Start ``writer`` with stream-sized state partitions (see ``session.state_partitions``).

    Streams that only write their micro-batches start as they are and keep the
    session's shuffle partitions.
    """
    with session.stream_start_conf(df.sparkSession):
        return writer.start()


# -------------------------------------------------------------------- landing


def landing_sink(folder: JobFolder, fold_every: int = FOLD_EVERY, announced: bool = False, quarantine: bool = True) -> sinks.PositionLogSink:
    """The sink that lands raw log records in ``landed`` and flags unreadable ones.

    These are copied to ``quarantine`` too, unless that is turned off.
    """

    def flag(rows: DataFrame) -> DataFrame:
        return rows.withColumn("valid", decode.is_json_object(decode.payload_text("value")))

    return sinks.PositionLogSink(
        folder.table("landed"),
        transform=lambda batch: spread(batch).select("partition", "offset", "timestamp", "value"),
        derive=flag,
        quarantine=folder.table("quarantine") if quarantine else None,
        quarantine_when=lambda: ~F.col("valid"),
        fold_every=fold_every,
        announced=announced,
    )


def landed_epoch(spark: SparkSession, folder: JobFolder, epoch_id: int) -> DataFrame:
    """The records that one epoch added to the landed log, folded since or not, without erased ones."""
    return folding.read(spark, folder.table("landed"), epochs=[epoch_id]).drop(folding.EPOCH).where(NOT_ERASED)


def land_raw_log(
    log: DataFrame,
    folder: JobFolder,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land the raw log into ``landed``, each position once, flagging unreadable records.

    ``valid`` is true when the payload, read as UTF-8 with invalid bytes
    replaced, is one JSON object. Invalid records also go to ``quarantine``.
    """
    sink = landing_sink(folder)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", folder.checkpoint("landed"))
    return _trigger(writer, available_now, processing_time).start()


def landed_log(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """The landed log as a stream (one row per log position)."""
    return table_stream(spark, folder.table("landed"), LANDED_SCHEMA)


def copy_landed_log(spark: SparkSession, folder: JobFolder, table: str, processing_time: str | None = None) -> StreamingQuery:
    """Follow an announced landed log into ``table``, each record once, while old epochs are folded."""

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.where(NOT_ERASED).write.mode("overwrite").parquet(folding.epoch_path(folder.table(table), batch_id))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED_SCHEMA)
    writer = folding.follow(spark, folder.table("landed"), write, schema).option("checkpointLocation", folder.checkpoint(table))
    return _trigger(writer, True, processing_time).start()


def append_feed(log: DataFrame, folder: JobFolder, available_now: bool = True) -> StreamingQuery:
    """Append every landed feed line to ``raw`` unchanged, copies included.

    The file sink commits each micro-batch once, so a replay after a failure
    does not append it twice.
    """
    writer = (
        log.select("timestamp", "value")
        .writeStream.format("parquet")
        .option("path", folder.table("raw"))
        .option("checkpointLocation", folder.checkpoint("raw"))
        .outputMode("append")
    )
    return _trigger(writer, available_now, None).start()


# ----------------------------------------------------------------- enrichment


def enrich_log(
    log: DataFrame,
    countries: DataFrame,
    folder: JobFolder,
    columns: list[str] | None = None,
    table: str = "enriched",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode and enrich the log into ``table``, keyed by log position.

    Decoding happens before the position check, so only the narrow enriched
    rows are compared with what earlier batches wrote.
    """
    cols = columns or ENRICHED_COLUMNS

    def transform(batch: DataFrame) -> DataFrame:
        return enriched_log(batch, countries).select(*cols)

    sink = sinks.PositionLogSink(folder.table(table), transform=transform)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", folder.checkpoint(table))
    return _trigger(writer, available_now, processing_time).start()


def enriched_feed(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """The enriched table (written with ``FEED_COLUMNS``) as a stream."""
    return table_stream(spark, folder.table("enriched"), FEED_SCHEMA)


def _enriched(log: DataFrame, countries: DataFrame) -> DataFrame:
    """``log`` decoded and enriched, unless it is the enriched feed already."""
    return log if "country_name" in log.columns else enriched_log(log, countries)


# ------------------------------------------------------------------- reports


def _report(df: DataFrame, folder: JobFolder, name: str, available_now: bool,
            processing_time: str | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder.table(name))
        .option("checkpointLocation", folder.checkpoint(name))
        .outputMode("append")
    )
    return _start_stateful(df, _trigger(writer, available_now, processing_time))


def json_log(
    df: DataFrame,
    folder: JobFolder,
    name: str,
    value: str | None = None,
    kafka: dict | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each row as one unkeyed JSON record to a log.

    ``value`` names a column that already holds the JSON text; otherwise the
    whole row is encoded. With ``kafka`` (``{"servers": [...], "topic": ...}``)
    the records go to a Kafka topic, which needs the Spark Kafka connector;
    otherwise to text files ``<folder>/<name>``, one record per line, committed
    once per micro-batch.
    """
    records = df.select((F.col(value) if value else F.to_json(F.struct(*df.columns))).alias("value"))
    writer = records.writeStream.option("checkpointLocation", folder.checkpoint(name)).outputMode("append")
    if kafka:
        writer = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", ",".join(kafka["servers"]))
            .option("topic", kafka["topic"])
        )
    else:
        writer = writer.format("text").option("path", folder.table(name))
    return _start_stateful(df, _trigger(writer, available_now, processing_time))


def append_table(spark: SparkSession, folder: JobFolder, name: str, schema: T.StructType,
                 available_now: bool = True) -> StreamingQuery:
    """Append new rows of the table ``name`` to the log ``<name>_log``, each row once."""
    writer = (
        spark.readStream.schema(schema)
        .parquet(folder.table(name))
        .writeStream.format("parquet")
        .option("path", folder.table(f"{name}_log"))
        .option("checkpointLocation", folder.checkpoint(f"{name}_log"))
        .outputMode("append")
    )
    return _trigger(writer, available_now, None).start()


def hourly_country_log(log: DataFrame, countries: DataFrame, folder: JobFolder, available_now: bool = True,
                       kafka: dict | None = None) -> StreamingQuery:
    """The country report's first stage: closed hourly counts as JSON records.

    Each record is ``{"datetime_start", "datetime_end", "map_item": {country: n}}``.
    """
    from meetflow.functions.maps import entry_map
    from meetflow.functions.text import iso_millis

    hourly_counts = rolling.country_hourly(_enriched(log, countries), EVENT_TIME, LATENESS)
    records = hourly_counts.select(
        F.to_json(
            F.struct(
                iso_millis("bucket.start").alias("datetime_start"),
                iso_millis("bucket.end").alias("datetime_end"),
                entry_map("country_name", "rsvp_count").alias("map_item"),
            )
        ).alias("value")
    )
    return json_log(records, folder, "hourly_country_log", value="value", kafka=kafka, available_now=available_now)


def report_documents(
    log: DataFrame,
    countries: DataFrame,
    us_states: DataFrame,
    folder: JobFolder,
    available_now: bool = True,
    kafka_topics: dict | None = None,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """The three report documents, one JSON record per closed window, appended to logs.

    Gathering a window's entries is one more stateful aggregation keyed by the
    window, so each document is emitted once, when its window closes.
    ``kafka_topics`` maps ``country_counts``, ``state_topics`` and
    ``top_topics`` to ``{"servers", "topic"}``.
    """
    from meetflow.plans import reports

    feed = _enriched(log, countries)
    documents = {
        "country_counts": reports.country_documents(rolling.country_windows(feed, BUCKET_END, LATENESS)),
        "state_topics": reports.state_documents(
            rolling.state_windows(feed, us_states, BUCKET_END, LATENESS, any_state_advances=True)
        ),
        "top_topics": reports.top_topic_documents(rolling.top_topic_windows(feed, BUCKET_END, LATENESS)),
    }
    topics = kafka_topics or {}
    return [
        json_log(docs, folder, f"{name}_documents", value="document", kafka=topics.get(name),
                 available_now=available_now, processing_time=processing_time)
        for name, docs in documents.items()
    ]


def country_report(log: DataFrame, countries: DataFrame, folder: JobFolder, available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """RSVPs per country over six-hour windows, each window published once closed."""
    windows = rolling.rolling_country_counts(_enriched(log, countries), BUCKET_END, LATENESS)
    return _report(windows, folder, "country_counts", available_now, processing_time)


def state_report(
    log: DataFrame, countries: DataFrame, us_states: DataFrame, folder: JobFolder, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Distinct topics per US state over three-hour windows, published once closed.

    Every US record with topics advances the watermark, whether or not its
    state code is known.
    """
    windows = rolling.rolling_state_topics(
        _enriched(log, countries), us_states, BUCKET_END, LATENESS, any_state_advances=True
    )
    return _report(windows, folder, "state_topics", available_now, processing_time)


def top_topic_report(log: DataFrame, countries: DataFrame, folder: JobFolder, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Top topic per country over six-hour windows, published once closed.

    Hourly counts, six-hour sums and the top-1 run as three chained stateful
    aggregations in one query.
    """
    tops = rolling.top_topic_per_country(_enriched(log, countries), BUCKET_END, LATENESS)
    return _report(tops, folder, "top_topics", available_now, processing_time)


def hourly_log_report(log: DataFrame, folder: JobFolder, available_now: bool = True,
                      lateness: str = LATENESS) -> StreamingQuery:
    """Raw records per hour (not decoded), each hour published once closed.

    Hours go to ``hourly_records``. ``hourly_tallies`` tells which records came
    after their hour had closed (see ``meetflow.streaming.late``).
    """
    sink = late.HourlyTallySink(folder.table("hourly_tallies"), folder.table("hourly_records"), lateness=lateness)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", folder.checkpoint("hourly_records"))
    return _trigger(writer, available_now, None).start()


def country_tallies(log: DataFrame, countries: DataFrame, folder: JobFolder, available_now: bool = True,
                    lateness: str = LATENESS) -> StreamingQuery:
    """Records per landing batch, hour and country, late ones marked, in ``country_tallies``."""

    def named(batch: DataFrame) -> DataFrame:
        return enriched_log(batch, countries, extra=("batch_id",)).where("country_name is not null")

    sink = late.HourlyTallySink(folder.table("country_tallies"), keys=["country_name"], transform=named, lateness=lateness)
    writer = log.writeStream.foreachBatch(sink).option("checkpointLocation", folder.checkpoint("country_tallies"))
    return _trigger(writer, available_now, None).start()


# --------------------------------------------------------------------- views


VIEW_SINKS = {
    "view_countries": lambda t: sinks.DistinctSink(t, ["country_name"], FOLD_EVERY),
    "view_cities": lambda t: sinks.DistinctSink(t, ["country_name", "group_city"], FOLD_EVERY),
    "view_events": lambda t: sinks.UpsertSink(t, ["event_id"], views.UPSERT_ORDER, views.EVENT_VALUES, FOLD_EVERY),
    "view_groups": lambda t: sinks.UpsertSink(t, ["group_city", "group_id"], views.UPSERT_ORDER, ["group_name"], FOLD_EVERY),
    "view_group_events": lambda t: sinks.DistinctSink(t, ["group_id", "event_id"], FOLD_EVERY),
}


def view_sinks(folder: JobFolder, names=tuple(VIEW_SINKS)) -> dict:
    return {name: VIEW_SINKS[name](folder.table(name)) for name in names}


def view_rows(name: str, feed: DataFrame) -> DataFrame:
    """Enriched rows shaped for one view's sink (ids written as decimal text)."""
    if name == "view_groups":
        return views.groups_keyed(feed)
    if name == "view_group_events":
        return feed.select(F.col("group_id").cast("string").alias("group_id"), "event_id")
    return feed


def upsert_view(feed: DataFrame, folder: JobFolder, name: str, epoch_id: int = 0) -> DataFrame:
    """Upsert a batch of enriched rows into one view and return what readers see."""
    VIEW_SINKS[name](folder.table(name)).write(view_rows(name, feed), epoch_id)
    return read_view(feed.sparkSession, folder, name)


def refresh_views(
    log: DataFrame,
    countries: DataFrame,
    folder: JobFolder,
    names=tuple(VIEW_SINKS),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Upsert every micro-batch of the log into the keyed views.

    The batch is decoded and enriched once, kept in memory, and reduced into
    each view; upserts are by key, so copies of a record and replays of a batch
    change nothing.
    """
    targets = view_sinks(folder, names)

    def write(batch: DataFrame, epoch_id: int) -> None:
        feed = _enriched(batch, countries).persist()
        try:
            for name, sink in targets.items():
                sink.write(view_rows(name, feed), epoch_id)
        finally:
            feed.unpersist()

    writer = log.writeStream.foreachBatch(write).option("checkpointLocation", folder.checkpoint("views"))
    return _trigger(writer, available_now, processing_time).start()


def read_view(spark: SparkSession, folder: JobFolder, name: str) -> DataFrame:
    """What readers of a view see: the keyed reduction of every batch written."""
    sink = VIEW_SINKS[name](folder.table(name))
    rows = sink.read(spark)
    if name == "view_events":
        return views.render_event_view(rows)
    return rows


# ------------------------------------------------------------------- answers


def _answer_sink(folder: JobFolder) -> sinks.UpsertSink:
    return sinks.UpsertSink(folder.table("answers"), ["rsvp_id"], headcount.ANSWER_ORDER, [], FOLD_EVERY)


def current_answers(records: DataFrame, folder: JobFolder, available_now: bool = True) -> StreamingQuery:
    """Keep the current answer of every RSVP of the decoded feed in ``answers``."""
    sink = _answer_sink(folder)

    def write(batch: DataFrame, epoch_id: int) -> None:
        sink.write(headcount.answers(batch), epoch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", folder.checkpoint("answers"))
    return _trigger(writer, available_now, None).start()


def read_answers(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """The current answer of every RSVP, over all batches written."""
    return _answer_sink(folder).read(spark, keep_order=True)


def event_history(records: DataFrame, countries: DataFrame, folder: JobFolder, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Keep the history of event details of the decoded feed (see ``read_event_history``)."""
    sink = history.EventHistory(folder.table("event_history"), FOLD_EVERY)

    def write(batch: DataFrame, epoch_id: int) -> None:
        sink(enriched_records(batch, countries), epoch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", folder.checkpoint("event_history"))
    return _trigger(writer, available_now, processing_time).start()


def read_event_history(spark: SparkSession, folder: JobFolder) -> DataFrame:
    """Every run of equal details of each event, over all batches written."""
    return history.EventHistory(folder.table("event_history")).read(spark)
