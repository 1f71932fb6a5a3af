"""The long-running pipeline: one landed RSVP log feeding every report and view.

``start_pipeline`` starts, on a processing-time trigger:

1. landing of the raw log (each position once, unreadable records quarantined);
2. decoding and enriching of the landed log, once for all that follows;
3. the three rolling reports in long form and as JSON documents;
4. the five keyed views, upserted per micro-batch.

Each query has its own checkpoint below ``root``; restarting the program with
the same ``root`` resumes every query after its last committed micro-batch.

Run it as a module (or submit this file with ``spark-submit``)::

    python -m meetflow.streaming.pipeline --raw /landing/rsvp --countries /dims/country_codes \\
        --states /dims/us_states --root hdfs:///rsvp/pipeline --trigger "1 minute"
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meetflow import schemas, session
from meetflow.streaming import jobs
from meetflow.streaming.jobs import JobFolder
from meetflow.streaming.sources import log_stream


def start_pipeline(
    spark: SparkSession,
    raw_log: DataFrame,
    countries: DataFrame,
    us_states: DataFrame,
    root: str,
    trigger: str = "1 minute",
    documents: bool = True,
) -> list[StreamingQuery]:
    """Start landing, reports, documents and views; returns the running queries."""
    session.prepare(spark)
    folder = JobFolder(root)
    landed, feed = jobs.landed_log(spark, folder), jobs.enriched_feed(spark, folder)
    queries = [
        jobs.land_raw_log(raw_log, folder, available_now=False, processing_time=trigger),
        jobs.enrich_log(landed, countries, folder, jobs.FEED_COLUMNS, available_now=False, processing_time=trigger),
        jobs.country_report(feed, countries, folder, available_now=False, processing_time=trigger),
        jobs.state_report(feed, countries, us_states, folder, available_now=False, processing_time=trigger),
        jobs.top_topic_report(feed, countries, folder, available_now=False, processing_time=trigger),
        jobs.refresh_views(feed, countries, folder, available_now=False, processing_time=trigger),
    ]
    if documents:
        queries += jobs.report_documents(feed, countries, us_states, folder, available_now=False, processing_time=trigger)
    return queries


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the RSVP landing, report and view streams.")
    parser.add_argument("--raw", required=True, help="folder the raw log lands in (Parquet files)")
    parser.add_argument("--raw-glob", default=None, help="only read files whose name matches this glob")
    parser.add_argument("--countries", required=True, help="country dimension (Parquet)")
    parser.add_argument("--states", required=True, help="US state dimension (Parquet)")
    parser.add_argument("--root", required=True, help="shared folder for tables and checkpoints")
    parser.add_argument("--trigger", default="1 minute", help="micro-batch interval")
    parser.add_argument("--max-files-per-trigger", type=int, default=None, help="bound on new files per micro-batch")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("meetflow-pipeline")
        # streaming state on local disk rather than the JVM heap, checkpointed as changelogs
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )
    raw = log_stream(spark, args.raw, file_glob=args.raw_glob, max_files_per_trigger=args.max_files_per_trigger)
    countries = spark.read.schema(schemas.COUNTRIES).parquet(args.countries)
    states = spark.read.schema(schemas.US_STATES).parquet(args.states)
    start_pipeline(spark, raw, countries, states, args.root, args.trigger)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
