"""Parquet readers for the feed's tables.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers apply the fixed schema, so a scan reads only the columns a query keeps
and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meetflow import schemas

RECORDS = "rsvp_records"
RAW_LOG = "rsvp_raw"
COUNTRIES = "country_codes"
US_STATES = "us_states"
EVENT_SNAPSHOT = "event_snapshot"
REQUESTS = "lookup_requests"

_SCHEMAS: dict[str, T.StructType] = {
    RECORDS: schemas.RECORDS,
    RAW_LOG: schemas.RAW_LOG,
    COUNTRIES: schemas.COUNTRIES,
    US_STATES: schemas.US_STATES,
    EVENT_SNAPSHOT: schemas.EVENT_VIEW,
    REQUESTS: schemas.REQUESTS,
}


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over the cluster when a scan yields fewer splits than cores.

    A Parquet file is split by row group, so one large row group (or a single
    small file) is read by one task and everything up to the first shuffle runs
    single-threaded. Call this on the narrow projection right after the scan;
    a scan that already has enough splits, as any large input does, is
    returned unchanged.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (e.g. Spark Connect) keep the scan as is
        return df
    return df if splits >= target else df.repartition(target)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder with its fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The decoded feed: one row per log record, ``log_ts`` never null."""
    return read(spark, folder, RECORDS)


def raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log: ``(partition, offset, timestamp, batch_id, value)``."""
    return read(spark, folder, RAW_LOG)


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, COUNTRIES)


def us_states(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, US_STATES)


def event_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, EVENT_SNAPSHOT)


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for lookups: ``request_id``, ``route`` and ``argument``."""
    return read(spark, folder, REQUESTS)
