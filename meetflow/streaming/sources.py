"""Streaming readers for the raw log and for tables the jobs land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meetflow import schemas
from meetflow.streaming.sinks import EPOCH


def log_stream(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: T.StructType = schemas.RAW_LOG,
) -> DataFrame:
    """The raw log as a stream, from its earliest file onward.

    ``path`` is the landing folder; ``file_glob`` keeps only matching file
    names (e.g. ``rsvp_raw.parquet`` in a folder shared with other tables).
    Offsets are the files seen, so a restart resumes after the last committed
    micro-batch and a first run starts from the earliest file.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
    except Exception:
        return False


def dataset_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Table ``name`` of a dataset folder as a file stream.

    A table stored as a folder of part files (``<folder>/<name>.parquet/``) is
    streamed file by file; a table stored as one file is picked out of the
    dataset folder by its name.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return log_stream(spark, path, max_files_per_trigger=max_files_per_trigger, schema=schema)
    return log_stream(spark, folder, file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger,
                      schema=schema)


def kafka_log_stream(spark: SparkSession, servers: list[str], topic: str, starting: str = "earliest") -> DataFrame:
    """The raw log from a Kafka topic: ``partition, offset, timestamp, value``.

    Needs the Spark Kafka connector on the classpath.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", ",".join(servers))
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select("partition", "offset", "timestamp", "value")
    )


def table_stream(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """A table written by an epoch sink, read as a stream of its new files."""
    return spark.readStream.schema(schema).parquet(f"{table}/{EPOCH}=*")
