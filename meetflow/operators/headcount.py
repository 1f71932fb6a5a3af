"""Expected people per event, from the current answer to every RSVP.

An RSVP is answered again when its member changes their mind; the latest answer
counts, also when it names another event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Answers compare by these columns in turn, nulls lowest; the greatest is current.
ANSWER_ORDER = ["log_ts", "mtime", "event_id", "response", "guests"]


def answers(records: DataFrame) -> DataFrame:
    """``rsvp_id`` and the columns of ``ANSWER_ORDER`` of each feed record."""
    return records.select("rsvp_id", "log_ts", "mtime", "event.event_id", "response", "guests")


def event_headcounts(current: DataFrame) -> DataFrame:
    """People attending each event: those who said yes, and their guests."""
    yes = F.col("response") == "yes"
    counted = current.where("event_id is not null").groupBy("event_id").agg(
        F.count(F.when(yes, 1)).alias("attending"),
        F.count(F.when(F.col("response") == "no", 1)).alias("declined"),
        F.coalesce(F.sum(F.when(yes, F.col("guests"))), F.lit(0)).cast("long").alias("guests"),
    )
    return counted.withColumn("headcount", F.col("attending") + F.col("guests"))
