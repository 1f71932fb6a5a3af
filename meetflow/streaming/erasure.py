"""Erase members from a stored log that holds their names and photos.

The log is one that ``PositionLogSink`` writes and folds. Erasing looks once for the
records to erase, folds the open epochs without them, and writes a clean copy of each
older run that holds any; other runs stay as they are. An erased record leaves its
position behind, without time or payload, so the landing still knows it and never lands
it again.

Old files hold the erased records until they are deleted: ``folding.retired`` names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from meetflow.operators import decode
from meetflow.streaming import folding
from meetflow.streaming.sinks import POSITION

MEMBER_ID = T.StructType().add("member", T.StructType().add("member_id", "long"))


def member_ids(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and the ``member_id`` of each record; null if it has none or can't be read."""
    valid = "valid" if "valid" in log.columns else None
    decoded = decode.json_to_columns(log, MEMBER_ID, keep=keep, valid=valid)
    return decoded.select(*keep, "member.member_id")


def records(spark: SparkSession, table: str) -> DataFrame:
    """The records of a log without the positions that erased ones left behind."""
    return folding.read(spark, table).drop(folding.EPOCH).where("timestamp is not null")


def erase(spark: SparkSession, table: str, requests: DataFrame, found: str) -> int:
    """Erase the records of all members in ``requests`` (``member_id``) from the log at ``table``.

    Records that aren't valid go too, as they may hold a member's data unseen. Records
    without a member stay. ``found`` is a new table for the positions to erase. Returns
    how many there were. Don't land or fold while this runs.
    """
    log = folding.read(spark, table).where("timestamp is not null")
    read = member_ids(log, keep=(*POSITION, folding.EPOCH, "valid"))
    asked = requests.select("member_id").where("member_id is not null").distinct().withColumn("asked", F.lit(True))
    hits = read.join(asked, "member_id", "left").where("asked or not valid")
    hits.select(*POSITION, folding.EPOCH).write.parquet(found)

    positions = spark.read.parquet(found)
    folded = folding.fold(spark, table, POSITION, keep=0, change=lambda rows: _blank(rows, positions))
    for run in folding.runs(spark, table):
        here = positions.where(F.col(folding.EPOCH).between(run[0], run[1]))
        if run != folded and not here.isEmpty():
            folding.rewrite(spark, table, run, POSITION, lambda rows: _blank(rows, here))
    return positions.count()


def _blank(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """``rows`` with nothing but position and epoch left of the ``erased`` ones.

    The rows are read once, and need no shuffle for this where the erased positions are few.
    """
    marked = rows.join(erased.select(*POSITION, F.lit(True).alias("gone")), POSITION, "left")
    left = {*POSITION, folding.EPOCH}
    return marked.select(*[F.col(c) if c in left else F.when(F.col("gone").isNull(), F.col(c)).alias(c) for c in rows.columns])
