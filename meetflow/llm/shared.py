"""Helpers that several operators of this package use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meetflow import session

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def cut(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and cut its lineage with a reliable checkpoint.

    The rows go to the shared folder of ``spark.checkpoint.dir``, so they
    survive lost executors.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(session.checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum"),
    ).first()
    return row["n"], row["sum"]


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id that a link ``(a, b)`` names; a component
    is called by its smallest id.

    Alternating stars: every round ties the neighbours of an id to its smallest
    neighbour, first the larger ones, then the smaller ones, until each
    component is a star around its smallest id. A round only needs minima per
    id and joins with them, so no id's neighbours are ever gathered in one row.
    Links with a null end and links of an id to itself are ignored.
    """
    edges = cut(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.isnull("a").alias("x"), F.isnull("b").alias("y"))
        .where("not x and not y and a > b")
        .select("a", "b")
        .distinct()
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        outer = cut(outer)
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut(inner.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def stored(spark: SparkSession, frame: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``frame`` written below the shared checkpoint folder and read again.

    Unlike ``cut``, later steps read only the columns they use. A task holds up to
    thousands of rows while it writes or reads them; ``rows_at_once`` bounds that for
    tables whose rows are megabytes each.
    """
    path = session.job_folder(spark, name)
    writer = frame.write.option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", str(rows_at_once))
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
