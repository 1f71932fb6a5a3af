"""Hourly buckets and sliding windows over them, for batch and streaming input.

Rolling reports aggregate in two levels: rows are first reduced to one row per
clock hour and key, and only those hourly aggregates are copied into the
sliding windows that cover them. A six-hour window sliding by one hour thus
copies each hourly aggregate six times instead of every input row.

Two alignments are offered:

``BUCKET_END`` (the default of the reports)
    Buckets are placed by their exclusive end, so the window labelled
    ``[S, S+L)`` holds rows logged in ``[S-1h, S+L-1h)``. A row of hour ``h``
    lies in the windows starting ``h+1h, h, ..., h-(L-2)h``.
``EVENT_TIME``
    The window ``[S, S+L)`` holds exactly the rows logged in it.

Both are built the same way on a stream: the time column is shifted by one
hour for ``BUCKET_END`` before the watermark, the hourly stage groups by
``window(t, "1 hour")`` and the sliding stage groups by
``window(window_time(bucket), L, "1 hour")``, which Spark accepts as chained
stateful aggregations in append mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

BUCKET_END = "bucket_end"
EVENT_TIME = "event_time"
ALIGNMENTS = (BUCKET_END, EVENT_TIME)


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.expr(f"INTERVAL {int(n)} HOURS")


def hour_start(ts) -> Column:
    """The UTC clock hour a timestamp falls in."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def _check(align: str) -> None:
    if align not in ALIGNMENTS:
        raise ValueError(f"align must be one of {ALIGNMENTS}, got {align!r}")


def placement_time(ts: str, align: str) -> Column:
    """The time by which a row is placed into buckets under ``align``."""
    _check(align)
    t = F.col(ts)
    return t + hours(1) if align == BUCKET_END else t


def hourly(
    rows: DataFrame,
    ts: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    align: str = EVENT_TIME,
    lateness: str | None = None,
    then=None,
) -> DataFrame:
    """Aggregate rows per one-hour bucket and ``keys``.

    The result has a ``bucket`` struct (``start``, ``end``) in the placement
    frame of ``align`` plus ``keys`` and the aggregates. ``lateness`` sets a
    watermark on the placement time; it is required on a stream. ``then``
    (a DataFrame -> DataFrame step, such as a dimension join) applies after the
    watermark. Spark moves simple filters below a watermark, null checks of join
    keys among them: rows that must advance it need keys that are never null, and
    are best dropped after the aggregation.
    """
    placed = rows.withColumn("_placed", placement_time(ts, align))
    if lateness is not None:
        placed = placed.withWatermark("_placed", lateness)
    if then is not None:
        placed = then(placed)
    return placed.groupBy(F.window("_placed", "1 hour").alias("bucket"), *keys).agg(*aggs)


def slide(
    buckets: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    length_hours: int,
) -> DataFrame:
    """Combine hourly buckets into ``length_hours`` windows sliding by one hour.

    Each bucket joins every window that contains it; the result has a
    ``window`` struct plus ``keys`` and the aggregates.
    """
    return buckets.groupBy(
        F.window(F.window_time("bucket"), f"{length_hours} hours", "1 hour").alias("window"), *keys
    ).agg(*aggs)


def bucket_bounds(align: str) -> list[Column]:
    """``hour_start``/``hour_end`` of a bucket, back in the rows' own clock."""
    _check(align)
    shift = hours(1 if align == BUCKET_END else 0)
    return [
        (F.col("bucket.start") - shift).alias("hour_start"),
        (F.col("bucket.end") - shift).alias("hour_end"),
    ]


def window_bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def closed_before(max_ts: Column, align: str, lateness: str = "1 minute") -> Column:
    """Latest window end that is closed, given the greatest row time ``max_ts``.

    A stream with ``lateness`` of allowed lateness publishes a window once its
    watermark, the greatest placement time minus the lateness, reaches the
    window's end.
    """
    _check(align)
    placed = max_ts + hours(1) if align == BUCKET_END else max_ts
    return placed - F.expr(f"INTERVAL {lateness}")


def top_by_count(df: DataFrame, group_cols: Sequence[str], count_col: str, item_col: str) -> DataFrame:
    """Per group, the item with the greatest count; ties go to the greatest item.

    ``max`` over ``struct(count, item)`` is an ordinary aggregate, so it keeps
    partial aggregation (a hot group is reduced on the map side) and also runs
    on a stream, where ranking window functions do not.
    """
    top = df.groupBy(*group_cols).agg(F.max(F.struct(count_col, item_col)).alias("_top"))
    return top.select(
        *group_cols,
        F.col("_top").getField(item_col).alias(item_col),
        F.col("_top").getField(count_col).alias(count_col),
    )
