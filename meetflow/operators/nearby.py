"""Nearest events that take place around the same time.

Places are points on the unit sphere, cut into cubes of halving size. An event looks at
the smallest cube around it with enough events of its week: the nearest ones are no
farther than that cube's diagonal, so they lie in the next larger cubes around it. The
search is exact wherever events are dense or sparse, and needs one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

EARTH_KM = 6371.0
WEEK_MS = 7 * 24 * 3600 * 1000
LEVELS = 20  # the smallest cubes measure about 12 m
AXES = ("x", "y", "z")


def event_places(records: DataFrame) -> DataFrame:
    """``(event_id, time, x, y, z)``: each event's start and place in its newest record that has both."""
    lon, lat = F.col("venue.lon").alias("lon"), F.col("venue.lat").alias("lat")
    rows = records.select("log_ts", "rsvp_id", F.col("event.event_id").alias("event_id"), F.col("event.time").alias("time"), lon, lat)
    rows = rows.where("event_id is not null and time is not null and lon between -180 and 180 and lat between -90 and 90")
    newest = rows.groupBy("event_id").agg(F.max(F.struct("log_ts", "rsvp_id", "time", "lon", "lat")).alias("r"))
    lon, lat = F.radians(F.col("r.lon").cast("double")), F.radians(F.col("r.lat").cast("double"))
    return newest.select(
        "event_id", "r.time", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")
    )


def _cube(axis: str, level: Column) -> Column:
    """Number of the cube at ``level`` that holds a point, along one axis."""
    side = F.pow(F.lit(2.0), level)
    return F.least(F.floor((F.col(axis) + 1) / 2 * side), side.cast("long") - 1).alias(f"c{axis}")


def nearby_events(places: DataFrame, top: int = 10, within_ms: int = WEEK_MS) -> DataFrame:
    """The ``top`` nearest other events that start at most ``within_ms`` before or after each event.

    ``places`` is ``(event_id, time, x, y, z)``, an event once. Of the events at one
    place in one period of ``within_ms``, others need only see the first and the last
    few: those reach into their time first, and all are equally far. So a venue with very
    many events costs no more than its events.
    """
    cubes = [f"c{axis}" for axis in AXES]
    period = F.expr(f"time div {within_ms} - if(time % {within_ms} < 0, 1, 0)")
    events = places.withColumn("period", period)
    at_place = Window.partitionBy(*AXES, "period")
    first = F.row_number().over(at_place.orderBy("time", "event_id"))
    last = F.row_number().over(at_place.orderBy(F.desc("time"), F.desc("event_id")))
    seen = events.withColumn("first", first).withColumn("last", last).where((F.col("first") <= top + 1) | (F.col("last") <= top + 1))
    seen = seen.select(
        F.col("event_id").alias("nearby_event_id"), F.col("time").alias("t"), "period", *AXES,
        F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"),
    ).select("nearby_event_id", "t", "period", "level", *[F.col(a).alias(f"o{a}") for a in AXES], *[_cube(a, F.col("level")) for a in AXES])

    # the smallest cube around each event that holds enough others of its own period
    enough = seen.groupBy("period", "level", *cubes).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > top)
    levels = events.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    levels = levels.select("event_id", "period", "level", *[_cube(a, F.col("level")) for a in AXES])
    smallest = levels.join(enough, ["period", "level", *cubes]).groupBy("event_id").agg(F.max("level").alias("enough"))
    asking = events.join(smallest, "event_id", "left")
    side = F.pow(F.lit(2.0), 1 - F.col("enough"))
    # squared: a cube's diagonal, or the sphere's diameter and more where no cube is full enough
    asking = asking.withColumn("reach", F.coalesce(3 * side * side * (1 + 1e-9), F.lit(5.0)))
    asking = asking.withColumn("level", F.greatest(F.coalesce("enough", F.lit(0)) - 1, F.lit(0)))
    asking = asking.select("event_id", "time", *AXES, "reach", "level", "period", *[_cube(a, F.col("level")) for a in AXES])
    for column in ("period", *cubes):
        around = F.explode(F.sequence(F.col(column) - 1, F.col(column) + 1))
        asking = asking.withColumn(column, around)

    apart = sum((F.col(a) - F.col(f"o{a}")) * (F.col(a) - F.col(f"o{a}")) for a in AXES)
    met = asking.join(seen, ["period", "level", *cubes]).where(F.col("event_id") != F.col("nearby_event_id"))
    met = met.where(F.abs(F.col("time") - F.col("t")) <= within_ms).withColumn("apart", apart).where("apart <= reach")
    order = Window.partitionBy("event_id").orderBy("apart", "nearby_event_id")
    ranked = met.select("event_id", "nearby_event_id", "apart").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    distance = 2 * EARTH_KM * F.asin(F.least(F.sqrt("apart") / 2, F.lit(1.0)))
    return ranked.select("event_id", "rank", "nearby_event_id", distance.alias("distance_km"))
