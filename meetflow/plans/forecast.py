"""Expected RSVPs per country and hour, from the hours before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

WEEKS = 8  # of history that a forecast learns from
PRIOR = 4.0  # days of the country's usual profile that each hour of the week starts from
HOUR = "interval 1 hour"


def hourly_counts(feed: DataFrame) -> DataFrame:
    """``(country_name, hour_start, rsvp_count)`` for hours with RSVPs."""
    hour = F.date_trunc("hour", "timestamp").alias("hour_start")
    return feed.where("country_name is not null").groupBy("country_name", hour).agg(F.count(F.lit(1)).alias("rsvp_count"))


def with_hours(countries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each country with every hour of the days from ``start`` to before ``end``."""
    hours = F.sequence(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - F.expr(HOUR), F.expr(HOUR))
    return countries.select("country_name", F.explode(hours).alias("hour_start"))


def forecast(hourly: DataFrame, start: dt.date, days: int = 7, weeks: int = WEEKS, prior: float = PRIOR) -> DataFrame:
    """``(hour_start, country_name, forecast)`` for ``days`` from ``start`` on.

    Learns from the hours of ``hourly`` before ``start``, at most ``weeks`` weeks of them;
    every country seen before has rows. The mean of the same hour of the week is drawn
    towards the country's mean at that hour of the day, scaled by how busy that weekday
    is. The fewer weeks there are, the more the latter counts.
    """
    before = hourly.where(F.col("hour_start") < F.lit(start))
    countries = before.select("country_name").distinct()
    floor = start - dt.timedelta(weeks=weeks)
    recent = before.where(F.col("hour_start") >= F.lit(floor))
    first = recent.agg(F.to_date(F.min("hour_start"))).first()[0]
    ahead = with_hours(countries, start, start + dt.timedelta(days=days))
    if first is None:
        return ahead.select("hour_start", "country_name", F.lit(0.0).alias("forecast"))

    weekday, hour = F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")
    past = with_hours(countries, first, start).join(recent, ["country_name", "hour_start"], "left")
    past = past.select("country_name", weekday, hour, F.coalesce("rsvp_count", F.lit(0)).alias("n"))
    same = past.groupBy("country_name", "weekday", "hour").agg(F.sum("n").alias("same"), F.count("n").alias("times"))
    by_hour = past.groupBy("country_name", "hour").agg(F.avg("n").alias("usual"))
    by_day = past.groupBy("country_name", "weekday").agg(F.avg("n").alias("of_day"))
    level = past.groupBy("country_name").agg(F.avg("n").alias("level"))

    # a weekday that the history lacks counts as an average one
    busy = F.when(F.col("level") > 0, F.coalesce("of_day", "level") / F.col("level")).otherwise(F.lit(0.0))
    profile = F.coalesce("usual", F.lit(0.0)) * busy
    expected = (F.coalesce("same", F.lit(0)) + prior * profile) / (F.coalesce("times", F.lit(0)) + prior)
    return (
        ahead.select("hour_start", "country_name", weekday, hour)
        .join(same, ["country_name", "weekday", "hour"], "left")
        .join(by_hour, ["country_name", "hour"], "left")
        .join(by_day, ["country_name", "weekday"], "left")
        .join(level, "country_name", "left")
        .select("hour_start", "country_name", expected.alias("forecast"))
    )


def last_day(hourly: DataFrame) -> dt.date | None:
    """The newest day with RSVPs, which may be incomplete."""
    return hourly.agg(F.to_date(F.max("hour_start"))).first()[0]


def tested(hourly: DataFrame, end: dt.date, days: int = 7) -> DataFrame:
    """The forecast of the ``days`` before ``end`` beside the RSVPs that came."""
    start = end - dt.timedelta(days=days)
    expected = forecast(hourly, start, days)
    return expected.join(hourly, ["hour_start", "country_name"], "left").select(
        "hour_start", "country_name", "forecast", F.coalesce("rsvp_count", F.lit(0)).alias("rsvp_count")
    )
