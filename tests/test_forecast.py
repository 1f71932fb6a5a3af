"""The hourly forecast of RSVPs per country."""

import datetime as dt
import math

from pyspark.sql import functions as F

from meetflow import session
from meetflow.plans import catalog, forecast, jobs

START = dt.date(2024, 1, 1)  # a Monday


def hourly(spark, count, days=28, country="Chile"):
    """Made-up counts: ``count(day, hour)`` for every hour of ``days`` days."""
    first = dt.datetime(2024, 1, 1)
    rows = [(country, first + dt.timedelta(days=d, hours=h), count(d, h)) for d in range(days) for h in range(24) if count(d, h)]
    return spark.createDataFrame(rows, "country_name string, hour_start timestamp, rsvp_count long")


def test_repeats_a_steady_week(spark):
    session.prepare(spark)

    def count(day, hour):
        return (10 if hour >= 18 else 2) * (2 if day % 7 >= 5 else 1)

    rows = forecast.forecast(hourly(spark, count), START + dt.timedelta(days=28)).collect()
    assert len(rows) == 7 * 24
    for r in rows:
        at = r["hour_start"]
        assert math.isclose(r["forecast"], count(at.weekday(), at.hour), rel_tol=1e-9)


def test_later_rows_change_nothing(spark):
    session.prepare(spark)
    feed = hourly(spark, lambda d, h: d + h % 5).unionByName(hourly(spark, lambda d, h: 3 if d > 22 else 0, country="Peru"))
    end = START + dt.timedelta(days=21)
    known = {tuple(r) for r in forecast.forecast(feed, end).collect()}
    assert known == {tuple(r) for r in forecast.forecast(feed.where(F.col("hour_start") < F.lit(end)), end).collect()}
    assert {name for _, name, _ in known} == {"Chile"}
    # a country last seen before the weeks that count is expected to stay silent
    late = forecast.forecast(feed, START + dt.timedelta(days=200)).collect()
    assert len(late) == 2 * 7 * 24 and {r["forecast"] for r in late} == {0.0}
    assert forecast.forecast(feed.limit(0), end).count() == 0


def test_beats_last_week_repeated(spark, odd):
    result = jobs.country_forecast_job(spark, odd)
    rows = {(r["country_name"], r["hour_start"]): r for r in result.collect()}
    assert len(rows) % (7 * 24) == 0 and all(math.isfinite(r["forecast"]) and r["forecast"] >= 0 for r in rows.values())
    seen = {(r["country_name"], r["hour_start"]): r["rsvp_count"] for r in forecast.hourly_counts(catalog._feed(spark, odd)).collect()}
    assert all(r["rsvp_count"] == seen.get(key, 0) for key, r in rows.items())
    error = sum((r["forecast"] - r["rsvp_count"]) ** 2 for r in rows.values())
    repeated = sum((seen.get((name, at - dt.timedelta(days=7)), 0) - r["rsvp_count"]) ** 2 for (name, at), r in rows.items())
    assert error <= 0.8 * repeated
