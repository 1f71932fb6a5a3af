"""Rolling results, views and lookups on the hand-written golden records."""

import datetime as dt

from pyspark.sql import functions as F

from meetflow.operators import views
from meetflow.operators.feed import enriched_records, flat_records
from meetflow.operators.windows import EVENT_TIME
from meetflow.plans import lookups, reports, rolling
from tests import fixtures


def by_hour(rows, key_col, value_col):
    out = {}
    for r in rows:
        out.setdefault(r[key_col], {})[r["window_start"].hour] = r[value_col]
    return out


def test_rolling_country_counts(spark):
    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    rows = rolling.rolling_country_counts(feed).collect()
    got = by_hour(rows, "country_name", "rsvp_count")
    us = got["United States of America"]
    assert us == {6: 2, 7: 4, 8: 5, 9: 5, 10: 5, 11: 5, 12: 3, 13: 1}
    assert got["Australia"] == {h: 1 for h in range(7, 13)}
    assert got["Côte d'Ivoire"] == {h: 1 for h in range(7, 13)}
    # each kept row adds one to exactly six windows
    assert sum(r["rsvp_count"] for r in rows) == 6 * 7


def test_rolling_state_topics(spark):
    feed = flat_records(fixtures.golden_records(spark))
    got = by_hour(rolling.rolling_state_topics(feed, fixtures.states(spark)).collect(), "state_name", "topics")
    assert got["California"] == {9: ["Data", "Python"], 10: ["Data", "Python"], 11: ["Data", "Python"],
                                 12: ["Python"], 13: ["Python"]}
    assert got["New York"] == {10: ["Python"], 11: ["Python"], 12: ["Python"]}
    assert "Washington" not in got  # the WA group is Australian


def test_top_topic_ties_go_to_greatest_name(spark):
    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    rows = rolling.top_topic_per_country(feed).collect()
    got = {(r["country_name"], r["window_start"].hour): (r["topic"], r["topic_count"]) for r in rows}
    us = "United States of America"
    assert got[(us, 6)] == ("Data", 3) and got[(us, 7)] == ("Data", 3)
    for h in range(8, 12):
        assert got[(us, h)] == ("Python", 3)
    assert got[(us, 12)] == ("Python", 2) and got[(us, 13)] == ("Python", 1)
    for h in range(7, 13):
        assert got[("Australia", h)] == ("art", 1)
    assert not any(c == "Côte d'Ivoire" for c, _ in got)


def test_event_time_alignment_holds_rows_of_the_window(spark):
    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    rows = rolling.rolling_country_counts(feed, align=EVENT_TIME).collect()
    us = by_hour(rows, "country_name", "rsvp_count")["United States of America"]
    # rows at 10:00, 10:59:59, 11:00, 11:10, 12:15
    assert us[5] == 2 and us[6] == 4 and us[10] == 5 and us[12] == 1


def test_views_and_lookups(spark):
    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    assert views.view_countries(feed).count() == 3
    assert views.view_cities(feed).count() == 5
    assert views.view_events(feed).count() == 5
    assert views.view_groups(feed).count() == 6
    assert views.view_group_events(feed).count() == 6
    events = {r["event_id"]: r for r in views.view_events(feed).collect()}
    assert events["e1"]["event_name"] == "Intro v2" and events["e1"]["event_time"] is None
    assert events["e2"]["event_time"] == "2023-12-31 23:59:59"
    assert events["e1"]["topics"] == ["Data", "Data"]
    assert events["e5"]["topics"] == []
    ivory = spark.createDataFrame([("Côte d'Ivoire",), ("us",)], "country_name string")
    assert [r["group_city"] for r in lookups.lookup_cities(views.view_cities(feed), ivory).collect()] == ["Abidjan"]
    cities = spark.createDataFrame([("San Jose",), ("Albany",)], "group_city string")
    groups = [(r["group_city"], r["group_id"], r["group_name"]) for r in lookups.lookup_city_groups(views.view_groups(feed), cities).collect()]
    assert groups == [("Albany", "20", "Capital Py"), ("Albany", "30", "Wild"),
                      ("San Jose", "10", "Sketch"), ("San Jose", "9", "Bay Data II")]
    nine = spark.createDataFrame([("9",)], "group_id string")
    assert sorted(r["event_id"] for r in lookups.lookup_group_events(views.view_group_events(feed), views.view_events(feed), nine).collect()) == ["e1", "e3"]
    ten = spark.createDataFrame([("10",)], "group_id string")
    (e3,) = lookups.lookup_group_events(views.view_group_events(feed), views.view_events(feed), ten).collect()
    assert e3["event_name"] == "Draw v2" and e3["group_city"] == "Oakland"
    unknown = spark.createDataFrame([("e6",), ("nope",)], "event_id string")
    assert lookups.lookup_event(views.view_events(feed), unknown).count() == 0


def test_report_documents(spark):
    import json

    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    docs = {r["window_start"].hour: json.loads(r["document"]) for r in reports.report_country_counts(feed).collect()}
    assert docs[6] == {"time_start": "6:0", "time_end": "2024-01-01T12:00:00.000Z",
                       "statistics": [{"United States of America": 2}]}
    assert docs[7]["statistics"] == [{"Australia": 1}, {"Côte d'Ivoire": 1}, {"United States of America": 4}]
    states = {r["window_start"].hour: json.loads(r["document"])
              for r in reports.report_state_topics(flat_records(fixtures.golden_records(spark)), fixtures.states(spark)).collect()}
    assert states[9] == {"time_start": "9:0", "time_end": "12:0", "statistics": [{"California": ["Data", "Python"]}]}
    tops = {r["window_start"].hour: json.loads(r["document"]) for r in reports.report_top_topics(feed).collect()}
    assert tops[6] == {"time_start": "6:0", "time_end": "12:0", "statistics": [{"United States of America": {"Data": 3}}]}


def test_latest_closed_document(spark):
    import json

    feed = enriched_records(fixtures.golden_records(spark), fixtures.countries(spark))
    (latest,) = reports.latest_country_counts(feed).collect()
    # newest kept row 12:15 -> windows ending by 13:14 are closed
    assert latest["window_end"] == dt.datetime(2024, 1, 1, 13, 0)
    assert json.loads(latest["document"])["time_start"] == "7:0"
    empty = feed.where(F.lit(False))
    assert reports.latest_country_counts(empty).count() == 0


def _latest_by_rendering_everything(docs, rows, align="bucket_end"):
    from meetflow.operators.windows import closed_before

    max_ts = rows.agg(F.max("timestamp")).scalar()
    return docs.where(F.col("window_end") <= closed_before(max_ts, align)).orderBy(F.desc("window_end")).limit(1)


def test_latest_documents_equal_rendering_every_window(spark, sf0001, odd):
    from meetflow.sources import tables
    from tests.compare import spark_rows

    for folder in (sf0001, odd):
        feed = enriched_records(tables.records(spark, folder), tables.countries(spark, folder))
        flat = flat_records(tables.records(spark, folder))
        states = tables.us_states(spark, folder)
        pairs = [
            (reports.latest_country_counts(feed),
             _latest_by_rendering_everything(reports.report_country_counts(feed), rolling.country_rows(feed))),
            (reports.latest_top_topics(feed),
             _latest_by_rendering_everything(reports.report_top_topics(feed), rolling.topic_rows(feed))),
            (reports.latest_state_topics(flat, states),
             _latest_by_rendering_everything(reports.report_state_topics(flat, states), rolling.state_topic_rows(flat, states))),
        ]
        for fast, slow in pairs:
            assert spark_rows(fast) == spark_rows(slow)
