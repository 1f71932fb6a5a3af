"""Every query with reference SQL returns exactly the rows the SQL returns."""

import pytest

from meetflow.plans import catalog, jobs, sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

QUERIES = {
    "dimension_scan": catalog.dimension_scan,
    "latest_record": catalog.latest_record,
    "rsvp_flatten": catalog.rsvp_flatten,
    "topic_names": catalog.topic_names,
    "country_filter": catalog.country_filter,
    "topic_explode": catalog.topic_explode,
    "country_enrich": catalog.country_enrich,
    "state_enrich": catalog.state_enrich,
    "event_semi_join": catalog.event_semi_join,
    "epoch_ms_to_text": catalog.epoch_ms_to_text_query,
    "clock_label": catalog.clock_label_query,
    "hourly_country_counts": catalog.hourly_country_counts,
    "rolling_country_counts": catalog.rolling_country_counts,
    "rolling_country_counts_event_time": catalog.rolling_country_counts_event_time,
    "window_collect": catalog.window_collect,
    "hourly_state_topics": catalog.hourly_state_topics,
    "rolling_state_topics": catalog.rolling_state_topics,
    "hourly_topic_counts": catalog.hourly_topic_counts,
    "rolling_topic_counts": catalog.rolling_topic_counts,
    "top_topic_per_country": catalog.top_topic_per_country,
    "top_topic_per_country_event_time": catalog.top_topic_per_country_event_time,
    "view_countries": jobs.view_countries,
    "view_cities": jobs.view_cities,
    "view_events": jobs.view_events,
    "view_groups": jobs.view_groups,
    "view_group_events": jobs.view_group_events,
    "group_city_moves": catalog.group_city_moves,
    "lookup_countries": jobs.lookup_countries,
    "lookup_cities": jobs.lookup_cities,
    "lookup_event": jobs.lookup_event,
    "lookup_city_groups": jobs.lookup_city_groups,
    "lookup_group_events": jobs.lookup_group_events,
    "event_view_changes": catalog.event_view_changes,
    "event_rsvp_counts": catalog.event_rsvp_counts,
    "stream_tumbling": jobs.stream_tumbling,
    "stream_sliding": jobs.stream_sliding,
    "stream_chained_aggs": jobs.stream_chained_aggs,
    "stream_state_topics": jobs.stream_state_topics,
    "stream_late_data": jobs.stream_late_data,
    "stream_resume": jobs.stream_late_data,
    "late_drops_per_batch": jobs.late_drops_per_batch,
    "entry_maps": catalog.entry_maps,
    "merge_count_maps": catalog.merge_count_maps_query,
    "merge_set_maps": catalog.merge_set_maps_query,
    "related_groups_job": catalog.related_groups,
    "rising_topics_job": catalog.rising_topics,
    "upsert_sink": jobs.upsert_sink,
    "event_view_merge_job": jobs.event_view_merge_job,
}

ORDERED = {"lookup_cities", "lookup_city_groups"}


def test_every_sql_file_has_a_query():
    assert set(sql.names()) <= set(QUERIES)


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
@pytest.mark.parametrize("name", sorted(set(sql.names()) & set(QUERIES)))
def test_matches_reference_sql(spark, name, dataset, request):
    folder = request.getfixturevalue(dataset)
    expected, cols = duckdb_rows(folder, sql.load(name))
    df = QUERIES[name](spark, folder)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected, ordered=name in ORDERED)
