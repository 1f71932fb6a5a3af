"""Physical plans: dimensions broadcast, filters and pruning reach the scan, no Python in the hot path."""

import pytest

from meetflow.operators.feed import enriched_log
from meetflow.plans import catalog, jobs
from meetflow.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    catalog.rolling_country_counts,
    catalog.rolling_state_topics,
    catalog.top_topic_per_country,
    catalog.report_top_topics,
    catalog.view_events,
    jobs.lookup_group_events,
    catalog.event_view_changes,
    catalog.approx_distinct_events_per_country,
    catalog.approx_top_topics_per_country,
    catalog.decode_rejects,
    jobs.stream_late_data,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_country_join_broadcasts_the_dimension(spark, sf0001):
    text = plan_text(catalog.top_topic_per_country(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_scan_reads_only_used_fields(spark, sf0001):
    text = formatted(catalog.top_topic_per_country(spark, sf0001))
    assert "ReadSchema: struct<log_ts:timestamp,group:struct<group_topics:array<struct<topic_name:string>>,group_country:string>>" in text
    assert "IsNotNull(group.group_country)" in text


def test_latest_document_reads_only_its_hours(spark, sf0001):
    text = formatted(catalog.latest_top_topics(spark, sf0001))
    assert "GreaterThanOrEqual(log_ts" in text and "LessThan(log_ts" in text


def test_hourly_stage_aggregates_before_the_window_copy(spark, sf0001):
    text = plan_text(catalog.rolling_country_counts(spark, sf0001))
    # partial aggregation happens below the Expand that copies hourly rows into windows
    expand = text.index("Expand")
    assert "HashAggregate" in text[expand:]


def test_payloads_are_parsed_once(spark, sf0001):
    feed = enriched_log(tables.raw_log(spark, sf0001), tables.countries(spark, sf0001))
    assert feed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
