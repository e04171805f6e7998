"""Physical-plan checks: batch reports stay on the JVM and never funnel the data into one task."""

import os

import pytest

from telemetra.plans import analytics, catalog
from telemetra.plans.feed import feed_lines, feed_readings
from telemetra.sources.tables import stream_table
from telemetra.streaming import operators

BATCH_REPORTS = [
    "read_multiplexed", "read_topics", "parse_readings", "classify_lines", "rejection_summary", "arrival_rate",
    "topic_dimensions", "dedupe_feed", "redelivered_lines", "offset_gaps", "topic_feed_quality", "sliding_stats",
    "sliding_stats_long", "sliding_stats_by_series", "downsample_minute", "downsample_hour", "daily_summary",
    "hourly_profile", "aligned_readings", "compare_methods", "latest_readings", "reading_gaps", "series_cadence",
    "late_readings", "source_completeness", "top_series_by_day", "ingest_delay_stats", "approx_ingest_delay",
    "approx_active_sources", "approx_value_quantiles", "enrich_readings", "unregistered_sources",
    "readings_outside_service", "owned_readings", "detect_presence", "occupancy_status", "occupancy_episodes",
    "occupancy_hourly", "room_occupancy", "presence_rule_accuracy", "label_conflicts", "threshold_command",
    "threshold_crossings", "rolling_mean", "encode_stats_messages", "encode_presence_messages",
    "encode_control_messages",
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_report_plan(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    single = plan.count("SinglePartition")
    # The late-reading watermark scans the daily maxima, one small row per day,
    # in order; nothing else may gather into one task.
    assert single == (1 if name == "late_readings" else 0), plan


# Reports and jobs that count each reading in ten sliding windows.
WINDOWED = {
    "sliding_stats_by_series": catalog.sliding_stats_by_series,
    "analytics_job": lambda s, d: analytics.messages_from_readings(feed_readings(s, d)),
    "sliding_stats": catalog.sliding_stats,
    "sliding_stats_long": catalog.sliding_stats_long,
    "encode_stats_messages": catalog.encode_stats_messages,
    "write_multiplexed": lambda s, d: analytics.analytics_messages(feed_lines(s, d)),
    "sliding_stats_stream": lambda s, d: operators.sliding_stats_stream(stream_table(s, d, "sensor_feed")),
    "analytics_job_stream": lambda s, d: operators.analytics_stream(stream_table(s, d, "sensor_feed")),
}


@pytest.mark.parametrize("name", WINDOWED)
def test_readings_are_gathered_by_series_and_hour_before_windows(spark, data_dir, name):
    plan = WINDOWED[name](spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().analyzed().toString()
    assert "RepartitionByExpression" in plan.partition("Expand")[2], plan
