"""Every report with reference SQL equals that SQL run by DuckDB on the same tables."""

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from telemetra.plans import catalog, reference_sql as sql

CASES = {
    "read_multiplexed": (catalog.read_multiplexed, sql.READ_MULTIPLEXED_SQL),
    "parse_readings": (catalog.parse_readings, sql.PARSE_READINGS_SQL),
    "classify_lines": (catalog.classify_lines, sql.CLASSIFY_LINES_SQL),
    "rejected_records": (catalog.rejected_records, sql.REJECTED_RECORDS_SQL),
    "rejection_summary": (catalog.rejection_summary, sql.REJECTION_SUMMARY_SQL),
    "topic_dimensions": (catalog.topic_dimensions, sql.TOPIC_DIMENSIONS_SQL),
    "dedupe_feed": (catalog.dedupe_feed, sql.DEDUPE_FEED_SQL),
    "redelivered_lines": (catalog.redelivered_lines, sql.REDELIVERED_LINES_SQL),
    "offset_gaps": (catalog.offset_gaps, sql.OFFSET_GAPS_SQL),
    "arrival_rate": (catalog.arrival_rate, sql.ARRIVAL_RATE_SQL),
    "sliding_stats": (catalog.sliding_stats, sql.SLIDING_STATS_SQL),
    "sliding_stats_long": (catalog.sliding_stats_long, sql.SLIDING_STATS_LONG_SQL),
    "sliding_stats_by_series": (catalog.sliding_stats_by_series, sql.SLIDING_STATS_BY_SERIES_SQL),
    "sliding_stats_stream": (catalog.sliding_stats_stream, sql.SLIDING_STATS_STREAM_SQL),
    "downsample_minute": (catalog.downsample_minute, sql.DOWNSAMPLE_MINUTE_SQL),
    "downsample_stream": (catalog.downsample_stream, sql.DOWNSAMPLE_STREAM_SQL),
    "downsample_history_merge": (catalog.downsample_history_merge, sql.DOWNSAMPLE_HISTORY_MERGE_SQL),
    "downsample_hour": (catalog.downsample_hour, sql.DOWNSAMPLE_HOUR_SQL),
    "daily_summary": (catalog.daily_summary, sql.DAILY_SUMMARY_SQL),
    "hourly_profile": (catalog.hourly_profile, sql.HOURLY_PROFILE_SQL),
    "aligned_readings": (catalog.aligned_readings, sql.ALIGNED_READINGS_SQL),
    "compare_methods": (catalog.compare_methods, sql.COMPARE_METHODS_SQL),
    "latest_readings": (catalog.latest_readings, sql.LATEST_READINGS_SQL),
    "reading_gaps": (catalog.reading_gaps, sql.READING_GAPS_SQL),
    "series_cadence": (catalog.series_cadence, sql.SERIES_CADENCE_SQL),
    "late_readings": (catalog.late_readings, sql.LATE_READINGS_SQL),
    "top_series_by_day": (catalog.top_series_by_day, sql.TOP_SERIES_BY_DAY_SQL),
    "source_completeness": (catalog.source_completeness, sql.SOURCE_COMPLETENESS_SQL),
    "ingest_delay_stats": (catalog.ingest_delay_stats, sql.INGEST_DELAY_STATS_SQL),
    "enrich_readings": (catalog.enrich_readings, sql.ENRICH_READINGS_SQL),
    "unregistered_sources": (catalog.unregistered_sources, sql.UNREGISTERED_SOURCES_SQL),
    "readings_outside_service": (catalog.readings_outside_service, sql.READINGS_OUTSIDE_SERVICE_SQL),
    "owned_readings": (catalog.owned_readings, sql.OWNED_READINGS_SQL),
    "detect_presence": (catalog.detect_presence, sql.DETECT_PRESENCE_SQL),
    "presence_stream": (catalog.presence_stream, sql.DETECT_PRESENCE_SQL),
    "occupancy_status": (catalog.occupancy_status, sql.OCCUPANCY_STATUS_SQL),
    "occupancy_status_merge": (catalog.occupancy_status_merge, sql.OCCUPANCY_STATUS_SQL),
    "occupancy_status_stream": (catalog.occupancy_status_stream, sql.OCCUPANCY_STATUS_SQL),
    "occupancy_episodes": (catalog.occupancy_episodes, sql.OCCUPANCY_EPISODES_SQL),
    "occupancy_hourly": (catalog.occupancy_hourly, sql.OCCUPANCY_HOURLY_SQL),
    "room_occupancy": (catalog.room_occupancy, sql.ROOM_OCCUPANCY_SQL),
    "presence_rule_accuracy": (catalog.presence_rule_accuracy, sql.PRESENCE_RULE_ACCURACY_SQL),
    "label_conflicts": (catalog.label_conflicts, sql.LABEL_CONFLICTS_SQL),
    "history_archive_job": (catalog.history_archive_job, sql.HISTORY_ARCHIVE_SQL),
    "history_archive_stream": (catalog.history_archive_stream, sql.HISTORY_ARCHIVE_SQL),
    "csv_log_export": (catalog.csv_log_export, sql.CSV_LOG_EXPORT_SQL),
    "csv_log_replay": (catalog.csv_log_replay, sql.CSV_LOG_REPLAY_SQL),
    "quarantine_stream": (catalog.quarantine_stream, sql.REJECTED_RECORDS_SQL),
    "dedupe_feed_stream": (catalog.dedupe_feed_stream, sql.DEDUPE_FEED_SQL),
    "read_topics": (catalog.read_topics, sql.READ_TOPICS_SQL),
    "parse_topic_values": (catalog.parse_topic_values, sql.PARSE_TOPIC_VALUES_SQL),
    "threshold_command": (catalog.threshold_command, sql.THRESHOLD_COMMAND_SQL),
    "threshold_command_stream": (catalog.threshold_command_stream, sql.THRESHOLD_COMMAND_STREAM_SQL),
    "threshold_crossings": (catalog.threshold_crossings, sql.THRESHOLD_CROSSINGS_SQL),
    "rolling_mean": (catalog.rolling_mean, sql.ROLLING_MEAN_SQL),
    "rolling_mean_stream": (catalog.rolling_mean_stream, sql.ROLLING_MEAN_SQL),
    "window_correction_job": (catalog.window_correction_job, sql.WINDOW_CORRECTIONS_SQL),
    "silence_alert_stream": (catalog.silence_alert_stream, sql.SILENCE_ALERTS_SQL),
    "threshold_calibration": (catalog.threshold_calibration, sql.THRESHOLD_CALIBRATION_SQL),
    "room_usage_report": (catalog.room_usage_report, sql.ROOM_USAGE_SQL),
    "twin_sensor_check": (catalog.twin_sensor_check, sql.TWIN_SENSORS_SQL),
    "topic_feed_quality": (catalog.topic_feed_quality, sql.TOPIC_FEED_QUALITY_SQL),
}


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def run_sql(folder, query):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sensor_feed", "topic_feed", "sensor_sources", "presence_labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(query).fetchall()


def _coarse(row):
    return tuple(("f", round(v, 3)) if isinstance(v, float) else ("x", v) if v is not None else ("n", 0)
                 for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark, folder, name):
    """Rows only in the report and rows only in the SQL result (floats equal within 1e-9 relative)."""
    fn, query = CASES[name]
    got = sorted((tuple(normalise(v) for v in row) for row in fn(spark, folder).collect()), key=_coarse)
    want = sorted((tuple(normalise(v) for v in row) for row in run_sql(folder, query)), key=_coarse)
    exact_got, exact_want = collections.Counter(got), collections.Counter(want)
    extra, missing = exact_got - exact_want, exact_want - exact_got
    loose_extra = sorted(extra.elements(), key=_coarse)
    loose_missing = sorted(missing.elements(), key=_coarse)
    unmatched_extra, pool = [], list(loose_missing)
    for row in loose_extra:
        hit = next((i for i, cand in enumerate(pool)
                    if len(cand) == len(row) and all(_close(x, y) for x, y in zip(row, cand))), None)
        if hit is None:
            unmatched_extra.append(row)
        else:
            pool.pop(hit)
    return collections.Counter(unmatched_extra), collections.Counter(pool)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    extra, missing = compare(spark, folder, name)
    assert not extra and not missing, (name, list(extra.items())[:3], list(missing.items())[:3])
