"""Every report and job, runnable over a folder of stored tables.

Each function takes a session and a folder holding ``sensor_feed``,
``topic_feed``, ``sensor_sources`` and ``presence_labels`` (one parquet table
each) and returns a DataFrame.  Jobs that write tables or run streams put
their files in a fresh folder below ``spark.checkpoint.dir`` and return what
they wrote.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import utf8_text
from telemetra.operators import encode, feed as feed_ops, labels, occupancy_model, presence, registry, rolling
from telemetra.operators import validate, windows
from telemetra.operators.windows import READINGS_PER_TASK
from telemetra.plans import analytics, control, history, open_data, silence
from telemetra.plans.feed import (feed_lines, feed_readings, feed_records, topic_feed, topic_records,
                                  topic_values)
from telemetra.session import run_folder
from telemetra.sinks.tables import finished_runs, read_runs
from telemetra.sources import broker
from telemetra.sources.tables import read_table, stream_table
from telemetra.streaming import jobs as stream_jobs
from telemetra.streaming import operators as stream_ops


# --- Reading and validating the feeds ---------------------------------------

def read_multiplexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the multiplexed topic with broker position and time; undecodable values kept as null."""
    return feed_lines(spark, tables_dir)


def read_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series records once each, with payload text and an arrival sequence per topic."""
    return topic_records(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", "payload", "seq")


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings (topic, time, value) of every line that passes validation."""
    return feed_readings(spark, tables_dir)


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its validation outcome, and series dimensions when accepted."""
    return validate.classify_lines(feed_lines(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine table and returns its rows."""
    path = f"{run_folder(spark, 'quarantine')}/quarantine"
    validate.rejected_records(feed_records(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records (``topic, partition, offset, timestamp``) with their validation ``outcome``."""
    lines = feed_records(spark, tables_dir).select(
        F.col("topic").alias("record_topic"), "partition", "offset", "timestamp",
        utf8_text(F.col("value")).alias("line"))
    return (validate.with_outcome(lines).drop("topic", "ts_ms", "value")
            .withColumnRenamed("record_topic", "topic"))


def rejection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per broker hour and reason, with their share of the hour's input."""
    subscribed = F.col("topic") == broker.MULTIPLEXED_TOPIC
    return feed_ops.rejection_summary(_classified(spark, tables_dir).where(subscribed))


def arrival_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct records, accepted and rejected lines per broker minute."""
    return feed_ops.arrival_rate(_classified(spark, tables_dir))


def topic_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue of accepted raw topics: source, sensor, type, reading count and time span."""
    return feed_ops.topic_dimensions(feed_readings(spark, tables_dir))


def parse_topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes non-numeric payloads to a quarantine table and returns the numeric readings."""
    records = topic_records(spark, tables_dir)
    validate.rejected_topic_values(records).write.parquet(f"{run_folder(spark, 'topic-quarantine')}/quarantine")
    return validate.parse_topic_values(records)


def dedupe_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The multiplexed archive with twice-landed records removed."""
    return broker.dedupe_records(feed_records(spark, tables_dir))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once under different offsets."""
    return feed_ops.redelivered_lines(broker.dedupe_records(feed_records(spark, tables_dir)))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing broker offsets between landed ones, per topic and partition."""
    return feed_ops.offset_gaps(feed_records(spark, tables_dir))


def topic_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per per-series topic: rows landed, distinct records, valid and quarantined payloads."""
    return feed_ops.topic_feed_quality(topic_feed(spark, tables_dir))


# --- Window statistics --------------------------------------------------------

def _window_parts(spark: SparkSession, tables_dir: str, per_task: int | None = None) -> int:
    return windows.parts_for(feed_records(spark, tables_dir).count(), per_task or READINGS_PER_TASK)


def _gathered_in(spark: SparkSession, tables_dir: str) -> int | None:
    """In how many parts to bring readings together for their windows; a short feed is left to Spark.

    Raises the session's number of parts that a shuffle starts with, never lowers it, so that finished windows are dealt
    as finely; Spark joins small parts of these again.
    """
    at_first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    now = spark.conf.get(at_first, None) or spark.conf.get("spark.sql.shuffle.partitions")
    parts = _window_parts(spark, tables_dir)
    if parts > int(now):
        spark.conf.set(at_first, parts)
    return parts if parts > windows.LEAST_TASKS else None


def sliding_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, max and mean per raw topic over 5-minute windows sliding by 30 seconds."""
    return windows.sliding_stats(feed_readings(spark, tables_dir), gathered_in=_gathered_in(spark, tables_dir))


def sliding_stats_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics as one row per window and statistic, as published."""
    return windows.unpivot_stats(sliding_stats(spark, tables_dir))


def sliding_stats_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics per normalised series (topics differing in case merge)."""
    return windows.sliding_stats_by_series(feed_readings(spark, tables_dir),
                                           gathered_in=_gathered_in(spark, tables_dir))


def downsample_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute buckets of count, min, max and mean per raw topic."""
    return windows.downsample(feed_readings(spark, tables_dir), "1 minute")


def downsample_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly buckets per normalised series, NaN counted apart."""
    return windows.downsample_series_hourly(feed_readings(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and UTC day: count, first and last time, finite extremes and mean."""
    return windows.daily_summary(feed_readings(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each sensor channel by UTC hour of day, across sources."""
    return windows.hourly_profile(feed_readings(spark, tables_dir))


def aligned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five channels of each source side by side per 30-second bucket."""
    return windows.aligned_readings(feed_readings(spark, tables_dir))


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and 30-second bucket: last value, bucket mean and the sliding window ending there."""
    return windows.compare_methods(feed_readings(spark, tables_dir))


# --- Series health -------------------------------------------------------------

def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest reading of every raw series, for a live dashboard."""
    return feed_ops.latest_readings(feed_readings(spark, tables_dir, arrival=True))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: gaps over one minute between consecutive reading times of a series."""
    return feed_ops.reading_gaps(feed_readings(spark, tables_dir))


def series_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, median and maximum interval between reading times of each series."""
    return feed_ops.series_cadence(feed_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrive behind the 5-second watermark over all series."""
    return feed_ops.late_readings(feed_readings(spark, tables_dir, deduped=True, arrival=True))


def window_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows that the live job published wrongly or never, because readings came late, as published and complete."""
    table = f"{run_folder(spark, 'window-corrections')}/corrections"
    history.correct_windows(feed_readings(spark, tables_dir, deduped=True, arrival=True), table)
    return history.read_corrections(spark, table)


def twin_sensor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily medians of each board's two thermometers and two light meters, and how far they lie apart."""
    return windows.twin_sensor_check(feed_readings(spark, tables_dir, deduped=True))


def source_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per board and day against the 15-second cadence."""
    return feed_ops.source_completeness(feed_readings(spark, tables_dir, deduped=True))


def top_series_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest raw series of each UTC day, to spot flooding sensors."""
    return feed_ops.top_series_by_day(feed_readings(spark, tables_dir))


def ingest_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact arrival-delay summary per source."""
    return feed_ops.ingest_delay_stats(feed_readings(spark, tables_dir, deduped=True, arrival=True))


def approx_ingest_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per source."""
    return feed_ops.approx_ingest_delay(feed_readings(spark, tables_dir, deduped=True, arrival=True))


def approx_active_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of reporting sources per UTC hour."""
    return feed_ops.approx_active_sources(feed_readings(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per normalised series."""
    return feed_ops.approx_value_quantiles(feed_readings(spark, tables_dir))


# --- Registry ----------------------------------------------------------------------

def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_sources")


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with series dimensions and the board's room and building."""
    return registry.enrich_readings(feed_readings(spark, tables_dir), _sources(spark, tables_dir))


def unregistered_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources sending readings without a registry row."""
    return registry.unregistered_sources(feed_readings(spark, tables_dir), _sources(spark, tables_dir))


def readings_outside_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings timed before a board's registration or after its retirement."""
    return registry.readings_outside_service(feed_readings(spark, tables_dir), _sources(spark, tables_dir))


def owned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of registered boards in service at the reading's time."""
    return registry.owned_readings(feed_readings(spark, tables_dir), _sources(spark, tables_dir))


# --- Presence and control ---------------------------------------------------------

def _presence(spark: SparkSession, tables_dir: str, deduped: bool = False) -> DataFrame:
    return presence.detect_presence(feed_readings(spark, tables_dir, deduped=deduped, arrival=True),
                                    keep=("timestamp",))


def detect_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy flag (CO2 >= 700) for every SCD41 CO2 reading."""
    return presence.detect_presence(feed_readings(spark, tables_dir))


def occupancy_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's newest CO2 reading and occupancy."""
    return presence.occupancy_status(_presence(spark, tables_dir))


def occupancy_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive occupied CO2 readings per source."""
    return presence.occupancy_episodes(_presence(spark, tables_dir, deduped=True))


def occupancy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of CO2 readings flagged occupied per source and UTC hour."""
    return presence.occupancy_hourly(detect_presence(spark, tables_dir))


def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current occupancy per room from the newest state of its registered boards."""
    return presence.room_occupancy(occupancy_status(spark, tables_dir), _sources(spark, tables_dir))


def presence_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the CO2 rule with observed occupancy labels, per source."""
    return labels.presence_rule_accuracy(_presence(spark, tables_dir, deduped=True),
                                         read_table(spark, tables_dir, "presence_labels"))


def threshold_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CO2 level that agrees best with observed occupancy, per source and for all sources together."""
    return labels.threshold_calibration(_presence(spark, tables_dir, deduped=True),
                                        read_table(spark, tables_dir, "presence_labels"))


def room_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and day: how much of the observed time it was occupied."""
    return presence.room_usage_report(presence.detect_presence(owned_readings(spark, tables_dir)),
                                      _sources(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping occupancy labels of one source that disagree."""
    return labels.label_conflicts(read_table(spark, tables_dir, "presence_labels"))


def occupancy_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of a model trained on the observation labels."""
    aligned = windows.aligned_readings(feed_readings(spark, tables_dir, deduped=True))
    return occupancy_model.occupancy_classifier(aligned, read_table(spark, tables_dir, "presence_labels"))


def threshold_command(spark: SparkSession, tables_dir: str) -> DataFrame:
    """yes/no ventilation command for every per-series CO2 reading (CO2 > 700)."""
    return (presence.threshold_command(topic_values(spark, tables_dir))
            .select("topic", "partition", "offset", "seq", "value", "command"))


def threshold_crossings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 commands that differ from the topic's previous command."""
    return presence.threshold_crossings(presence.threshold_command(topic_values(spark, tables_dir)))


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the last 20 valid light readings per topic, on every second reading."""
    return rolling.rolling_mean(topic_values(spark, tables_dir, numbered=False))


# --- Messages and jobs ---------------------------------------------------------------

def encode_stats_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics rendered as outbound topic and two-decimal payload."""
    return encode.encode_stats_messages(sliding_stats_long(spark, tables_dir))


def encode_presence_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence flag and CO2 echo messages for every CO2 reading."""
    return encode.encode_presence_messages(detect_presence(spark, tables_dir))


def encode_control_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling light means and CO2 commands as messages for their topics."""
    values = topic_values(spark, tables_dir, numbered=False)
    return encode.encode_control_messages(rolling.rolling_mean(values), presence.threshold_command(values))


def analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics job: quarantine, published statistics and presence messages."""
    return analytics.run_analytics_job(spark, feed_records(spark, tables_dir), run_folder(spark, "analytics"),
                                       console=True)


def control_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control job: quarantine and routed rolling-mean and command messages."""
    return control.run_control_job(spark, topic_feed(spark, tables_dir),
                                   run_folder(spark, "control"))


def write_multiplexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the analytics job publishes on its output topic."""
    work = run_folder(spark, "analytics")
    analytics.run_analytics_job(spark, feed_records(spark, tables_dir), work)
    return read_runs(spark, work, "output").select("value")


def write_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints every message of the analytics job on standard output and returns the lines."""
    work = run_folder(spark, "analytics")
    analytics.run_analytics_job(spark, feed_records(spark, tables_dir), work, console=True)
    return read_runs(spark, work, "output").select(F.col("value").alias("line"))


def write_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the control job publishes, each on its destination topic."""
    work = run_folder(spark, "control")
    control.run_control_job(spark, topic_feed(spark, tables_dir), work)
    return read_runs(spark, work, "output").select("topic", "value")


# --- History ------------------------------------------------------------------------------

def history_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-partitioned history of accepted readings, merged so reruns add nothing twice."""
    work = run_folder(spark, "history")
    history.archive_increment(feed_records(spark, tables_dir), f"{work}/archive", f"{work}/quarantine")
    return history.read_archive(spark, f"{work}/archive")


def csv_log_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings logged as CSV per UTC day; returns the records written."""
    path = f"{run_folder(spark, 'csv-log')}/log"
    history.export_csv_log(feed_readings(spark, tables_dir), path)
    return history.read_csv_log(spark, path, with_day=True)


def csv_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CSV reading log read back with its declared schema."""
    path = f"{run_folder(spark, 'csv-log')}/log"
    history.export_csv_log(feed_readings(spark, tables_dir), path)
    return history.read_csv_log(spark, path)


def open_data_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written for sharing, boards under pseudonyms.

    The session setting ``telemetra.export.secret`` keeps pseudonyms the same between exports; without it
    each export has its own, which nobody can compute again.
    """
    secret = spark.conf.get("telemetra.export.secret", None) or secrets.token_hex()
    return open_data.export_open_data(feed_readings(spark, tables_dir, deduped=True),
                                      f"{run_folder(spark, 'open-data')}/readings", secret)


def occupancy_status_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source occupancy state table kept current by merging the feed."""
    table = f"{run_folder(spark, 'occupancy-state')}/state"
    history.merge_occupancy_state(_presence(spark, tables_dir), table)
    return history.occupancy_state(spark, table)


def downsample_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bucket history maintained by merging feed increments."""
    work = run_folder(spark, "downsample-history")
    history.merge_downsample_history(feed_records(spark, tables_dir), f"{work}/archive", f"{work}/buckets")
    return history.read_downsample_history(spark, f"{work}/buckets")


# --- Streams ------------------------------------------------------------------------------

MESSAGE_SCHEMA = "topic string, payload string"
COMMAND_SCHEMA = "topic string, partition int, offset long, value double, command string"
#: More than a task of stored readings has, as every part of a stream's state is a store of its own.
READINGS_PER_STATE_PART = 500_000


def _drain_to_files(spark: SparkSession, name: str, stream: DataFrame, mode: str = "append") -> DataFrame:
    work = run_folder(spark, name)
    stream_jobs.drain(stream_jobs.to_files(stream, f"{work}/out", f"{work}/checkpoint", mode=mode,
                                           available_now=True))
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "sensor_feed")


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_feed")


def sliding_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding statistics as a stream, each window emitted once when closed."""
    with stream_jobs.state_parts(spark, _window_parts(spark, tables_dir, READINGS_PER_STATE_PART)):
        return _drain_to_files(spark, "sliding-stats-stream",
                               stream_ops.sliding_stats_stream(_feed_stream(spark, tables_dir)))


def downsample_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute buckets appended as the watermark closes them."""
    return _drain_to_files(spark, "downsample-stream",
                           stream_ops.downsample_stream(_feed_stream(spark, tables_dir)))


def presence_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence flags for every CO2 reading as the feed streams in."""
    return _drain_to_files(spark, "presence-stream", stream_ops.presence_stream(_feed_stream(spark, tables_dir)))


def analytics_job_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of the streaming analytics job (its quarantine is written alongside)."""
    work = run_folder(spark, "analytics-stream")
    with stream_jobs.state_parts(spark, _window_parts(spark, tables_dir, READINGS_PER_STATE_PART)):
        queries = stream_jobs.start_analytics_job(_feed_stream(spark, tables_dir), work, available_now=True)
    for query in queries.values():
        stream_jobs.drain(query)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/out")


def quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines appended to a quarantine table as they arrive."""
    return _drain_to_files(spark, "quarantine-stream",
                           stream_ops.quarantine_stream(_feed_stream(spark, tables_dir)))


def dedupe_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with twice-landed records dropped while it streams."""
    return _drain_to_files(spark, "dedupe-stream", stream_ops.dedupe_stream(_feed_stream(spark, tables_dir)))


def threshold_command_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 commands emitted as per-series readings arrive, and routed to the actuator topics."""
    work = run_folder(spark, "command-stream")
    for query in stream_jobs.start_commands(_topic_stream(spark, tables_dir), work, available_now=True).values():
        stream_jobs.drain(query)
    return spark.read.schema(COMMAND_SCHEMA).parquet(f"{work}/commands")


def _control_stream(spark: SparkSession, tables_dir: str, table: str, schema: str) -> DataFrame:
    """One table of the streaming control job's runs; none if no record came."""
    work = run_folder(spark, "control-stream")
    stream_jobs.drain(stream_jobs.start_control_job(_topic_stream(spark, tables_dir), work, available_now=True))
    return read_runs(spark, work, table) if finished_runs(spark, work) else spark.createDataFrame([], schema)


def rolling_mean_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling light means with state carried across micro-batches and restarts."""
    return _control_stream(spark, tables_dir, "means",
                           "topic string, partition int, offset long, k long, n long, avg double").select(
                               "topic", "partition", "offset", "k", "n", "avg")


def control_job_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed messages of the streaming control job (bad payloads quarantined alongside)."""
    return _control_stream(spark, tables_dir, "output", "topic string, value string").select(
        "topic", F.col("value").alias("payload"))


def occupancy_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source occupancy state updated as the feed streams in."""
    work = run_folder(spark, "occupancy-stream")
    stream_jobs.drain(stream_jobs.occupancy_state_stream(_feed_stream(spark, tables_dir), f"{work}/state",
                                                         f"{work}/checkpoint", available_now=True))
    return history.occupancy_state(spark, f"{work}/state")


def silence_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of every board, raised and cleared as the feed streams in."""
    work = run_folder(spark, "silence-stream")
    stream_jobs.drain(stream_jobs.silence_alert_stream(_feed_stream(spark, tables_dir), f"{work}/heard",
                                                       f"{work}/checkpoint", available_now=True))
    return silence.silence_alerts(spark, f"{work}/heard")


def history_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings appended to the history table once per record."""
    work = run_folder(spark, "history-stream")
    stream_jobs.drain(stream_jobs.history_archive_stream(_feed_stream(spark, tables_dir), f"{work}/archive",
                                                         f"{work}/checkpoint", available_now=True))
    return history.read_archive(spark, f"{work}/archive")
