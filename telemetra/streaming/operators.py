"""Streaming DataFrame transformations.

These take streaming DataFrames of broker records (the seven-column record
layout, from Kafka or from a file stream of landed records) and return
streaming DataFrames; ``telemetra.streaming.jobs`` starts them with sinks and
checkpoints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from telemetra.functions.text import utf8_text
from telemetra.operators import encode, presence, validate, windows
from telemetra.session import ship_package
from telemetra.sources import broker


#: How long a record is remembered, in broker time of its own partition.
REMEMBERED = pd.Timedelta(hours=1)
SEEN_OFFSETS = "first array<long>, last array<long>, latest array<long>"


def _join_ranges(first: np.ndarray, last: np.ndarray, latest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of offsets in order, neighbouring ones made one; ``latest`` is a range's greatest broker time."""
    order = np.argsort(first)
    first, last, latest = first[order], last[order], latest[order]
    starts = np.flatnonzero(np.concatenate([[True], first[1:] > last[:-1] + 1]))
    return first[starts], last[np.append(starts[1:], len(last)) - 1], np.maximum.reduceat(latest, starts)


def _drop_seen(key, batches, state):
    ranges = tuple(np.array(part, np.int64) for part in (state.get if state.exists else ([], [], [])))
    for batch in batches:
        offsets, (first, last, _) = batch["offset"].to_numpy(), ranges
        at = np.searchsorted(first, offsets, "right") - 1
        seen = at >= 0
        seen[seen] = offsets[seen] <= last[at[seen]]
        fresh = batch[~seen].drop_duplicates("offset")
        if len(fresh):
            new = fresh["offset"].to_numpy()
            ranges = _join_ranges(*map(np.concatenate, zip(ranges, (new, new, fresh["timestamp"].to_numpy()))))
            yield fresh
    kept = ranges[2] >= ranges[2].max() - REMEMBERED // pd.Timedelta(microseconds=1)
    state.update(tuple(part[kept].tolist() for part in ranges))


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Drop records whose (topic, partition, offset) was already seen.

    Offsets are nearly gapless, so what was seen is kept as a few ranges per partition, and ranges an hour
    of broker time behind their partition's newest record are forgotten: landed copies carry the
    same time.  Each partition has its own clock.  One watermark for all would drop new records of a topic
    that lags behind the others.  A partition is handled by one task, as when it is read from the broker.
    """
    schema = records.schema
    ship_package(records.sparkSession)
    as_micros = records.withColumn("timestamp", F.unix_micros("timestamp"))
    fresh = as_micros.groupBy("topic", "partition").applyInPandasWithState(
        _drop_seen, as_micros.schema, SEEN_OFFSETS, "append", GroupStateTimeout.NoTimeout)
    return fresh.withColumn("timestamp", F.timestamp_micros("timestamp")).select(*schema.names)


def readings_stream(records: DataFrame) -> DataFrame:
    """Accepted readings (``partition, offset, timestamp, topic, ts_ms, value``) of a record stream."""
    return validate.parse_readings_with_arrival(broker.read_multiplexed(records))


def sliding_stats_stream(records: DataFrame, size: str = windows.WINDOW_SIZE,
                         slide: str = windows.WINDOW_SLIDE, delay: str = windows.DISORDER) -> DataFrame:
    """Window statistics emitted once each, when the watermark passes the window's end.

    One watermark covers all series: the largest accepted event time minus
    ``delay``.  Rejected lines never move it.
    """
    readings = validate.parse_readings(broker.read_multiplexed(records))
    return windows.sliding_stats(windows.with_event_time(readings, delay), size, slide)


def downsample_stream(records: DataFrame, interval: str = "1 minute",
                      delay: str = windows.DISORDER) -> DataFrame:
    """Fixed buckets per raw topic, each appended once when the watermark closes it."""
    readings = validate.parse_readings(broker.read_multiplexed(records))
    return windows.downsample(windows.with_event_time(readings, delay), interval)


def presence_stream(records: DataFrame) -> DataFrame:
    """Presence flags for every CO2 reading; no window, so late rows are flagged too."""
    return presence.detect_presence(validate.parse_readings(broker.read_multiplexed(records)))


def analytics_stream(records: DataFrame, owner: str = encode.DEFAULT_OWNER,
                     delay: str = windows.DISORDER) -> DataFrame:
    """The analytics job's messages as a stream: closed-window statistics plus presence."""
    stats = encode.encode_stats_messages(
        windows.unpivot_stats(sliding_stats_stream(records, delay=delay)), owner)
    flags = encode.encode_presence_messages(presence_stream(records), owner)
    return encode.merge_outputs(stats, flags)


def quarantine_stream(records: DataFrame) -> DataFrame:
    return validate.rejected_records(records)


def topic_values_stream(records: DataFrame) -> DataFrame:
    """Valid numeric values of per-series records, twice-landed copies removed."""
    df = dedupe_stream(records).select("topic", "partition", "offset", "timestamp",
                                       utf8_text(F.col("value")).alias("payload"))
    return (validate.with_payload_value(df).where(F.col("value").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "value"))


def threshold_command_stream(records: DataFrame) -> DataFrame:
    """CO2 commands for each per-series CO2 reading as it arrives."""
    values = topic_values_stream(records)
    return (presence.threshold_command(values)
            .select("topic", "partition", "offset", "value", "command"))
