"""Event-time window statistics: sliding windows, fixed buckets, summaries.

Grouping keys always include a time bucket, so a flooding series spreads over
many groups; Spark aggregates partially before the shuffle (map-side combine),
which keeps the exchange small however many readings a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import (MIN_EPOCH_MS, MS_PER_HOUR, floor_ms, ms_to_timestamp, timestamp_ms,
                                          utc_day)
from telemetra.functions.topics import data_type_of, sensor_of, source_of, with_topic_dimensions

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "30 seconds"
DISORDER = "5 seconds"
READINGS_PER_TASK = 250_000
LEAST_TASKS = 8
# Into more parts than this (the default of spark.shuffle.sort.bypassMergeThreshold), a task that deals rows out first
# sorts them all in memory, which takes more than the windows do. Larger shares are better up to the number below.
UNSORTED_PARTS = 200
MOST_READINGS_PER_TASK = 2_000_000


def parts_for(readings: int, per_task: int = READINGS_PER_TASK) -> int:
    """How many tasks should share so many readings, for a task's memory to stay bounded however long the feed is."""
    wanted = max(LEAST_TASKS, -(-readings // per_task))
    return max(min(wanted, UNSORTED_PARTS), -(-readings // MOST_READINGS_PER_TASK))


def stat_columns(value: str = "value") -> list[Column]:
    """``min``, ``max``, ``avg`` with the feed's NaN rules.

    min and max skip NaN unless every value is NaN (then NaN); the mean is
    NaN as soon as one value is; infinities follow IEEE arithmetic.
    """
    v = F.col(value)
    return [F.min(v).alias("min"),  # Spark orders NaN above every number
            F.coalesce(F.max(F.when(~F.isnan(v), v)), F.max(v)).alias("max"),
            F.avg(v).alias("avg")]


# Windows are computed on event time counted from 0001-01-01 instead of 1970:
# a stream's first watermark is the 1970 epoch, and readings timed before it
# would otherwise count as late.  The shift is a whole number of days, so
# every window and bucket keeps its epoch alignment; results are shifted back.
EVENT_TIME_SHIFT_MS = MIN_EPOCH_MS


def with_event_time(readings: DataFrame, delay: str | None = None) -> DataFrame:
    """Add ``event_time`` (shifted, see ``EVENT_TIME_SHIFT_MS``) from the reading's own ``ts_ms``.

    With ``delay`` the column carries a watermark (for streams): the largest
    event time seen minus ``delay``, one watermark for all series.
    """
    df = readings.withColumn("event_time", ms_to_timestamp(F.col("ts_ms") - EVENT_TIME_SHIFT_MS))
    return df.withWatermark("event_time", delay) if delay else df


def _windowed(df: DataFrame, by: Sequence[str], size: str, slide: str | None) -> DataFrame:
    if "event_time" not in df.columns:
        df = with_event_time(df)
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return df.groupBy(*by, win.alias("w"))


def _unshift(ts: str) -> Column:
    """Window bound back on the real time line."""
    return ms_to_timestamp(timestamp_ms(F.col(ts)) + EVENT_TIME_SHIFT_MS)


def sliding_stats(readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                  by: Sequence[str] = ("topic",), with_count: bool = False, parts: int | None = None,
                  gathered_in: int | None = None) -> DataFrame:
    """Minimum, maximum and mean per group and sliding event-time window.

    Windows are epoch-aligned and half-open, ``[start, start + size)``, so each
    reading falls in ``size / slide`` windows; empty windows emit nothing.
    Output: ``*by, window_start, window_end, [n,] min, max, avg``.

    The feed mixes all series, so a part of it has few readings of any window, but a share in very many.
    Readings of a group and hour are therefore brought together before windows multiply them: each task
    then holds little more than its own windows.

    A task's memory grows with its windows.  For stored readings ``parts`` therefore says how many tasks share
    them (see ``parts_for``); without it, and for streams, the session's number of shuffle partitions does.
    ``gathered_in`` sets only in how many parts readings are brought together, which Spark then does not join: it
    judges parts by their compressed size before windows multiply them.
    """
    aggs = ([F.count(F.lit(1)).alias("n")] if with_count else []) + stat_columns()
    if parts:
        size_ms, slide_ms = (pd.Timedelta(length) // pd.Timedelta(milliseconds=1) for length in (size, slide))
        return (_in_window_blocks(readings.select(*by, "ts_ms", "value"), by, size_ms, slide_ms, parts)
                .groupBy(*by, "block", "start_ms").agg(*aggs)
                .select(*by, ms_to_timestamp(F.col("start_ms")).alias("window_start"),
                        ms_to_timestamp(F.col("start_ms") + size_ms).alias("window_end"),
                        *(["n"] if with_count else []), "min", "max", "avg"))
    times = [c for c in ("ts_ms", "event_time") if c in readings.columns]
    readings = (readings.select(*by, *times, "value")
                .repartition(*([gathered_in] if gathered_in else []), *by, floor_ms(F.col("ts_ms"), MS_PER_HOUR)))
    return (_windowed(readings, by, size, slide).agg(*aggs)
            .select(*by, _unshift("w.start").alias("window_start"), _unshift("w.end").alias("window_end"),
                    *(["n"] if with_count else []), "min", "max", "avg"))


def _in_window_blocks(readings: DataFrame, by: Sequence[str], size_ms: int, slide_ms: int, parts: int) -> DataFrame:
    """Each reading once for every window that holds it (``start_ms``), all readings of a window in one task.

    Windows belong to a block of twelve window lengths by their start, and readings go to the blocks of their windows.
    """
    ts, block, block_ms = F.col("ts_ms"), F.col("block"), 12 * size_ms
    first, last = floor_ms(ts - size_ms, slide_ms) + slide_ms, floor_ms(ts, slide_ms)
    blocks = F.array_distinct(F.array(floor_ms(first, block_ms), floor_ms(last, block_ms)))
    # The first window of a block starts at a multiple of the slide, which need not divide the block.
    first_here = floor_ms(block - 1, slide_ms) + slide_ms
    last_here = floor_ms(block + block_ms - 1, slide_ms)
    return (readings.withColumn("block", F.explode(blocks)).repartition(parts, *by, "block")
            .withColumn("start_ms", F.explode(F.sequence(F.greatest(first, first_here), F.least(last, last_here),
                                                         F.lit(slide_ms)))))


def sliding_stats_by_series(readings: DataFrame, size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE,
                            gathered_in: int | None = None) -> DataFrame:
    """Sliding statistics per normalised series (topics differing in case merge)."""
    return sliding_stats(with_topic_dimensions(readings), size, slide,
                         by=("source_id", "sensor", "data_type"), with_count=True, gathered_in=gathered_in)


def unpivot_stats(stats: DataFrame, keys: Sequence[str] = ("topic", "window_start", "window_end")) -> DataFrame:
    """Three rows per window, labelled ``min``, ``max`` and ``avg``: ``*keys, stat, value``."""
    return stats.unpivot(list(keys), ["min", "max", "avg"], "stat", "value")


def downsample(readings: DataFrame, interval: str = "1 minute", by: Sequence[str] = ("topic",)) -> DataFrame:
    """Fixed epoch-aligned buckets: ``*by, bucket_start, n, min, max, avg``."""
    return (_windowed(readings, by, interval, None)
            .agg(F.count(F.lit(1)).alias("n"), *stat_columns())
            .select(*by, _unshift("w.start").alias("bucket_start"), "n", "min", "max", "avg"))


def downsample_series_hourly(readings: DataFrame) -> DataFrame:
    """Hourly buckets per normalised series; NaN counted apart, other stats skip it.

    Output: ``source_id, sensor, data_type, hour, n, n_nan, min, max, avg``
    where min/max/avg cover non-NaN values (null when there are none).
    """
    v = F.col("value")
    clean = F.when(~F.isnan(v), v)
    by = ["source_id", "sensor", "data_type"]
    return (_windowed(with_topic_dimensions(readings), by, "1 hour", None)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.isnan(v)).alias("n_nan"),
                 F.min(clean).alias("min"), F.max(clean).alias("max"), F.avg(clean).alias("avg"))
            .select(*by, _unshift("w.start").alias("hour"), "n", "n_nan", "min", "max", "avg"))


def finite(v: Column) -> Column:
    return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)


def daily_summary(readings: DataFrame) -> DataFrame:
    """One row per normalised series and UTC day: count, first/last time, finite extremes and mean."""
    by = ["source_id", "sensor", "data_type"]
    v = finite(F.col("value"))
    return (with_topic_dimensions(readings).withColumn("day", utc_day(F.col("ts_ms")))
            .groupBy(*by, "day")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("first_ts_ms"),
                 F.max("ts_ms").alias("last_ts_ms"), F.min(v).alias("min"), F.max(v).alias("max"),
                 F.avg(v).alias("avg")))


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean of finite values per sensor channel and UTC hour of day, across sources."""
    v = finite(F.col("value"))
    df = (with_topic_dimensions(readings)
          .withColumn("hour_of_day", F.pmod(F.floor(F.col("ts_ms") / 3_600_000), F.lit(24)).cast("int"))
          .where(v.isNotNull()))
    return (df.groupBy("sensor", "data_type", "hour_of_day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg"),
                 F.count_distinct("source_id").alias("sources")))


# Channels lined up side by side: output column, sensor, data type.
ALIGNED_CHANNELS = [
    ("co2", "SCD41", "co2"),
    ("temperature", "SCD41", "temperature"),
    ("humidity", "SCD41", "humidity"),
    ("air_pressure", "DPS310", "air_pressure"),
    ("illumination", "BH1750", "illumination"),
]


def aligned_readings(readings: DataFrame, bucket: str = "30 seconds") -> DataFrame:
    """One row per source and bucket with the mean of each of five channels (null when absent).

    Readings are tagged with their channel name, averaged per (source,
    bucket, channel) and pivoted into columns; other channels are dropped
    before the shuffle.
    """
    lookup = F.create_map(*[F.lit(x) for name, sensor, dtype in ALIGNED_CHANNELS
                            for x in (f"{sensor}/{dtype}", name)])
    key = F.concat(sensor_of(F.col("topic")), F.lit("/"), data_type_of(F.col("topic")))
    names = [name for name, _, _ in ALIGNED_CHANNELS]
    tagged = (readings.withColumns({"source_id": source_of(F.col("topic")),
                                    "channel": F.try_element_at(lookup, key)})
              .where(F.col("channel").isNotNull()))
    return (_windowed(tagged, ["source_id"], bucket, None).pivot("channel", names).agg(F.avg("value"))
            .select("source_id", _unshift("w.start").alias("bucket_start"), *names))


def _pane_end(slide_ms: int) -> Column:
    return floor_ms(F.col("ts_ms"), slide_ms) + slide_ms


def _block(end_ms: Column, slide_ms: int, slides_per_window: int) -> Column:
    """The stretch of twelve window lengths that a window belongs to by its end."""
    return floor_ms(end_ms, 12 * slides_per_window * slide_ms)


def _in_blocks(readings: DataFrame, slide_ms: int, slides_per_window: int) -> DataFrame:
    """Readings by topic and ``block``; the last ones of a block also in the next, whose first windows hold them.

    Every window then has all its readings in one task, and nothing has to be shuffled once windows multiply them.
    """
    first, last = (_block(_pane_end(slide_ms) + later * slide_ms, slide_ms, slides_per_window)
                   for later in (0, slides_per_window - 1))
    return (readings.withColumn("block", F.explode(F.array_distinct(F.array(first, last))))
            .repartition("topic", "block"))


def window_corrections(readings: DataFrame, delay_ms: int = 5000, slide_ms: int = 30_000,
                       slides_per_window: int = 10) -> DataFrame:
    """Sliding windows that a live job closed before all their readings had arrived, as published and complete.

    Takes readings with ``reached_ms`` (see ``with_time_reached``): the live job had closed every window
    that ends ``delay_ms`` or more before it.  Output: ``topic, window_start, window_end, n, missed, live_min,
    live_max, live_avg, min, max, avg``; the ``live_`` columns are null where nothing was published.

    Readings are first summed up by ``slide_ms`` pane and by how many of the pane's windows missed
    them; both results of a window come from these sums.
    """
    v, larger = F.col("value"), F.col("pane_max")
    closed = F.floor((F.col("reached_ms") - delay_ms - _pane_end(slide_ms)) / slide_ms) + 1
    missed_by = F.least(F.greatest(F.coalesce(closed, F.lit(0)), F.lit(0)), F.lit(slides_per_window)).cast("int")
    noted = readings.select("topic", "ts_ms", "value", missed_by.alias("missed_by"))
    panes = (_in_blocks(noted, slide_ms, slides_per_window)
             .groupBy("topic", "block", _pane_end(slide_ms).alias("pane_ms"), "missed_by")
             .agg(F.count("*").alias("n"), F.sum(v).alias("total"), F.min(v).alias("pane_min"),
                  F.coalesce(F.max(F.when(~F.isnan(v), v)), F.max(v)).alias("pane_max")))
    live = F.col("later") >= F.col("missed_by")

    def stats(where: Column, prefix: str) -> list[Column]:
        low, high = F.when(where, F.col("pane_min")), F.when(where, larger)
        return [F.min(low).alias(f"{prefix}min"),
                F.coalesce(F.max(F.when(~F.isnan(larger), high)), F.max(high)).alias(f"{prefix}max"),
                (F.sum(F.when(where, F.col("total"))) / F.sum(F.when(where, F.col("n")))).alias(f"{prefix}avg")]

    return (panes.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(slides_per_window - 1))))
            .withColumn("end_ms", F.col("pane_ms") + F.col("later") * slide_ms)
            .where(_block(F.col("end_ms"), slide_ms, slides_per_window) == F.col("block"))
            .groupBy("topic", "block", "end_ms")
            .agg(F.sum("n").alias("n"), F.sum(F.when(~live, F.col("n"))).alias("missed"),
                 *stats(live, "live_"), *stats(F.lit(True), ""))
            .where("missed > 0")
            .select("topic", ms_to_timestamp(F.col("end_ms") - slides_per_window * slide_ms).alias("window_start"),
                    ms_to_timestamp(F.col("end_ms")).alias("window_end"), "n", "missed",
                    "live_min", "live_max", "live_avg", "min", "max", "avg"))


#: Sensors of one board that measure the same: quantity, then sensor and data type of both.
TWINS = [
    ("temperature", ("SCD41", "temperature"), ("DPS310", "temperature")),
    ("illumination", ("BH1750", "illumination"), ("RPR", "0521rs_illumination")),
]


def twin_sensor_check(readings: DataFrame, bucket_ms: int = 30_000) -> DataFrame:
    """How far the twin sensors of each board lie apart, per UTC day.

    Both are averaged over buckets of ``bucket_ms``; only buckets with both count.  Output: ``source_id,
    quantity, day, n, median_first, median_second, median_abs_diff``, exact medians over the day's buckets.
    """
    channel = F.concat(sensor_of(F.col("topic")), F.lit("/"), data_type_of(F.col("topic")))
    quantity, value = F.lit(None).cast("string"), finite(F.col("value"))
    for name, *pair in TWINS:
        quantity = F.when(channel.isin(["/".join(twin) for twin in pair]), name).otherwise(quantity)
    firsts = ["/".join(first) for _, first, _ in TWINS]
    both = (readings.select(source_of(F.col("topic")).alias("source_id"), quantity.alias("quantity"),
                            channel.isin(firsts).alias("first"), floor_ms(F.col("ts_ms"), bucket_ms).alias("bucket"),
                            value.alias("value"))
            .where("quantity IS NOT NULL AND value IS NOT NULL")
            .groupBy("source_id", "quantity", "bucket")
            .agg(F.avg(F.when(F.col("first"), F.col("value"))).alias("a"),
                 F.avg(F.when(~F.col("first"), F.col("value"))).alias("b"))
            .where("a IS NOT NULL AND b IS NOT NULL"))
    return (both.groupBy("source_id", "quantity", utc_day(F.col("bucket")).alias("day"))
            .agg(F.count("*").alias("n"), F.median("a").alias("median_first"), F.median("b").alias("median_second"),
                 F.median(F.abs(F.col("a") - F.col("b"))).alias("median_abs_diff")))


def compare_methods(readings: DataFrame, bucket_ms: int = 30_000, panes_per_window: int = 10) -> DataFrame:
    """Per raw topic and 30-second bucket: last raw value, bucket mean, and the sliding
    window ending with the bucket (min, max, mean).

    The readings are parsed and aggregated once, into 30-second panes that
    carry their count, sum, NaN-aware extremes and last value; each sliding
    window is then combined from its ten panes rather than from the readings
    again.
    """
    v, larger = F.col("value"), F.col("pane_max")
    panes = (_in_blocks(readings.select("topic", "ts_ms", "value", "partition", "offset"), bucket_ms, panes_per_window)
             .groupBy("topic", "block", _pane_end(bucket_ms).alias("end_ms"))
             .agg(F.max_by("value", F.struct("ts_ms", "partition", "offset")).alias("last_value"),
                  F.count(F.lit(1)).alias("n"), F.sum(v).alias("total"), F.min(v).alias("pane_min"),
                  F.coalesce(F.max(F.when(~F.isnan(v), v)), F.max(v)).alias("pane_max")))
    window = (Window.partitionBy("topic", "block").orderBy("end_ms")
              .rangeBetween(-(panes_per_window - 1) * bucket_ms, Window.currentRow))
    return (panes.withColumns({
                "window_min": F.min("pane_min").over(window),
                "window_max": F.coalesce(F.max(F.when(~F.isnan(larger), larger)).over(window),
                                         F.max(larger).over(window)),
                "window_avg": F.sum("total").over(window) / F.sum("n").over(window)})
            .where(_block(F.col("end_ms"), bucket_ms, panes_per_window) == F.col("block"))
            .select("topic", ms_to_timestamp(F.col("end_ms")).alias("bucket_end"), "last_value",
                    (F.col("total") / F.col("n")).alias("bucket_avg"), "window_min", "window_max", "window_avg"))
