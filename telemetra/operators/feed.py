"""Feed-quality and series-health reports over broker records and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import utf8_text
from telemetra.functions.timecols import (MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, floor_ms, ms_to_timestamp,
                                          timestamp_ms, truncate_timestamp, utc_day)
from telemetra.functions.topics import source_of, with_topic_dimensions
from telemetra.operators.ordering import scan_in_order
from telemetra.operators.validate import ACCEPTED
from telemetra.session import as_table
from telemetra.sources.broker import MULTIPLEXED_TOPIC

_NEWEST = ["ts_ms", "timestamp", "partition", "offset"]


def topic_dimensions(readings: DataFrame) -> DataFrame:
    """Catalogue of raw topics with their dimensions, reading count and time span."""
    return (readings.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("first_ts_ms"),
                 F.max("ts_ms").alias("last_ts_ms"))
            .transform(with_topic_dimensions)
            .select("topic", "source_id", "sensor", "data_type", "n", "first_ts_ms", "last_ts_ms"))


def latest_readings(readings: DataFrame) -> DataFrame:
    """Newest reading per raw topic (greatest ``ts_ms``, ties to the latest arrival)."""
    cols = ["ts_ms", "value", "partition", "offset"]
    best = F.max_by(F.struct(*cols), F.struct(*_NEWEST)).alias("best")
    return readings.groupBy("topic").agg(best).select("topic", *[F.col(f"best.{c}").alias(c) for c in cols])


def redelivered_lines(records: DataFrame) -> DataFrame:
    """Lines held by two or more distinct broker records (redelivered with a new offset).

    Input: records landed once each.  Most lines are unique, so grouping by
    the full text would shuffle every line.  A first pass counts a 64-bit
    hash of each line instead (partially aggregated, eight bytes per record
    cross the network); only records whose hash occurs twice or more (a
    collision merely adds a candidate) are grouped by their exact text.
    """
    lines = (records.select(utf8_text(F.col("value")).alias("line"), "timestamp")
             .where(F.col("line").isNotNull())
             .withColumn("_h", F.xxhash64("line")))
    repeated = lines.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (lines.join(repeated, "_h", "left_semi")
            .groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .where(F.col("copies") >= 2))


def offset_gaps(records: DataFrame, chunk_offsets: int = 1_000_000) -> DataFrame:
    """Missing offsets between landed ones, per broker topic and partition."""
    offsets = records.select("topic", "partition", "offset").distinct()
    df = scan_in_order(offsets, ["topic", "partition"], ["offset"],
                       chunk=F.floor(F.col("offset") / chunk_offsets), previous="prev", carry=["offset"])
    a = F.col("prev.offset")
    return (df.where(F.col("offset") > a + 1)
            .select("topic", "partition", (a + 1).alias("first_missing"),
                    (F.col("offset") - 1).alias("last_missing"),
                    (F.col("offset") - a - 1).alias("missing")))


def arrival_rate(classified: DataFrame) -> DataFrame:
    """Records, distinct records, accepted and rejected rows per broker minute.

    Rows of another broker topic than the multiplexed one are records, and count as rejected.

    Input: broker records with their validation ``outcome``.  Distinct records
    are counted per minute; copies of a record share its broker time, so they
    fall in the same minute.
    """
    minute = truncate_timestamp(F.col("timestamp"), MS_PER_MINUTE)
    df = classified.withColumn("minute", minute)
    per_record = (df.groupBy("minute", "topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if((F.col("outcome") == ACCEPTED) & (F.col("topic") == MULTIPLEXED_TOPIC)).alias("acc")))
    return (per_record.groupBy("minute")
            .agg(F.sum("rows").alias("records"), F.count(F.lit(1)).alias("distinct_records"),
                 F.sum("acc").alias("accepted"))
            .withColumn("rejected", F.col("records") - F.col("accepted")))


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Rejected rows per broker hour and reason, with their share of the hour's rows."""
    df = classified.withColumn("hour", truncate_timestamp(F.col("timestamp"), MS_PER_HOUR))
    per_reason = (df.groupBy("hour", "outcome").agg(F.count(F.lit(1)).alias("n")))
    hour_total = F.sum("n").over(Window.partitionBy("hour"))
    return (per_reason.withColumn("total", hour_total)
            .where(F.col("outcome") != ACCEPTED)
            .select("hour", F.col("outcome").alias("reason"), "n",
                    (F.col("n") / F.col("total")).alias("share")))


def top_series_by_day(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` raw topics with most readings per UTC day, with their share of the day."""
    per = (readings.withColumn("day", utc_day(F.col("ts_ms")))
           .groupBy("day", "topic").agg(F.count(F.lit(1)).alias("readings")))
    day = Window.partitionBy("day")
    ranked = per.withColumns({
        "rank": F.row_number().over(day.orderBy(F.desc("readings"), F.col("topic").cast("binary"))),
        "share": F.col("readings") / F.sum("readings").over(day)})
    return ranked.where(F.col("rank") <= top).select("day", "rank", "topic", "readings", "share")


def _distinct_times_with_previous(readings: DataFrame, chunk_ms: int) -> DataFrame:
    times = readings.select("topic", "ts_ms").distinct()
    return scan_in_order(times, ["topic"], ["ts_ms"], chunk=floor_ms(F.col("ts_ms"), chunk_ms),
                         previous="prev", carry=["ts_ms"])


def reading_gaps(readings: DataFrame, min_gap_ms: int = 60_000, chunk_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between consecutive distinct reading times of a topic."""
    df = _distinct_times_with_previous(readings, chunk_ms)
    gap = F.col("ts_ms") - F.col("prev.ts_ms")
    return (df.where(gap > min_gap_ms)
            .select("topic", F.col("prev.ts_ms").alias("gap_start_ms"), F.col("ts_ms").alias("gap_end_ms"),
                    gap.alias("gap_ms")))


def series_cadence(readings: DataFrame, chunk_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Count, exact median and maximum of the intervals between distinct times of a topic.

    The median comes from a histogram of interval lengths (one row per
    distinct length and topic), so no topic's intervals are gathered in one
    place; ranks in the histogram locate the middle one or two intervals.
    """
    diffs = (_distinct_times_with_previous(readings, chunk_ms)
             .where(F.col("prev").isNotNull())
             .select("topic", (F.col("ts_ms") - F.col("prev.ts_ms")).alias("d")))
    hist = diffs.groupBy("topic", "d").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("topic")
    upto = w.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumns({"hi": F.sum("c").over(upto), "total": F.sum("c").over(w),
                               "max_ms": F.max("d").over(w)})
    ranked = ranked.withColumn("lo", F.col("hi") - F.col("c") + 1)
    # Middle ranks: (total + 1) // 2 and total // 2 + 1 (equal for odd totals).
    m1 = F.floor((F.col("total") + 1) / 2)
    m2 = F.floor(F.col("total") / 2) + 1
    picks = ranked.select(
        "topic", "total", "max_ms",
        F.when((F.col("lo") <= m1) & (m1 <= F.col("hi")), F.col("d")).alias("v1"),
        F.when((F.col("lo") <= m2) & (m2 <= F.col("hi")), F.col("d")).alias("v2"))
    return (picks.groupBy("topic")
            .agg(F.first("total").alias("intervals"),
                 ((F.max("v1") + F.max("v2")) / 2.0).alias("median_ms"),
                 F.first("max_ms").alias("max_ms")))


def with_time_reached(readings: DataFrame, chunk_ms: int = 1000) -> DataFrame:
    """Add ``reached_ms``, the largest event time of all series that arrived before a reading (null for the first).

    Arrival is the total order ``(timestamp, partition, offset)`` over all
    series.  The running maximum is built in three steps: over the days of broker
    time (one row a day), over the ``chunk_ms`` slices of a day, and over the
    readings of a slice.  The readings are stored once, as two steps read them.
    """
    readings = as_table(readings)
    order = ["timestamp", "partition", "offset"]
    df = readings.withColumn("_slice", truncate_timestamp(F.col("timestamp"), chunk_ms))
    per_slice = df.groupBy("_slice").agg(F.max("ts_ms").alias("_slice_max"))
    per_slice = per_slice.withColumn("_day", truncate_timestamp(F.col("_slice"), MS_PER_DAY))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (per_slice.groupBy("_day").agg(F.max("_slice_max").alias("_day_max"))
            .select("_day", F.max("_day_max").over(earlier_days).alias("_before_day")))
    earlier_slices = Window.partitionBy("_day").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_slice.join(days, "_day").select("_slice", F.greatest(
        "_before_day", F.max("_slice_max").over(earlier_slices)).alias("_before"))
    in_slice = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.col("_before"), F.max("ts_ms").over(in_slice))
    return df.join(prefix, "_slice").withColumn("reached_ms", reached).drop("_slice", "_before")


def late_readings(readings: DataFrame, delay_ms: int = 5000, chunk_ms: int = 1000) -> DataFrame:
    """Readings behind the watermark: the largest event time seen before them minus ``delay_ms``."""
    wm = F.col("reached_ms") - delay_ms
    return (with_time_reached(readings, chunk_ms)
            .where(F.col("reached_ms").isNotNull() & (F.col("ts_ms") < wm))
            .select("partition", "offset", "topic", "ts_ms", wm.alias("watermark_ms"),
                    (wm - F.col("ts_ms")).alias("lateness_ms")))


def with_delay(readings: DataFrame) -> DataFrame:
    """Add ``source_id`` and ``delay_ms`` = broker time (ms, truncated) minus reading time."""
    return readings.withColumns({"source_id": source_of(F.col("topic")),
                                 "delay_ms": timestamp_ms(F.col("timestamp")) - F.col("ts_ms")})


def ingest_delay_stats(readings: DataFrame) -> DataFrame:
    """Per source: readings, largest delay, and how many arrive > 5 s or > 1 h late, or ahead."""
    d = F.col("delay_ms")
    return (with_delay(readings).groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max(d).alias("max_delay_ms"),
                 F.count_if(d > 5000).alias("over_5s"), F.count_if(d > 3_600_000).alias("over_1h"),
                 F.count_if(d < 0).alias("ahead")))


def approx_ingest_delay(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of arrival delay per source (mergeable sketches)."""
    q = F.percentile_approx("delay_ms", [0.5, 0.99], accuracy)
    return (with_delay(readings).groupBy("source_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source_id", "n", F.col("q")[0].cast("bigint").alias("p50_ms"),
                    F.col("q")[1].cast("bigint").alias("p99_ms")))


def approx_active_sources(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an approximate count of distinct sources per UTC hour (HyperLogLog++)."""
    return (readings.withColumn("hour", ms_to_timestamp(floor_ms(F.col("ts_ms"), MS_PER_HOUR)))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.greatest(F.approx_count_distinct(source_of(F.col("topic")), rsd), F.lit(1))
                 .alias("sources_approx")))


def approx_value_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per normalised series (NaN skipped)."""
    by = ["source_id", "sensor", "data_type"]
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (with_topic_dimensions(readings).where(~F.isnan("value"))
            .withColumn("day", utc_day(F.col("ts_ms")))
            .groupBy(*by, "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*by, "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def topic_feed_quality(records: DataFrame) -> DataFrame:
    """Per per-series topic: rows landed, distinct records, valid numeric and quarantined ones.

    Payloads are parsed row by row first, so the per-record aggregation holds
    only fixed-width values (a count and the parsed number).
    """
    from telemetra.operators.validate import with_payload_value
    parsed = with_payload_value(records.select("topic", "partition", "offset",
                                               utf8_text(F.col("value")).alias("payload")))
    per_record = (parsed.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows"), F.first("value").alias("value")))
    v = F.col("value")
    return (per_record.groupBy("topic")
            .agg(F.sum("rows").alias("loaded"), F.count(F.lit(1)).alias("records"),
                 F.count(v).alias("valid"),
                 F.count_if(F.isnan(v) | (F.abs(v) == float("inf"))).alias("nan_or_inf"))
            .select("topic", "loaded", "records", "valid", (F.col("records") - F.col("valid")).alias("invalid"),
                    "nan_or_inf"))


# Boards report each series about every 15 seconds: 5760 readings a day.
EXPECTED_PER_SERIES_DAY = 86_400_000 // 15_000


def source_completeness(readings: DataFrame) -> DataFrame:
    """Per source and UTC day: reporting series, readings, and readings against the expected cadence.

    Input: readings of records landed once.  ``completeness`` is readings
    divided by (series x 5760); a failing board or sensor shows as a low share.
    """
    return (readings.withColumns({"source_id": source_of(F.col("topic")), "day": utc_day(F.col("ts_ms"))})
            .groupBy("source_id", "day")
            .agg(F.count_distinct("topic").alias("series"), F.count(F.lit(1)).alias("readings"))
            .withColumn("expected", F.col("series") * EXPECTED_PER_SERIES_DAY)
            .withColumn("completeness", F.col("readings") / F.col("expected")))
