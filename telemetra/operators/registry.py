"""Readings joined with the board registry (``sensor_sources``).

The registry has one row per board, so it is far smaller than the feed; the
joins are plain equi-joins on ``source_id`` and adaptive execution broadcasts
the registry once its measured size is under the broadcast threshold, or
splits the hot source's partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.timecols import ms_to_timestamp
from telemetra.functions.topics import data_type_of, sensor_of, source_of, with_topic_dimensions


def _registry(sources: DataFrame) -> DataFrame:
    return sources.select("source_id", "room", "building", "registered_at", "retired_at")


def enrich_readings(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Readings with series dimensions, the board's room and building, and ``in_registry``.

    Sensor and data type follow from the topic, so they are added after the join and not shuffled for it.
    """
    reg = _registry(sources).select("source_id", "room", "building", F.lit(True).alias("_known"))
    topic = F.col("topic")
    return (readings.withColumn("source_id", source_of(topic)).join(reg, "source_id", "left")
            .select("partition", "offset", "topic", "source_id", sensor_of(topic).alias("sensor"),
                    data_type_of(topic).alias("data_type"), "ts_ms", "value",
                    "room", "building", F.coalesce(F.col("_known"), F.lit(False)).alias("in_registry")))


def unregistered_sources(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Sources sending accepted readings without a registry row, with their volume and span."""
    per_source = (with_topic_dimensions(readings).groupBy("source_id")
                  .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("topic").alias("topics"),
                       F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")))
    return per_source.join(sources.select("source_id"), "source_id", "left_anti")


def readings_outside_service(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Per registered source, readings timed before registration or after retirement."""
    t = ms_to_timestamp(F.col("ts_ms"))
    df = with_topic_dimensions(readings).join(_registry(sources), "source_id")
    before = t < F.col("registered_at")
    after = F.col("retired_at").isNotNull() & (t >= F.col("retired_at"))
    return (df.groupBy("source_id")
            .agg(F.count_if(before).alias("before"), F.count_if(after).alias("after"))
            .where((F.col("before") > 0) | (F.col("after") > 0)))


def owned_readings(readings: DataFrame, sources: DataFrame) -> DataFrame:
    """Readings of registered sources in service at the reading's time (the allow-list)."""
    t = ms_to_timestamp(F.col("ts_ms"))
    reg = _registry(sources)
    df = with_topic_dimensions(readings).join(reg, "source_id")
    return (df.where((F.col("registered_at") <= t) &
                     (F.col("retired_at").isNull() | (t < F.col("retired_at"))))
            .select("partition", "offset", "topic", "ts_ms", "value"))
