"""CO2-based occupancy: presence flags, actuator commands and occupancy reports.

Two thresholds coexist on purpose: a room is *occupied* at CO2 >= 700, while
the ventilation command is ``yes`` only above 700.  NaN is never occupied and
never ``yes`` (Spark orders NaN above every number, so it is excluded first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import strip_whitespace
from telemetra.functions.timecols import (MS_PER_DAY, MS_PER_MINUTE, floor_ms, ms_to_timestamp, truncate_timestamp,
                                          utc_day)
from telemetra.functions.topics import sensor_of, data_type_of, single_source_topic, source_of
from telemetra.operators.ordering import scan_in_order

CO2_THRESHOLD = 700.0


def occupied_at(value: Column, threshold: float = CO2_THRESHOLD) -> Column:
    return ~F.isnan(value) & (value >= threshold)


def command_for(value: Column, threshold: float = CO2_THRESHOLD) -> Column:
    return F.when(~F.isnan(value) & (value > threshold), "yes").otherwise("no")


def is_co2_reading(topic: Column) -> Column:
    """SCD41 CO2 series, by normalised sensor and type (so ``scd41-CO2`` counts)."""
    return (sensor_of(topic) == "SCD41") & (data_type_of(topic) == "co2")


def detect_presence(readings: DataFrame, threshold: float = CO2_THRESHOLD,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per SCD41 CO2 reading: ``partition, offset, source_id, ts_ms, value, occupied``.

    Stateless: every reading is flagged, however late it is.
    """
    return (readings.where(is_co2_reading(F.col("topic")))
            .select("partition", "offset", source_of(F.col("topic")).alias("source_id"), "ts_ms",
                    "value", occupied_at(F.col("value"), threshold).alias("occupied"), *keep))


def threshold_command(values: DataFrame, threshold: float = CO2_THRESHOLD) -> DataFrame:
    """``yes``/``no`` for every reading of a ``sensors-<source>-SCD41-co2`` topic.

    A level test on every reading, not an edge.  Input: per-series values
    (``topic, partition, offset, seq, value``); extra columns pass through.
    """
    return (values.where(single_source_topic(F.col("topic"), "SCD41-co2"))
            .withColumn("command", command_for(F.col("value"), threshold)))


def threshold_crossings(commands: DataFrame, chunk_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Commands that differ from the previous reading's command of the same topic.

    The topic's first command is kept too.  ``commands`` needs ``timestamp``
    (broker time, which orders ``seq``) so hot topics split into time chunks.
    """
    df = scan_in_order(commands, ["topic"], ["seq"],
                       chunk=truncate_timestamp(F.col("timestamp"), chunk_ms),
                       previous="prev", carry=["command"])
    return (df.where(F.col("prev").isNull() | (F.col("prev.command") != F.col("command")))
            .select("topic", "partition", "offset", "seq", "command"))


_NEWEST = ["ts_ms", "timestamp", "partition", "offset"]


def latest_per(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row with the greatest ``ts_ms`` per key, ties to the latest arrival.

    ``max_by`` aggregates partially before the shuffle, so a hot key costs one
    small row per task, not a sort of all its readings.
    """
    best = F.max_by(F.struct(*columns), F.struct(*_NEWEST)).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in columns])


def occupancy_status(presence: DataFrame) -> DataFrame:
    """Each source's newest CO2 reading and occupancy: ``source_id, ts_ms, value, occupied``.

    ``presence`` must keep broker ``timestamp`` for tie-breaking.
    """
    return latest_per(presence, "source_id", ["ts_ms", "value", "occupied"])


def occupancy_hourly(presence: DataFrame) -> DataFrame:
    """Share of readings flagged occupied per source and UTC hour."""
    return (presence.withColumn("hour", ms_to_timestamp(floor_ms(F.col("ts_ms"), 3_600_000)))
            .groupBy("source_id", "hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if("occupied").alias("occupied_readings"))
            .withColumn("share", F.col("occupied_readings") / F.col("readings")))


def occupancy_episodes(presence: DataFrame, chunk_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Maximal runs of consecutive occupied readings per source.

    Readings are ordered by ``ts_ms`` then arrival (``timestamp, partition,
    offset``).  Within a run, position among all readings minus position among
    occupied readings is constant, so that difference names the run and a
    grouped aggregate measures it.  Output: ``source_id, start_ms, end_ms, readings``.
    """
    order = ["ts_ms", "timestamp", "partition", "offset"]
    ranked = scan_in_order(presence, ["source_id"], order, chunk=floor_ms(F.col("ts_ms"), chunk_ms),
                           positions={"_all": None, "_occ": F.col("occupied")})
    return (ranked.where(F.col("occupied"))
            .groupBy("source_id", (F.col("_all") - F.col("_occ")).alias("_run"))
            .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"),
                 F.count(F.lit(1)).alias("readings"))
            .drop("_run"))


def rooms_of(sources: DataFrame) -> DataFrame:
    """``source_id, building, room`` of every registered source with a room.

    Names are normalised: trimmed, lower-cased, runs of spaces or hyphens made one space.
    """
    def norm(c: Column) -> Column:
        return F.regexp_replace(F.lower(strip_whitespace(c)), r"[ \-]+", " ")

    return sources.where(F.col("room").isNotNull()).select(
        "source_id", norm(F.col("building")).alias("building"), norm(F.col("room")).alias("room"))


def room_occupancy(status: DataFrame, sources: DataFrame) -> DataFrame:
    """Current occupancy per room from the newest state of each registered source in it.

    Sources missing from the registry or without a room are left out.
    """
    return (status.join(rooms_of(sources), "source_id")
            .groupBy("building", "room")
            .agg(F.count(F.lit(1)).alias("sources"), F.count_if("occupied").alias("occupied_sources"),
                 F.max("ts_ms").alias("last_ts_ms"))
            .select("building", "room", "sources", "occupied_sources",
                    (F.col("occupied_sources") > 0).alias("occupied"), "last_ts_ms"))


def room_usage_report(presence: DataFrame, sources: DataFrame, bucket_ms: int = 30_000) -> DataFrame:
    """How much of the observed time each room was occupied, per UTC day.

    Time is counted in buckets of ``bucket_ms``, each once per room however many boards report in it.
    A room's buckets of a day are bits of one bitmap, so tasks hand on one small row per room and day.
    Output: ``building, room, day, sources, observed_buckets, occupied_buckets, share, first_occupied_ms,
    last_occupied_ms, co2_max``.
    """
    bucket = F.floor(F.pmod("ts_ms", F.lit(MS_PER_DAY)) / bucket_ms)  # bitmaps hold 32,768 bits
    occupied_ms, value = F.when(F.col("occupied"), F.col("ts_ms")), F.col("value")
    count = lambda position: F.bitmap_count(F.bitmap_construct_agg(position))
    return (presence.join(rooms_of(sources), "source_id").withColumn("bucket", bucket)
            .groupBy("building", "room", utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count_distinct("source_id").alias("sources"), count(F.col("bucket")).alias("observed_buckets"),
                 count(F.when(F.col("occupied"), F.col("bucket"))).alias("occupied_buckets"),
                 F.min(occupied_ms).alias("first_occupied_ms"), F.max(occupied_ms).alias("last_occupied_ms"),
                 F.max(F.when(~F.isnan(value), value)).alias("co2_max"))
            .select("building", "room", "day", "sources", "observed_buckets", "occupied_buckets",
                    (F.col("occupied_buckets") / F.col("observed_buckets")).alias("share"),
                    "first_occupied_ms", "last_occupied_ms", "co2_max"))
