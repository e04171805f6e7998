"""Readings for people outside the project, without anything that names a board or its owner.

Board ids are personal ids.  They are replaced by keyed pseudonyms (HMAC-SHA-256): equal ids
share one, and without the secret nobody can tell which pseudonym a known id has.  Only
documented channels are exported, as other topics hold free text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.topics import with_topic_dimensions

#: Sensor and data type of every channel that may be shared.
SHARED_CHANNELS = [
    ("SCD41", "co2"),
    ("SCD41", "temperature"),
    ("SCD41", "humidity"),
    ("DPS310", "air_pressure"),
    ("DPS310", "temperature"),
    ("BH1750", "illumination"),
    ("RPR", "0521rs_illumination"),
    ("RPR", "0521rs_infrared"),
]
EXPORT = "board string, sensor string, data_type string, ts_ms bigint, value double"

_BLOCK_BYTES = 64


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` under ``secret``, in hex.

    The secret becomes part of the query plan: keep plans and event logs of exports as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shared_readings(readings: DataFrame, secret: str) -> DataFrame:
    """``board, sensor, data_type, ts_ms, value`` of every reading of a shared channel."""
    if not secret:
        raise ValueError("an export needs a secret: without one anybody can compute the pseudonyms")
    channel = F.concat("sensor", F.lit("/"), "data_type")
    return (with_topic_dimensions(readings).where(channel.isin(["/".join(c) for c in SHARED_CHANNELS]))
            .select(pseudonym(F.col("source_id"), secret).alias("board"), "sensor", "data_type", "ts_ms", "value"))


def export_open_data(readings: DataFrame, path: str, secret: str) -> DataFrame:
    """Write the shared readings as compressed CSV files and return them as read back."""
    shared_readings(readings, secret).write.option("header", True).option("compression", "gzip").csv(path)
    return readings.sparkSession.read.schema(EXPORT).option("header", True).csv(path)
