"""Time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``unit_ms`` holding ``ms`` (also before 1970)."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def truncate_timestamp(ts: Column, unit_ms: int) -> Column:
    """Epoch-aligned truncation of a timestamp to ``unit_ms`` (UTC hour, minute...)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_ms * 1000)))
