"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import types as T

from telemetra.sources.tables import BROKER_RECORD_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def broker_time(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def records(spark, rows, topic="allsensors"):
    """Broker records from (value, partition, offset, broker_ms) tuples; value is text or bytes."""
    data = []
    for value, partition, offset, ms in rows:
        raw = value.encode("utf-8") if isinstance(value, str) else value
        data.append((None, raw, topic, partition, offset, broker_time(ms), 0))
    return spark.createDataFrame(data, BROKER_RECORD_SCHEMA)


def topic_records(spark, rows):
    """Per-series broker records from (topic, payload, partition, offset, broker_ms) tuples."""
    data = []
    for topic, value, partition, offset, ms in rows:
        raw = value.encode("utf-8") if isinstance(value, str) else value
        data.append((None, raw, topic, partition, offset, broker_time(ms), 0))
    return spark.createDataFrame(data, BROKER_RECORD_SCHEMA)


def readings(spark, rows):
    """Readings from (topic, ts_ms, value[, partition, offset]) tuples."""
    full = [(r[0], r[1], float(r[2]), r[3] if len(r) > 3 else 0, r[4] if len(r) > 4 else i)
            for i, r in enumerate(rows)]
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("ts_ms", T.LongType()),
                           T.StructField("value", T.DoubleType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())])
    return spark.createDataFrame(full, schema)


def same_float(a, b, rel=1e-12):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
