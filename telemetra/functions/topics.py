"""Series identity taken from topic names ``sensors-<source>-<SENSOR>-<type...>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENSOR_PREFIX = "sensors-"
FEEDBACK_MARK = "-analytics-"


def topic_segments(topic: Column) -> Column:
    """Hyphen-separated segments, empty ones kept."""
    return F.split(topic, "-", -1)


def source_of(topic: Column) -> Column:
    """Second segment, unchanged: the board (source) id."""
    return F.get(topic_segments(topic), 1)


def sensor_of(topic: Column) -> Column:
    """Third segment, upper-cased: the sensor model."""
    return F.upper(F.get(topic_segments(topic), 2))


def data_type_of(topic: Column) -> Column:
    """Remaining segments joined by ``_`` and lower-cased: the measured quantity."""
    segs = topic_segments(topic)
    return F.lower(F.array_join(F.slice(segs, 4, F.greatest(F.size(segs) - 3, F.lit(1))), "_"))


def with_topic_dimensions(df: DataFrame, topic: str = "topic") -> DataFrame:
    """Add ``source_id``, ``sensor`` and ``data_type`` derived from the topic."""
    t = F.col(topic)
    return df.withColumns({"source_id": source_of(t), "sensor": sensor_of(t),
                           "data_type": data_type_of(t)})


def single_source_topic(topic: Column, suffix: str) -> Column:
    """True for ``sensors-<source>-<suffix>`` with a non-empty, hyphen-free source."""
    return topic.rlike(r"^sensors-[^-]+-" + suffix.replace("-", r"\-") + r"\z")
