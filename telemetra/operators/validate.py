"""Validation of raw multiplexed lines ``topic,epoch_ms,value``.

Every line gets exactly one outcome, decided by the first rule it breaks:

1. ``bad_encoding``: no value or not valid UTF-8
2. ``bad_field_count``: not exactly three comma-separated fields
3. ``analytics_feedback``: the topic is one of our own outputs (``-analytics-``)
4. ``bad_prefix``: the topic does not start with ``sensors-``
5. ``short_topic``: fewer than four hyphen-separated topic segments
6. ``bad_timestamp``: the time is not an integer within years 1 to 9999
7. ``bad_value``: the value is not a number

All of it is one projection of native expressions, so validation fuses with
the scan and whatever follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions import text, topics
from telemetra.functions.timecols import MAX_EPOCH_MS, MIN_EPOCH_MS

ACCEPTED = "accepted"
REJECT_REASONS = ("bad_encoding", "bad_field_count", "analytics_feedback", "bad_prefix",
                  "short_topic", "bad_timestamp", "bad_value")

# A line as boards usually write it: visible ASCII only, a topic of four or more segments, and two plain numbers.
_SEGMENT = "[!-+.-~]*"
PLAIN_LINE = (rf"\A{topics.SENSOR_PREFIX}{_SEGMENT}-{_SEGMENT}-[!-+\--~]*,[+-]?[0-9]+,"
              r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")


def with_outcome(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``outcome``, ``topic``, ``ts_ms`` and ``value`` (the last three only when accepted).

    Nearly every line is plainly spelled (see ``PLAIN_LINE``): one match settles its first five rules, and its
    fields are cut out as they stand.  Only the others are stripped, split and checked field by field.

    The numbers are parsed once, inside a one-row generator.  The generator
    matters: a later filter on ``outcome`` is pushed down through plain
    projections by inlining their expressions, which would match, split and
    parse the line again for every rule; it cannot be pushed below the
    generator, so the filter only compares ready columns.
    """
    text_line, plain = F.col(line), F.col("_plain")
    parts = (df.withColumn("_plain", F.coalesce(text_line.rlike(PLAIN_LINE), F.lit(False)))
             .withColumn("_parts", F.when(~plain, F.split(text.strip_whitespace(text_line), ",", -1))))

    def field(number: int, as_it_stands: Column) -> Column:
        return F.when(plain, as_it_stands).otherwise(text.strip_whitespace(F.get(F.col("_parts"), number)))

    fields = parts.withColumns({
        "_nfields": F.when(plain, 3).otherwise(F.size("_parts")),
        "_topic": field(0, F.substring_index(text_line, ",", 1)),
        "_ts_text": field(1, F.substring_index(F.substring_index(text_line, ",", 2), ",", -1)),
        "_value_text": field(2, F.substring_index(text_line, ",", -1)),
    }).drop("_parts")
    ts_text, value_text = F.col("_ts_text"), F.col("_value_text")
    parsed = fields.select("*", F.inline(F.array(F.struct(
        F.when(plain, ts_text.try_cast("bigint")).otherwise(text.parse_integer(ts_text)).alias("_ts"),
        F.when(plain, value_text.try_cast("double")).otherwise(text.parse_number(value_text)).alias("_value"),
        F.when(plain, 4).otherwise(F.size(topics.topic_segments(F.col("_topic")))).alias("_nsegs")))))
    topic, ts, value = F.col("_topic"), F.col("_ts"), F.col("_value")
    outcome = (F.when(F.col(line).isNull(), "bad_encoding")
               .when(F.col("_nfields") != 3, "bad_field_count")
               .when(topic.contains(topics.FEEDBACK_MARK), "analytics_feedback")
               .when(~topic.startswith(topics.SENSOR_PREFIX), "bad_prefix")
               .when(F.col("_nsegs") < 4, "short_topic")
               .when(ts.isNull() | (ts < MIN_EPOCH_MS) | (ts > MAX_EPOCH_MS), "bad_timestamp")
               .when(value.isNull(), "bad_value")
               .otherwise(ACCEPTED))
    ok = F.col("outcome") == ACCEPTED
    return (parsed.withColumn("outcome", outcome)
            .withColumns({"topic": F.when(ok, topic), "ts_ms": F.when(ok, ts), "value": F.when(ok, value)})
            .drop("_plain", "_nfields", "_topic", "_ts_text", "_value_text", "_ts", "_value", "_nsegs"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its outcome, and series dimensions for accepted ones.

    Input: ``partition, offset, line`` (as from ``read_multiplexed``).
    """
    df = topics.with_topic_dimensions(with_outcome(lines))
    return df.select("partition", "offset", "line", "outcome", "source_id", "sensor", "data_type")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings ``partition, offset, topic, ts_ms, value`` of accepted lines.

    Extra input columns listed in ``keep`` style are not needed; broker time
    stays available through ``parse_readings_with_arrival``.
    """
    return (with_outcome(lines).where(F.col("outcome") == ACCEPTED)
            .select("partition", "offset", "topic", "ts_ms", "value"))


def parse_readings_with_arrival(lines: DataFrame) -> DataFrame:
    """Accepted readings that also keep the broker ``timestamp`` (arrival time)."""
    return (with_outcome(lines).where(F.col("outcome") == ACCEPTED)
            .select("partition", "offset", "timestamp", "topic", "ts_ms", "value"))


def rejected_records(records: DataFrame, subscribed_topic: str = "allsensors") -> DataFrame:
    """Quarantine rows: ``partition, offset, timestamp, raw, reason`` of every rejected record.

    Input: broker records (``value`` bytes kept as ``raw``); the silent
    analytics-feedback drops are included.
    """
    df = (records.where(F.col("topic") == subscribed_topic)
          .select("partition", "offset", "timestamp", F.col("value").alias("raw"),
                  text.utf8_text(F.col("value")).alias("line")))
    return (with_outcome(df).where(F.col("outcome") != ACCEPTED)
            .select("partition", "offset", "timestamp", "raw", F.col("outcome").alias("reason")))


def with_payload_value(records: DataFrame) -> DataFrame:
    """Add ``value``: the payload text (stripped) as a number, null when it is not one."""
    return records.withColumn("value", text.parse_number(text.strip_whitespace(F.col("payload"))))


def parse_topic_values(topic_records: DataFrame) -> DataFrame:
    """Numeric readings of per-series payloads, dropping non-numbers before any state.

    Input: ``topic, partition, offset, timestamp, payload[, seq]`` (``read_topics``
    or, when no sequence number is needed, ``topic_payloads``).
    Output: ``topic, partition, offset, timestamp, [seq,] value``.
    """
    cols = [c for c in ("topic", "partition", "offset", "timestamp", "seq", "value")
            if c in topic_records.columns or c == "value"]
    return with_payload_value(topic_records).where(F.col("value").isNotNull()).select(*cols)


def rejected_topic_values(topic_records: DataFrame) -> DataFrame:
    """Per-series records whose payload is not valid UTF-8 or not a number (reason ``bad_value``)."""
    return (with_payload_value(topic_records).where(F.col("value").isNull())
            .select("topic", "partition", "offset", "timestamp", "payload",
                    F.lit("bad_value").alias("reason")))
