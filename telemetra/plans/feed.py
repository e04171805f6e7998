"""Shared starting points: stored feeds turned into lines, readings and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import utf8_text
from telemetra.operators import validate
from telemetra.sources import broker
from telemetra.sources.tables import read_table


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_feed")


def feed_lines(spark: SparkSession, tables_dir: str, deduped: bool = False) -> DataFrame:
    records = feed_records(spark, tables_dir)
    if deduped:
        records = broker.dedupe_records(records)
    return broker.read_multiplexed(records)


def feed_readings(spark: SparkSession, tables_dir: str, deduped: bool = False,
                  arrival: bool = False) -> DataFrame:
    """Accepted readings; ``arrival`` keeps broker ``timestamp``, ``deduped`` drops twice-landed records."""
    lines = feed_lines(spark, tables_dir, deduped)
    if arrival:
        return validate.parse_readings_with_arrival(lines)
    return validate.parse_readings(lines)


def topic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_feed")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.read_topics(topic_feed(spark, tables_dir))


def topic_values(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    """Valid numeric per-series values; ``numbered`` adds the arrival ``seq``."""
    records = topic_records(spark, tables_dir) if numbered else broker.topic_payloads(topic_feed(spark, tables_dir))
    return validate.parse_topic_values(records)


def stage_classified(records: DataFrame, path: str, topic: str = broker.MULTIPLEXED_TOPIC) -> DataFrame:
    """Validate every line once and store the outcome.

    Parsing is the costly step, and both the quarantine and the messages need
    it; a staged table (raw bytes kept only for rejects) is cheaper to write
    than a second parse, and it cuts the lineage so a lost executor does not
    force the feed to be parsed again.  Rejects and readings stay in the same
    files: folders for each would make every task sort all its rows first.
    """
    lines = (records.where(F.col("topic") == topic)
             .select("partition", "offset", "timestamp", F.col("value").alias("raw"),
                     utf8_text(F.col("value")).alias("line")))
    ok = F.col("outcome") == validate.ACCEPTED
    staged = validate.with_outcome(lines).select(
        "partition", "offset", "timestamp", F.when(~ok, F.col("raw")).alias("raw"), "outcome",
        "topic", "ts_ms", "value")
    staged.write.mode("errorifexists").parquet(path)
    # Declared, as an empty feed leaves no file to infer it from.
    return records.sparkSession.read.schema(staged.schema).parquet(path)


def staged_rejects(staged: DataFrame) -> DataFrame:
    """Quarantine rows (``partition, offset, timestamp, raw, reason``) of a staged table."""
    return staged.where(F.col("outcome") != validate.ACCEPTED).select("partition", "offset", "timestamp", "raw",
                                             F.col("outcome").alias("reason"))


def staged_readings(staged: DataFrame, arrival: bool = False) -> DataFrame:
    """Accepted readings of a staged table; ``arrival`` keeps broker ``timestamp``."""
    cols = ["partition", "offset"] + (["timestamp"] if arrival else []) + ["topic", "ts_ms", "value"]
    return staged.where(F.col("outcome") == validate.ACCEPTED).select(*cols)
