"""Broker records: the multiplexed feed and the per-series topics.

On a cluster these read a Kafka-compatible broker through Spark's ``kafka``
source; a landed archive of the same records (same seven columns) is read with
``spark.read`` instead, which is how stored history and tests use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import utf8_text
from telemetra.functions.timecols import truncate_timestamp
from telemetra.operators.ordering import scan_in_order

MULTIPLEXED_TOPIC = "allsensors"
RECORD_ID = ["topic", "partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def subscribe(spark: SparkSession, servers: str, topics: str | list[str],
              starting_offsets: str = "latest", stream: bool = True) -> DataFrame:
    """Broker records from a Kafka-compatible cluster (needs the Spark Kafka connector).

    A streaming query keeps its position in its checkpoint; with no checkpoint
    it starts from ``starting_offsets``.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", names).option("startingOffsets", starting_offsets).load())


def read_multiplexed(records: DataFrame, topic: str = MULTIPLEXED_TOPIC) -> DataFrame:
    """Lines of the multiplexed topic: ``partition, offset, timestamp, line``.

    ``line`` is the record value decoded as UTF-8 and otherwise untouched; it
    is null for records without a value or with invalid UTF-8, which are kept
    so validation can report them.
    """
    return (records.where(F.col("topic") == topic)
            .select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("line")))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per broker record: rows equal in (topic, partition, offset) were landed twice.

    Landed copies of a record are identical rows, so a plain ``distinct``
    removes them; it aggregates by hash, whereas keeping the first of the
    binary columns per record id would force a sort of the whole feed.
    """
    return records.distinct()


def topic_payloads(records: DataFrame) -> DataFrame:
    """Per-series records once each, with payload text: ``topic, partition, offset, timestamp, payload``."""
    return dedupe_records(records).select(
        "topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("payload"))


def read_topics(records: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Per-series records with payload text and an arrival sequence per topic.

    Output: ``topic, partition, offset, timestamp, payload, seq`` where ``seq``
    is the 1-based rank in ``(timestamp, partition, offset)`` order within the
    topic.  Offsets alone cannot order a topic with several partitions.  The
    ranking is cut into ``chunk_ms`` slices of broker time so a flooding topic
    is spread over many tasks.
    """
    return scan_in_order(topic_payloads(records), ["topic"], ARRIVAL_ORDER,
                         chunk=truncate_timestamp(F.col("timestamp"), chunk_ms), positions={"seq": None})
