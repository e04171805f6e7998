"""The control job: per-series topics to rolling light means and CO2 commands.

Light topics (``sensors-<source>-BH1750-illumination``) give the mean of
their last 20 valid readings on every second one; CO2 topics
(``sensors-<source>-SCD41-co2``) give ``yes``/``no`` for every reading.  Each
message goes to its own destination topic; payloads that are not numbers are
quarantined and touch no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import encode, presence, rolling, validate
from telemetra.session import saved
from telemetra.sinks import broker as broker_sink
from telemetra.sinks import tables
from telemetra.sources import broker


def control_messages(topic_records: DataFrame) -> DataFrame:
    """``topic, payload`` messages from per-series records (``topic_payloads`` output;
    arrival sequence numbers are not needed)."""
    values = validate.parse_topic_values(topic_records)
    means = rolling.rolling_mean(values)
    commands = presence.threshold_command(values)
    return encode.encode_control_messages(means, commands)


def run_control_job(spark: SparkSession, records: DataFrame, work_dir: str,
                    servers: str | None = None) -> DataFrame:
    """Run the job over stored broker records; returns all messages of the work folder's runs.

    A run goes on where the last finished one in ``work_dir`` ended, as a consumer
    does: it skips the offsets that were read before and starts from the readings
    that rolling means still hold.  So records may come in several runs, each later
    than those before, and the messages are those of a single run.  A run that
    stopped halfway does not count and is simply started again.

    Each run keeps its bad payloads in ``quarantine``, its rolling means in ``means`` and its messages in
    ``output`` (see ``read_runs``); with ``servers`` each message is also published to its own
    topic, at least once.
    """
    before, run = tables.finished_runs(spark, work_dir), tables.new_run(spark, work_dir)
    payloads = broker.topic_payloads(records)
    if before:
        offsets = spark.read.parquet(f"{before[-1]}/offsets")
        payloads = (payloads.join(offsets, ["topic", "partition"], "left")
                    .where("last_offset IS NULL OR offset > last_offset").drop("last_offset"))
    parsed = saved(validate.with_payload_value(payloads))
    validate.rejected_topic_values(parsed.where("value IS NULL")).write.parquet(f"{run}/quarantine")

    values = parsed.where("value IS NOT NULL").drop("payload")
    held = spark.read.parquet(f"{before[-1]}/frames") if before else values.limit(0).withColumn("k", F.lit(0))
    means, frames = rolling.continue_rolling_mean(values, held)
    means.write.parquet(f"{run}/means")
    messages = encode.encode_control_messages(spark.read.parquet(f"{run}/means"), presence.threshold_command(values))
    broker_sink.write_routed(messages, None, path=f"{run}/output")
    if servers:
        broker_sink.write_records(spark.read.parquet(f"{run}/output"), servers)

    frames.write.parquet(f"{run}/frames")
    last = parsed.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))
    if before:
        last = last.unionByName(offsets).groupBy("topic", "partition").agg(F.max("last_offset").alias("last_offset"))
    last.write.parquet(f"{run}/offsets")
    tables.finish_run(spark, run)
    return tables.read_runs(spark, work_dir, "output").select("topic", F.col("value").alias("payload"))
