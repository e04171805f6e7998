"""The analytics job: multiplexed raw lines to statistics, presence flags and CO2 echoes.

Stages: validate lines (rejects go to the quarantine), then two branches over
the same readings:

- statistics: event time from the line, 5-minute windows sliding by 30 s per
  raw topic, three messages (min, max, avg) per window;
- presence: every SCD41 CO2 reading gives a 1/0 occupancy flag and an echo
  of its value.

Both feeds are merged and published as ``topic,payload`` lines on one output
topic, optionally mirrored to the console.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import encode, presence, validate, windows
from telemetra.sinks import broker as broker_sink
from telemetra.sinks import tables
from telemetra.plans.feed import stage_classified, staged_readings, staged_rejects
from telemetra.sources import broker

OUTPUT_TOPIC = "fvtt"


def messages_from_readings(readings: DataFrame, owner: str = encode.DEFAULT_OWNER,
                           size: str = windows.WINDOW_SIZE, slide: str = windows.WINDOW_SLIDE,
                           delay: str | None = None, parts: int | None = None) -> DataFrame:
    """``topic, payload`` messages from accepted readings (``partition, offset, topic, ts_ms, value``).

    ``delay`` adds a watermark, for streaming input: windows are then emitted
    once, when the watermark passes their end.  ``parts``: see ``sliding_stats``.
    """
    stats = windows.sliding_stats(windows.with_event_time(readings, delay), size, slide, parts=parts)
    stats_msgs = encode.encode_stats_messages(windows.unpivot_stats(stats), owner)
    presence_msgs = encode.encode_presence_messages(presence.detect_presence(readings), owner)
    return encode.merge_outputs(stats_msgs, presence_msgs)


def analytics_messages(lines: DataFrame, owner: str = encode.DEFAULT_OWNER,
                       size: str = windows.WINDOW_SIZE, slide: str = windows.WINDOW_SLIDE,
                       delay: str | None = None) -> DataFrame:
    """``topic, payload`` messages from raw lines (``partition, offset, line``)."""
    return messages_from_readings(validate.parse_readings(lines), owner, size, slide, delay)


def run_analytics_job(spark: SparkSession, records: DataFrame, work_dir: str,
                      owner: str = encode.DEFAULT_OWNER, servers: str | None = None,
                      output_topic: str = OUTPUT_TOPIC, console: bool = False) -> DataFrame:
    """Run the job over stored broker records and return the messages it published.

    Lines are validated once; rejects go to the run's table ``quarantine`` and messages,
    as ``topic,payload`` lines, to its table ``output`` (see ``read_runs``); with
    ``servers`` they are also published to ``output_topic``, at least once.

    A run that stopped halfway does not count and is simply started again.  Once a run
    has finished, ``work_dir`` belongs to its records: another call with them only returns the
    messages, and one with other records is an error.  Windows that stay open between increments need the
    streaming job.
    """
    taken = records.agg(F.count("*").alias("records"),
                        F.coalesce(F.bit_xor(F.xxhash64("topic", "partition", "offset")), F.lit(0)).alias("mark"))
    if tables.finished_runs(spark, work_dir):
        if tables.read_runs(spark, work_dir, "taken").first() != taken.first():
            raise ValueError(f"{work_dir} holds the messages of other records; a new run needs a folder of its own")
    else:
        run = tables.new_run(spark, work_dir)
        taken.write.parquet(f"{run}/taken")
        staged = stage_classified(records, f"{run}/classified")
        tables.append_quarantine(staged_rejects(staged), f"{run}/quarantine")
        messages = messages_from_readings(staged_readings(staged), owner, parts=windows.parts_for(staged.count()))
        broker_sink.write_multiplexed(messages, None, output_topic, path=f"{run}/output")
        if servers:
            broker_sink.write_records(spark.read.parquet(f"{run}/output"), servers, output_topic)
        if console:
            broker_sink.print_lines(spark.read.parquet(f"{run}/output").select("value"))
        tables.finish_run(spark, run)
    return published_messages(tables.read_runs(spark, work_dir, "output"))


def published_messages(lines: DataFrame) -> DataFrame:
    """``topic, payload`` of published lines; topics never contain a comma."""
    return lines.select(F.substring_index("value", ",", 1).alias("topic"),
                        F.expr("substring(value, instr(value, ',') + 1)").alias("payload"))
