"""Starting streaming queries with sinks and checkpoints.

Every query keeps its progress (source offsets, window and rolling state) in
its checkpoint folder on shared storage; restarting with the same folder
resumes where it stopped without losing or repeating output.  File sinks
commit each micro-batch exactly once; ``foreachBatch`` merges are idempotent
(they insert only new keys or keep maxima), so a replayed batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemetra.plans import control, history, silence
from telemetra.operators import presence, validate
from telemetra.session import ship_package
from telemetra.sinks.broker import mirror_to_console
from telemetra.sources import broker


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def to_files(stream: DataFrame, path: str, checkpoint: str, mode: str = "append",
             available_now: bool = False, processing_time: str | None = None,
             fmt: str = "parquet", partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a file table (exactly once per micro-batch)."""
    writer = (stream.writeStream.format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start()


def to_broker(stream: DataFrame, servers: str, checkpoint: str, topic: str | None = None,
              available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Publish ``value`` (and per-row ``topic`` unless ``topic`` is given) to a broker."""
    writer = (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return _trigger(writer, available_now, processing_time).start()


def to_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "append", available_now: bool = False,
               processing_time: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .outputMode(mode))
    return _trigger(writer, available_now, processing_time).start()


@contextmanager
def state_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Queries first started inside share their state, such as open windows, among ``parts`` tasks.

    A task's memory grows with its share.  The checkpoint keeps the number for good, so it has to suit the longest
    backlog that the query may have to read at once.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def occupancy_state_stream(records: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Keep the per-source occupancy table current: each micro-batch is merged into it."""
    readings = validate.parse_readings_with_arrival(broker.read_multiplexed(records))
    flags = presence.detect_presence(readings, keep=("timestamp",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        history.merge_occupancy_state(batch, table)

    return to_batches(flags, merge, checkpoint, available_now=available_now)


def history_archive_stream(records: DataFrame, table: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Append accepted readings to the day-partitioned history table, once per record."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        history.archive_increment(batch, table)

    return to_batches(records, merge, checkpoint, available_now=available_now)


def silence_alert_stream(records: DataFrame, table: str, checkpoint: str,
                         available_now: bool = False) -> StreamingQuery:
    """Keep the table behind ``silence_alerts`` current: alerts come and go with each micro-batch."""
    def add(batch: DataFrame, batch_id: int) -> None:
        silence.add_heard(batch, table, join=batch_id % silence.JOIN_EVERY == silence.JOIN_EVERY - 1)

    return to_batches(records, add, checkpoint, available_now=available_now)


def to_console(stream: DataFrame, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Mirror every message of a stream to standard output (for operators watching the feed)."""
    ship_package(stream.sparkSession)
    return to_batches(stream, lambda batch, _: mirror_to_console(batch), checkpoint, available_now=available_now)


def start_analytics_job(records: DataFrame, work_dir: str, owner: str | None = None,
                        servers: str | None = None, output_topic: str = "fvtt", console: bool = False,
                        available_now: bool = False) -> dict[str, StreamingQuery]:
    """Start the streaming analytics job: quarantine, published messages and an optional console mirror.

    Each part is its own query with its own checkpoint below ``work_dir``, so
    each resumes where it stopped.  Without ``servers`` messages go to the
    parquet archive ``<work_dir>/out`` as ``topic, payload``.
    """
    from pyspark.sql import functions as F

    from telemetra.operators.encode import DEFAULT_OWNER
    from telemetra.streaming import operators as ops

    messages = ops.analytics_stream(records, owner or DEFAULT_OWNER)
    started = {"quarantine": to_files(ops.quarantine_stream(records), f"{work_dir}/quarantine",
                                      f"{work_dir}/quarantine-checkpoint", available_now=available_now)}
    if servers:
        lines = messages.select(F.concat(F.col("topic"), F.lit(","), F.col("payload")).alias("value"))
        started["messages"] = to_broker(lines, servers, f"{work_dir}/checkpoint", topic=output_topic,
                                        available_now=available_now)
    else:
        started["messages"] = to_files(messages, f"{work_dir}/out", f"{work_dir}/checkpoint",
                                       available_now=available_now)
    if console:
        started["console"] = to_console(messages, f"{work_dir}/console-checkpoint", available_now=available_now)
    return started


def start_control_job(records: DataFrame, work_dir: str, servers: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Start the streaming control job: each micro-batch is one run of the control job in ``work_dir``.

    Rolling means go on from run to run, and a micro-batch that is repeated after a failure finds its
    offsets already read.  ``read_runs`` gives the ``quarantine``, ``means`` and ``output`` of all runs.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        control.run_control_job(batch.sparkSession, batch, work_dir, servers)

    return to_batches(records, run, f"{work_dir}/checkpoint", available_now=available_now)


def start_commands(records: DataFrame, work_dir: str, servers: str | None = None,
                   available_now: bool = False) -> dict[str, StreamingQuery]:
    """Start only the CO2 commands: a table of them, and each sent to its board's actuator topic.

    Without ``servers`` the messages go to the parquet archive ``<work_dir>/routed``.
    """
    from pyspark.sql import functions as F

    from telemetra.operators.encode import encode_command_messages
    from telemetra.streaming import operators as ops

    commands = ops.threshold_command_stream(records)
    routed = encode_command_messages(commands).select("topic", F.col("payload").alias("value"))
    started = {"commands": to_files(commands, f"{work_dir}/commands", f"{work_dir}/commands-checkpoint",
                                    available_now=available_now)}
    if servers:
        started["routed"] = to_broker(routed, servers, f"{work_dir}/routed-checkpoint", available_now=available_now)
    else:
        started["routed"] = to_files(routed, f"{work_dir}/routed", f"{work_dir}/routed-checkpoint",
                                     available_now=available_now)
    return started
