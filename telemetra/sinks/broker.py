"""Publishing records to broker topics.

With ``servers`` the records go to a Kafka-compatible broker through Spark's
``kafka`` sink (at-least-once: a retried task may publish a record again).
Without it they are appended to a parquet archive of the same record shape,
which is what a landing job would store.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import as_table, ship_package


def write_records(records: DataFrame, servers: str | None = None, topic: str | None = None,
                  path: str | None = None) -> None:
    """Publish ``value`` (and, when ``topic`` is None, a per-row ``topic``) without a key.

    ``topic`` names one fixed destination; otherwise each row names its own.
    """
    cols = ["value"] if topic else ["topic", "value"]
    out = records.select(*cols)
    if servers:
        writer = (out.select(*[F.col(c).cast("string") for c in cols]).write.format("kafka")
                  .option("kafka.bootstrap.servers", servers))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if path is None:
        raise ValueError("either servers or an archive path is needed")
    if topic:
        out = out.withColumn("topic", F.lit(topic))
    out.write.mode("append").parquet(path)


def write_multiplexed(messages: DataFrame, servers: str | None = None, topic: str = "fvtt",
                      path: str | None = None) -> None:
    """Messages as ``topic,payload`` lines on one output topic."""
    lines = messages.select(F.concat(F.col("topic"), F.lit(","), F.col("payload")).alias("value"))
    write_records(lines, servers, topic=topic, path=path)


def write_routed(messages: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Each message's bare payload to the topic named in its row."""
    write_records(messages.select("topic", F.col("payload").alias("value")), servers, path=path)


def mirror_to_console(messages: DataFrame) -> None:
    """Print every message as a ``topic,payload`` line (see ``print_lines``)."""
    print_lines(messages.select(F.concat("topic", F.lit(","), "payload").alias("value")))


def print_lines(lines: DataFrame) -> None:
    """Print the column ``value`` line by line on the standard output of the process that runs the job.

    Executors send what they print to their own logs, so the lines are handed over.  All executors join them into
    packed blocks first; the driver then only unpacks and prints, and holds the blocks of two partitions at a time.
    """
    ship_package(lines.sparkSession)
    blocks = as_table(lines.select(F.col("value").alias("line")).mapInArrow(_pack_lines, "packed binary, size long"))
    for block in blocks.toLocalIterator(prefetchPartitions=True):
        print(pa.decompress(block.packed, block.size, "zstd", asbytes=True).decode(), flush=True)


def _pack_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            together = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("line"))
            text = pc.binary_join(together, "\n")[0].as_buffer()
            yield pa.RecordBatch.from_pydict({"packed": [pa.compress(text, "zstd", asbytes=True)], "size": [text.size]})
