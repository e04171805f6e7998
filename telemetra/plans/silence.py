"""Silence alerts: boards that stop reporting, kept current while the feed streams in.

Time is the broker's, so wrong board clocks do not matter.  A board is silent once more
than five minutes pass after one of its readings without another from any of its series.

The table keeps when boards were heard, not the alerts themselves: the first and last
reading of each board in every five-minute slice.  No silence fits into a slice, so nothing
is lost, and a flooding board costs one row a slice.  Such rows can be added in any order
and any number of times: a reading that arrives late shortens, splits or removes the silence
it falls in, and a micro-batch that is repeated after a failure changes nothing.  Every
hundredth micro-batch joins the rows of uninterrupted time into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import MS_PER_MINUTE, truncate_timestamp
from telemetra.functions.topics import source_of
from telemetra.operators import validate
from telemetra.sinks import tables
from telemetra.sources import broker

SILENT_MINUTES = 5
#: Micro-batches between two that join the stored rows.
JOIN_EVERY = 100
HEARD = "source_id string, first_seen timestamp, last_seen timestamp"

_TOO_LONG = f"INTERVAL {SILENT_MINUTES} MINUTES"


def heard_in(records: DataFrame) -> DataFrame:
    """First and last arrival per board and slice; rejected lines, without a board, tell the feed's time."""
    lines = validate.with_outcome(broker.read_multiplexed(records))
    source = F.when(F.col("outcome") == validate.ACCEPTED, source_of(F.col("topic")))
    time_slice = truncate_timestamp(F.col("timestamp"), SILENT_MINUTES * MS_PER_MINUTE)
    return (lines.groupBy(source.alias("source_id"), time_slice.alias("slice"))
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")).drop("slice"))


def join_spans(heard: DataFrame) -> DataFrame:
    """One row for each time in which a board was never silent."""
    in_order = Window.partitionBy("source_id").orderBy("first_seen", "last_seen")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    back = F.col("first_seen") > F.max("last_seen").over(earlier) + F.expr(_TOO_LONG)
    return (heard.withColumn("_back", F.coalesce(back, F.lit(False)).cast("int"))
            .withColumn("_span", F.sum("_back").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("source_id", "_span")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_span"))


def _since(table: str, version: str | None) -> str:
    """Where rows are added until the next version of the table."""
    return f"{table}/since-{version.rsplit('=', 1)[1] if version else 'start'}"


def read_heard(spark: SparkSession, table: str) -> DataFrame:
    """When boards were heard, with overlaps and repeats."""
    version = tables.current_version(spark, table)
    parts = [part for part in (version, _since(table, version)) if part and tables.table_exists(spark, part)]
    return spark.read.schema(HEARD).parquet(*parts) if parts else spark.createDataFrame([], HEARD)


def add_heard(records: DataFrame, table: str, join: bool = False) -> None:
    """Add broker records to the table; ``join`` also writes it anew with as few rows as possible."""
    spark = records.sparkSession
    heard_in(records).write.mode("append").parquet(_since(table, tables.current_version(spark, table)))
    if join:
        tables.write_version(join_spans(read_heard(spark, table)), table)


def silence_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per silence: ``source_id, last_seen, back_at``; ``back_at`` is null while the board is silent.

    A board counts as silent once the feed itself, rejected lines included, is more than
    five minutes past the board's last reading.
    """
    heard = read_heard(spark, table)
    now = heard.agg(F.max(F.unix_micros("last_seen"))).first()[0]
    next_span = F.lead("first_seen").over(Window.partitionBy("source_id").orderBy("first_seen"))
    still_silent = F.timestamp_micros(F.lit(now).cast("long")) > F.col("last_seen") + F.expr(_TOO_LONG)
    return (join_spans(heard.where("source_id IS NOT NULL"))
            .select("source_id", "last_seen", next_span.alias("back_at"))
            .where(F.col("back_at").isNotNull() | still_silent))
