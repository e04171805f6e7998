"""Count-based rolling means over per-series topics.

A topic's valid readings are numbered ``k = 1, 2, ...`` in arrival order; on
every ``every``-th reading the mean of the last ``size`` values is emitted
(fewer while the frame fills).  Invalid payloads are not numbered, so they
touch neither the frame nor the emit counter.

The frame is computed without sending a topic to one task: readings are cut
into blocks of ``block_rows`` consecutive ``k``; the last ``size - 1``
readings of each block are copied into the next one, so every frame lies
wholly inside one block, and an ordinary row-frame window finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import truncate_timestamp
from telemetra.functions.topics import single_source_topic
from telemetra.operators.ordering import scan_in_order
from telemetra.sources.broker import ARRIVAL_ORDER, RECORD_ID

FRAME_ROWS = 20
EMIT_EVERY = 2
LIGHT_SUFFIX = "BH1750-illumination"


def number_valid(values: DataFrame, chunk_ms: int = 60_000) -> DataFrame:
    """Add ``k``, the 1-based rank of each reading within its topic in arrival order.

    Arrival order is ``(timestamp, partition, offset)``; ``values`` holds only
    valid readings, so invalid payloads are never counted.
    """
    return scan_in_order(values, ["topic"], ARRIVAL_ORDER,
                         chunk=truncate_timestamp(F.col("timestamp"), chunk_ms), positions={"k": None})


def open_frames(values: DataFrame, size: int = FRAME_ROWS, every: int = EMIT_EVERY) -> DataFrame:
    """The last readings of each light topic, from which the means of coming readings go on.

    A multiple of ``every`` is left out, so numbering what is kept emits at the same readings.  Adds each one's
    number ``k`` within ``values``.
    """
    light = values.where(single_source_topic(F.col("topic"), LIGHT_SUFFIX))
    newest = Window.partitionBy("topic").orderBy(*map(F.desc, ARRIVAL_ORDER))
    last = light.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= size + every - 2)
    total = light.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    keep = size - 1 + F.pmod(F.col("_total") - (size - 1), F.lit(every))
    return (last.join(total, "topic").where(F.col("_rank") <= keep)
            .withColumn("k", F.col("_total") - F.col("_rank") + 1).drop("_rank", "_total"))


def continue_rolling_mean(values: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Means of further readings after those ``held`` from before, and what to hold next.

    Both parts together give the means that one run over all readings gives, with the same numbers ``k``.
    """
    before = held.groupBy("topic").agg((F.min("k") - 1).alias("_before"))
    number = F.col("k") + F.coalesce("_before", F.lit(0))
    together = held.drop("k").unionByName(values)
    means = rolling_mean(together).join(held.select(*RECORD_ID), RECORD_ID, "left_anti")
    return tuple(df.join(before, "topic", "left").withColumn("k", number).drop("_before")
                 for df in (means, open_frames(together)))


def rolling_mean(values: DataFrame, size: int = FRAME_ROWS, every: int = EMIT_EVERY,
                 block_rows: int = 1_000_000, chunk_ms: int = 60_000,
                 light_only: bool = True) -> DataFrame:
    """Mean of the last ``size`` valid readings per topic, on every ``every``-th reading.

    Input: valid per-series values ``topic, partition, offset, timestamp, value``.
    Output: ``topic, partition, offset, k, n, avg`` with ``n = min(k, size)``.
    """
    if block_rows < size:
        raise ValueError("block_rows must hold at least one full frame")
    if light_only:
        values = values.where(single_source_topic(F.col("topic"), LIGHT_SUFFIX))
    numbered = number_valid(values.select("topic", "partition", "offset", "timestamp", "value"), chunk_ms)
    block = F.floor((F.col("k") - 1) / block_rows)
    # The tail of each block is also the head of the next block's frames: such
    # rows are emitted twice, the copy tagged with the next block.
    in_tail = F.pmod(F.col("k") - 1, F.lit(block_rows)) >= block_rows - (size - 1)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    placed = (numbered.withColumn("_copy", F.explode(copies))
              .withColumn("block", block + F.col("_copy")))
    frame = Window.partitionBy("topic", "block").orderBy("k").rowsBetween(-(size - 1), 0)
    return (placed.withColumns({"n": F.count(F.lit(1)).over(frame), "avg": F.avg("value").over(frame)})
            .where((F.col("_copy") == 0) & (F.pmod(F.col("k"), F.lit(every)) == 0))
            .select("topic", "partition", "offset", "k", "n", "avg"))
