"""Keep rows from a shuffle when their key surely has no partner."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import ship_package

#: Size of the broadcast filter in bits (2 MB), whatever the number of keys.
BITS = 1 << 24


def split_by_keys(table: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``table`` in two parts: rows whose ``key`` may be in ``keys``, and rows whose key is not.

    Every key sets one bit of a filter of fixed size.  With many more keys than bits all rows may
    match, which costs time but never changes a result: the first part is still to be joined.
    """
    ship_package(table.sparkSession)
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(`{key}`), 32) AS INT))")
    words = (keys.select(F.shiftright(place, 5).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    filled = np.zeros(BITS // 32, np.uint32)
    filled[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    bits = table.sparkSession.sparkContext.broadcast(filled)

    def only(wanted: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("_place").to_numpy()
                picked = ((bits.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1) == wanted
                yield batch.filter(pa.array(picked)).drop_columns(["_place"])
        return run

    placed = table.withColumn("_place", place)
    return placed.mapInArrow(only(True), table.schema), placed.mapInArrow(only(False), table.schema)
