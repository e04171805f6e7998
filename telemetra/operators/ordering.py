"""Order-dependent steps (positions, previous rows) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  One topic or source may carry a third of the feed, so these helpers
cut each key's ordered rows into chunks: a chunk is a range of an ordering
column (for example one minute of broker time), so chunk ``c`` holds only rows
that precede every row of chunk ``c + 1``.

1. A small aggregate per ``(key, chunk)`` holds the chunk's row count and its
   last row.  A window over that aggregate (one row per chunk, so even a hot
   key has only as many rows as it has chunks) turns the counts into running
   offsets and finds the last row of the previous non-empty chunk.
2. That table is joined back on ``(key, chunk)``; the join's hash exchange also
   serves the per-chunk window, so the rows shuffle once.
3. Inside each chunk an ordinary window finishes the job.

The result is exact; only the work is spread.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def scan_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column,
                  positions: Mapping[str, Column | None] | None = None,
                  previous: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Add running positions and/or the previous row's columns within each ``by`` group.

    Parameters
    ----------
    by, order:
        Group columns and the total order inside a group (add tie-breaking
        columns to ``order`` so that no two rows tie).
    chunk:
        Expression that never decreases along ``order`` within a group, e.g.
        the minute of the first ``order`` column.  Its granularity bounds the
        rows a single task sees.
    positions:
        ``name -> condition``: a 1-based running count of the group's rows for
        which the condition holds (every row when it is None), set only on
        those rows and null elsewhere.
    previous, carry:
        Name of a struct column holding the ``carry`` columns of the previous
        row of the group (null on the group's first row).
    """
    by, order, carry = list(by), list(order), list(carry)
    positions = dict(positions or {})
    flags = {f"_flag{i}": (cond if cond is not None else F.lit(True)).cast("boolean")
             for i, cond in enumerate(positions.values())}
    df = df.withColumns({_CHUNK: chunk, **flags})

    aggs = [F.count_if(F.col(f)).alias(f"_n{i}") for i, f in enumerate(flags)]
    if previous:
        aggs.append(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    over_chunks = Window.partitionBy(*by).orderBy(_CHUNK)
    before = over_chunks.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(f"_n{i}").over(before), F.lit(0)).alias(f"_base{i}")
            for i in range(len(flags))]
    if previous:
        cols.append(F.lag("_last").over(over_chunks).alias("_prev_chunk_last"))
    per_chunk = df.groupBy(*by, _CHUNK).agg(*aggs).select(*by, _CHUNK, *cols)

    joined = df.join(per_chunk, [*by, _CHUNK], "inner")
    in_chunk = Window.partitionBy(*by, _CHUNK).orderBy(*order)
    upto_here = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for i, (name, flag) in enumerate(zip(positions, flags)):
        running = F.sum(F.col(flag).cast("long")).over(upto_here)
        out[name] = F.when(F.col(flag), F.col(f"_base{i}") + running)
    if previous:
        out[previous] = (F.when(F.row_number().over(in_chunk) == 1, F.col("_prev_chunk_last"))
                         .otherwise(F.lag(F.struct(*carry)).over(in_chunk)))
    drop = [_CHUNK, *flags, *[f"_base{i}" for i in range(len(flags))]]
    if previous:
        drop.append("_prev_chunk_last")
    return joined.withColumns(out).drop(*drop)
