"""Mix sources to target weights by weighted fair queueing.

Every document joins its source's queue in a shuffled order.  Its virtual finish
time is the number of words queued up to its end, divided by the source's target.
Serving all queues in order of finish time until the total budget is spent
serves every source up to time 1, which is exactly its target.  So a source's queue is cut
where its running word count meets the target, and to know what is served only the few documents in
the slice of the queue that holds the cut are sorted.  The mix itself is range-sorted by finish time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of each queue; a source's documents are counted by slice before any is sorted.
SLICES = 4096
#: Size up to which the table of cuts, one row a source, goes to every executor.
SENT_BYTES = 8 << 20


def _with_place(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's word count and its place in the shuffled queue."""
    return documents.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_place": F.xxhash64(F.lit(seed), "doc_id"), "_id": F.coalesce(F.col("doc_id"), F.lit(0)).cast("long")})


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` holds ``source, source_size``.  The budget is a multiple of all
    sizes, shared by weight; ``weights`` repeat over the sources in order, null
    last.  No target exceeds ``repeats`` times its source, and what is over goes
    to the others by weight: targets are ``min(limit, level * weight)``, with the
    level at which they add up to the budget.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeats))
            .withColumn("budget", F.sum("source_size").over(everything) * float(budget))
            .withColumn("level", (F.col("budget") - filled) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _cuts(queued: DataFrame, weights: Sequence[float], budget: float, repeats: float) -> DataFrame:
    """One row per source: its target, how often it is taken whole, and where the rest ends."""
    part = F.shiftrightunsigned("_place", 64 - SLICES.bit_length() + 1)
    # Hash order is signed; flipping the sign bit of the slice number keeps both orders equal.
    part = (part + SLICES // 2) % SLICES
    slices = queued.groupBy("source", part.alias("part")).agg(F.sum("_size").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, budget, repeats).withColumns({
        "whole": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        }).withColumn("rest", F.floor(F.col("target")) - F.col("whole") * F.col("source_size"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    same = F.col("l.source").eqNullSafe(F.col("r.source"))
    opened = (slices.withColumn("before", before).alias("l").join(targets.alias("r"), same)
              .where("before < rest AND rest <= before + words")
              .select("l.source", "part", (F.col("rest") - F.col("before")).alias("rest")))
    both = same & (F.col("l.part") == F.col("r.part"))
    last = (queued.withColumn("part", part).alias("l").join(opened.alias("r"), both)
            .groupBy("l.source", "_place", "_id").agg(F.sum("_size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("_place", "_id"))
                        - F.col("words"))
            .where("before < rest AND rest <= before + words")
            .select("source", F.col("_place").alias("cut_place"), F.col("_id").alias("cut_id"),
                    ((F.col("rest") - F.col("before")) / F.col("words")).alias("cut_share")))
    return (targets.alias("l").join(last.alias("r"), same, "left")
            .select("l.source", "source_size", "target", "whole", "cut_place", "cut_id", "cut_share"))


def _taken() -> Column:
    ahead = (F.col("_place") < F.col("cut_place")) | (
        (F.col("_place") == F.col("cut_place")) & (F.col("_id") < F.col("cut_id")))
    at_cut = (F.col("_place") == F.col("cut_place")) & (F.col("_id") == F.col("cut_id"))
    part = F.when(ahead, F.col("_size")).when(at_cut, F.round(F.col("_size") * F.col("cut_share"))).otherwise(0)
    return (F.col("whole") * F.col("_size") + part).cast("long")


def _with_cuts(placed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Give each document its source's cut; texts are shuffled by source only if the cuts are too large to send."""
    cuts = saved(cuts)
    size = cuts.agg(F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + 100)).first()[0] or 0
    if size <= SENT_BYTES:
        cuts = F.broadcast(cuts)
    return placed.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))


def plan_mix(documents: DataFrame, weights: Sequence[float], budget: float = 1.5, repeats: float = 2,
             seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Takes ``doc_id, source, text``; other columns are ignored.  Returns one row
    per input row: ``doc_id, size, source_size, target, taken`` (``target`` of
    its source).  A document at a source's cut is taken
    in part; rows that share an id there share the cut.  A null text has no
    words, null is a source of its own, and equal seeds give equal mixes.
    """
    queued = saved(_with_place(documents.select("doc_id", "source", "text"), seed).drop("text"))
    return _with_cuts(queued, _cuts(queued, weights, budget, repeats)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", _taken().alias("taken"))


def mix_documents(documents: DataFrame, weights: Sequence[float], budget: float = 1.5, repeats: float = 2,
                  seed: int = 0) -> DataFrame:
    """The documents of the mix in the order in which they are served, all columns kept and each as often as it is taken.

    So every stretch of the result holds the sources in the shares of their targets, and copies of a document lie
    apart.  A document's finish time takes the words queued before it from its place, as the queue is shuffled evenly.
    What is taken is counted exactly, as in ``plan_mix``, whose other rules hold too.

    The text of a document at a cut ends after its last taken word, and
    ``n_chars``, if there is one, follows it.  Documents without words stay once.
    """
    queued = saved(_with_place(documents.select("doc_id", "source", "text"), seed).drop("text"))
    cuts = _cuts(queued, weights, budget, repeats)
    # The documents' own columns stay in one, so their names cannot clash with those used here.
    packed = documents.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    mixed = _with_cuts(_with_place(packed, seed), cuts).withColumn("_taken", _taken())
    copies = F.expr("IF(_size = 0, 1, CAST(ceil(_taken / _size) AS INT))")
    mixed = mixed.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    queued_before = F.col("_copy") - 1 + F.col("_place") / 2.0**64 + 0.5
    finish = F.coalesce(F.try_divide(queued_before * F.col("source_size"), F.col("target")), F.lit(0.0))

    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    left = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    text = F.when(left >= F.col("_size"), F.col("text")).otherwise(
        F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    served = (mixed.select(finish.alias("finish"), text.alias("text"), F.col("doc").dropFields("text").alias("doc"))
              .orderBy("finish"))
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("text").cast(documents.schema["n_chars"].dataType)
    return served.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in documents.columns])
