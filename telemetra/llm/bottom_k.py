"""Find near copies among documents by the smallest hashes of their word shingles.

The ``KEPT`` smallest shingle hashes of a document are a uniform sample of its
shingles, and the smallest of two documents together are a sample of both.  So two
similar documents keep mostly the same values:

* Lists of the documents that keep a value lead from each document to those it
  overlaps with.  A document can only be linked if enough of its values are kept by others, and
  it is looked up only by the rarest of them, just so many that two linked documents
  are sure to meet.  Passages that many different documents share are thus never looked up.
* The sample of both documents of a pair estimates their similarity and drops most others.
* What is left is confirmed on the full sets of shingles.

Documents of at most ``KEPT`` shingles are compared without any chance of a miss.
For longer ones ``MISSED`` bounds the chance that a pair at the threshold keeps too few common values.

Equal sets are one node throughout.  In each list all are first compared with its
first node, the one that has most in common with the others; then those that it did
not link are compared with the rest, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.ngram_join import shingle_sets
from telemetra.llm.prefilter import split_by_keys
from telemetra.llm.texts import mix, slices
from telemetra.session import saved, ship_package

#: Hashes kept of each document.
KEPT = 256
#: Largest chance that a link between two long documents is overlooked.
MISSED = 1e-9
#: Bits of the filter of values that several documents keep (8 MB), whatever their number.
FILTER_BITS = 1 << 26
#: Nodes, and their shingles, on each side of one block of comparisons.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 21
#: Order of the nodes in a list: first comes the one whose values most others keep, as it is like most of them.
FIRST = "struct(popular, node)"


@lru_cache
def least_common(percent: int) -> int:
    """So many of the ``KEPT`` smallest hashes of two linked documents are common to both, but for ``MISSED``."""
    share, total = percent / 100, 0.0
    for common in range(KEPT + 1):
        total += math.comb(KEPT, common) * share**common * (1 - share)**(KEPT - common)
        if total > MISSED:
            return common
    return KEPT


def _needed(size: Column, percent: int) -> Column:
    """Values that a document of ``size`` shingles must have in common with a linked one."""
    return F.least(F.ceil(size * percent / 100), F.lit(least_common(percent))).cast("int")


def _sketch(words: int):
    """Each document's set size and number, with its kept values where a task meets the set first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            sizes, nodes, kept = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                node = int(mix(np.add.reduce(shingles, keepdims=True)).view(np.int64)[0]) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(node)
                kept.append(None if node is None or node in seen else np.sort(shingles.view(np.int64))[:KEPT])
                seen.add(node)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(kept, pa.list_(pa.int64()))], names=["doc_id", "size", "node", "kept"])
    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s for s in shingle_sets(batch.column("text"), words) if len(s)]
            nodes = [int(mix(np.add.reduce(s, keepdims=True)).view(np.int64)[0]) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array([np.sort(s.view(np.int64)) for s in sets], pa.list_(pa.int64()))],
                names=["node", "shingles"])
    return run


def _with_enough_shared(sketches: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Drop most documents that share too few of their values, by a filter of fixed size.

    With very many shared values the filter passes everything, which costs time but changes no result.
    """
    place = F.pmod("value", F.lit(FILTER_BITS))
    filled = (shared.groupBy(F.shiftright(place, 5).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(value, 32) AS INT))")).alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy().astype(np.uint32)
    bits = sketches.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column("kept")
            at = kept.flatten().to_numpy() & (FILTER_BITS - 1)
            hit = (bits.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1
            total = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
            ends = np.concatenate([[0], np.cumsum(kept.value_lengths().to_numpy())])
            enough = total[ends[1:]] - total[ends[:-1]] >= batch.column("needed").to_numpy()
            yield batch.filter(pa.array(enough))

    with_needed = sketches.withColumn("needed", _needed(F.col("size"), percent))
    return with_needed.mapInArrow(run, with_needed.schema)


def overlap_lists(sketches: DataFrame, percent: int) -> DataFrame:
    """``value, node, popular``: the values by which each node is looked up, and how many others keep values of the node.

    Takes ``node, size, kept``.  Two linked nodes have a value in common here; nodes without
    enough shared values are in no list.
    """
    values = sketches.select("node", F.explode("kept").alias("value"))
    shared = saved(values.groupBy("value").agg(F.count("*").alias("n"), F.min("node").alias("low"),
                                               F.max("node").alias("high"))
                   .where("low < high").select("value", "n"))
    looked_up = (_with_enough_shared(sketches, shared, percent)
                 .select("node", "needed", F.explode("kept").alias("value")).join(shared, "value")
                 .groupBy("node", "needed").agg(F.array_sort(F.collect_set(F.struct("n", "value"))).alias("shared"))
                 .where("size(shared) >= needed")
                 .select("node", F.expr("aggregate(shared.n, 0L, (sum, n) -> sum + n)").alias("popular"),
                         F.explode(F.expr("slice(shared.value, 1, size(shared) - needed + 1)")).alias("value")))
    return looked_up.select("value", "node", "popular")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity, after an estimate from their smallest values."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"all_{name}"),
                                    F.slice("shingles", 1, KEPT).alias(f"kept_{name}"))
    sample = F.slice(F.array_sort(F.array_union("kept_a", "kept_b")), 1, KEPT)
    in_both = F.size(F.array_intersect("sample", F.array_intersect("kept_a", "kept_b")))
    possible = F.when(F.size("sample") < KEPT, 100 * in_both >= percent * F.size("sample")).otherwise(
        in_both >= least_common(percent))
    common = F.size(F.array_intersect("all_a", "all_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("sample", sample).where(possible)
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("all_a") + F.size("all_b") - F.col("common")))
            .select("a", "b"))


def _linked_in_blocks(percent: int):
    """Links that bring different components of a block together, one for each two of them.

    A block is a list of nodes; those marked ``rest`` are compared with those that are not.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            node, component, rest = (members.values.field(name).to_numpy(zero_copy_only=False)
                                     for name in ("node", "component", "rest"))
            shingles = members.values.field("shingles")
            ends = np.concatenate([[0], np.cumsum(shingles.value_lengths().to_numpy(), dtype=np.int64)])
            flat, bounds = shingles.flatten().to_numpy(), members.offsets.to_numpy()
            found: list[tuple[int, int]] = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                listed = start + np.flatnonzero(~rest[start:end])
                sizes = np.diff(ends)[listed]
                values = np.concatenate([flat[ends[i]:ends[i + 1]] for i in listed])
                order = np.argsort(values, kind="stable")
                values, owner = values[order], np.repeat(np.arange(len(listed)), sizes)[order]
                place = component[start:end].copy()
                for i in start + np.flatnonzero(rest[start:end]):
                    own = flat[ends[i]:ends[i + 1]]
                    low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
                    hits = high - low
                    at = np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
                    common = np.bincount(owner[at], minlength=len(listed))
                    linked = listed[100 * common >= percent * (len(own) + sizes - common)]
                    others, first = np.unique(place[linked - start], return_index=True)
                    new = others != place[i - start]
                    found += [(node[i], node[j]) for j in linked[first[new]]]
                    place[np.isin(place, others[new])] = place[i - start]
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in (zip(*found) if found else ([], []))],
                                             names=["a", "b"])
    return run


def _across_components(lists: DataFrame, stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of a list that its first node did not bring together."""
    placed = (lists.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .join(sets.select("node", F.size("shingles").alias("size")), "node"))
    sign = F.xxhash64("node")
    still_open = (placed.groupBy("value")
                  .agg(F.max_by("component", F.expr(FIRST)).alias("main"), F.count("*").alias("n"), F.min("node").alias("low"),
                       F.max("node").alias("high"), F.bit_xor(sign).alias("mark"), F.min("component").alias("least"),
                       F.max("component").alias("last"))
                  .where("least < last")
                  # Lists of the same nodes need one comparison.
                  .groupBy("n", "low", "high", "mark", "main").agg(F.min("value").alias("value")))
    members = placed.join(still_open.select("value", "main"), "value").withColumn("rest", F.expr("component <> main"))
    size_of_rest = F.when(F.col("rest"), F.col("size"))
    parts = lambda count, size: F.greatest(F.ceil(count / BLOCK), F.ceil(size / BLOCK_SHINGLES)).cast("int")
    counts = members.groupBy("value").agg(parts(F.count("*"), F.sum("size")).alias("columns"),
                                          parts(F.count_if("rest"), F.sum(size_of_rest)).alias("rows"))
    members = members.join(counts, "value")

    def cells(side: DataFrame, own: str, other: str, rest: bool) -> DataFrame:
        """Each node once for every block that its own part of the list meets."""
        return (side.withColumn(own, F.pmod(F.xxhash64("node"), f"{own}s").cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("value", "row", "column", "node", "component", F.lit(rest).alias("rest")))

    together = cells(members, "column", "row", False).unionByName(
        cells(members.where("rest"), "row", "column", True))
    return (together.join(sets, "node").groupBy("value", "row", "column")
            .agg(F.collect_list(F.struct("node", "component", "rest", "shingles")).alias("members"))
            .where("exists(members, m -> m.rest) AND exists(members, m -> NOT m.rest)")
            .select("members").mapInArrow(_linked_in_blocks(percent), "a long, b long").distinct())


def group_near_copies(documents: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """Group documents that are near copies of each other, directly or through others.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  A text's set holds its distinct
    shingles of ``words`` words, with A-Z as a-z; a shorter text is one shingle.  Two documents are
    linked when ``100 * intersection >= percent * union``.  Returns one row per input row: ``doc_id,
    n_shingles, component_id, kept``; ``component_id`` is the smallest id that links reach, and that document is kept.

    Null, empty and blank texts have no shingles, are linked with nothing and kept.  So are rows without an
    id.  Rows that share an id are judged by their own text.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = saved(documents.mapInArrow(_sketch(words), "doc_id long, size long, node long, kept array<long>"))
    with_id = measured.where("doc_id IS NOT NULL AND node IS NOT NULL")
    lists = saved(overlap_lists(measured.where("kept IS NOT NULL").select("node", "size", "kept"), percent))

    nodes = lists.select("node").distinct()
    one_text_each = saved(with_id.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                          .select("doc_id").distinct())
    sets = saved(split_by_keys(documents, one_text_each, "doc_id")[0].join(one_text_each, "doc_id").select("text")
                 .mapInArrow(_full_sets(words), "node long, shingles array<long>")
                 .join(nodes, "node").dropDuplicates(["node"]))

    firsts = lists.groupBy("value").agg(F.max_by("node", F.expr(FIRST)).alias("a"))
    to_first = lists.join(firsts, "value").select("a", F.col("node").alias("b")).where("a <> b").distinct()
    stars = saved(connected_components(_confirmed(to_first, sets, percent)))
    links = (_across_components(lists, stars, sets, percent)
             .unionByName(stars.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = connected_components(links)

    labelled = (with_id.select("doc_id", "size", "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = measured.where("doc_id IS NULL OR node IS NULL").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    found = labelled.join(smallest, "component").select("doc_id", "size", "component_id").unionByName(alone)
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
