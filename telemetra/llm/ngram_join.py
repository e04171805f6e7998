"""Link documents whose sets of word shingles are nearly equal, and group them.

Two sets with a Jaccard similarity of at least s differ in at most
``(1 - s) / (1 + s)`` times the sum of their sizes.  So their shingles are
XOR-hashed into a *parity sketch*, in which every differing shingle changes at
most one part:

* For each band of set sizes a sketch has more parts than two linked sets can
  differ in; by the pigeonhole principle some parts are equal.  A document is
  looked up by just as many of its parts as are needed to be sure to meet,
  those with the most shingles first, because such parts are rarely equal by
  chance.
* The Hamming distance of a second, fixed sketch of single bits is a lower bound of the
  difference, which drops most remaining candidates before their sets are read.
* What is left is verified on the sets themselves.

No link is lost and none is guessed.  Equal sets are one node throughout.  Of
the documents that share a part, all are first compared with one leader; then
only those still in different components are compared with each other, in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.components import connected_components
from telemetra.llm.prefilter import split_by_keys
from telemetra.llm.texts import mix, sequence_hashes, slices, word_hashes
from telemetra.session import saved, ship_package

#: Growth of set sizes from one band to the next.
BAND_GROWTH = 1.5
#: Bits of the sketch that bounds the difference of two candidates.
SKETCH_BITS = 1024
#: Nodes compared with each other in one block.
BLOCK = 1000


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle."""
    hashes, bounds = word_hashes(column, lower=True)
    shingles = sequence_hashes(hashes, words)
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            yield np.unique(shingles[start:end - words + 1])
        else:
            yield sequence_hashes(hashes[start:end], end - start) if end > start else shingles[:0]


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.add.reduce(shingles, keepdims=True)).view(np.int64)[0])


def _largest_difference(total: int, percent: int) -> int:
    return total * (100 - percent) // (100 + percent)


def _bands(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """``(band, parts, parts to look up)`` for every band with possible larger partners."""
    most = size * 100 // percent
    low, band = 1, 0
    while low <= most:
        high = max(low + 1, int(low * BAND_GROWTH))
        if high > size:
            differ = _largest_difference(size + min(high - 1, most), percent)
            of_band = _largest_difference(2 * (high - 1), percent)
            if differ:
                yield band, of_band + 1 + -(-of_band // 4), differ + 1
        low, band = high, band + 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The parity sketch parts by which a set is looked up."""
    keys = [np.zeros(0, np.uint64)]
    for band, parts, needed in _bands(len(shingles), percent):
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sketch, counts = np.zeros(parts, np.uint64), np.zeros(parts, np.int64)
        sketch[part[first]] = np.bitwise_xor.reduceat(shingles, first)
        counts[part[first]] = np.diff(np.append(first, len(shingles)))
        found = mix(sketch ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        keys.append(found[np.lexsort((found, -counts))[:needed]])
    return np.concatenate(keys)


def _measure(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "node"])
    return run


def _look_up(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task have the same keys
        for batch in slices(batches):
            nodes, keys = [], []
            for shingles in shingle_sets(batch.column("text"), words):
                if len(shingles) and (node := _node(shingles)) not in seen:
                    seen.add(node)
                    nodes.append(node)
                    keys.append(part_keys(shingles, percent))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.int64), [len(k) for k in keys]))],
                    names=["key", "node"])
    return run


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s for s in shingle_sets(batch.column("text"), words) if len(s)]
            bits = [np.packbits(np.bincount(s & np.uint64(SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1).tobytes()
                    for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(bits, pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                names=["node", "size", "sketch", "shingles"])
    return run


def _near_in_blocks(percent: int):
    """Pairs of a block in different components that their sketches allow to be linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            side, node, component, size = (
                members.values.field(name).to_numpy() for name in ("side", "node", "component", "size"))
            bits = np.frombuffer(b"".join(members.values.field("sketch").to_pylist()), np.uint64)
            bits = bits.reshape(len(node), SKETCH_BITS // 64)
            found = [np.zeros((2, 0), np.int64)]
            ends = members.offsets.to_numpy()
            for start, end in zip(ends[:-1], ends[1:]):
                inner = np.arange(start, end)
                right = inner[side[inner] != 1]
                for i in inner[side[inner] != 2]:
                    distance = np.bitwise_count(bits[right] ^ bits[i]).sum(axis=1, dtype=np.int64)
                    near = right[(distance * (100 + percent) <= (size[right] + size[i]) * (100 - percent))
                                 & (component[right] != component[i]) & ((node[right] > node[i]) | (side[i] == 1))]
                    if len(near):
                        found.append(np.stack([np.full(len(near), node[i]), node[near]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), names=["a", "b"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets reach the similarity."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"),
                                    F.col("shingles").alias(f"shingles_{name}"))
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared")))
            .select("a", "b"))


def link_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  A text's
    set holds its distinct shingles of ``words`` words, with A-Z as a-z; a
    shorter text is one shingle.  Two documents are linked when ``100 *
    intersection >= percent * union``.  Returns one row per input row:
    ``doc_id, n_shingles, component_id``, the smallest id that links reach.
    Null, empty and blank texts have no shingles and are linked with nothing, and
    so are rows without an id.
    Rows that share an id are judged by their own text.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = documents.where("doc_id IS NOT NULL").select("text")
    measured = saved(documents.mapInArrow(_measure(words), "doc_id long, n_shingles long, node long")
                     .withColumn("node", F.when(F.col("doc_id").isNotNull(), F.col("node"))))

    by_key = Window.partitionBy("key")
    group = F.struct(F.min("node").over(by_key).alias("leader"), F.max("node").over(by_key).alias("last"),
                     F.count("*").over(by_key).alias("n"), F.sum(F.hash("node")).over(by_key).alias("mark"))
    # Parts with the same nodes count once: they are told apart by these figures alone.
    members = saved(texts.mapInArrow(_look_up(words, percent), "key long, node long")
                    .select("node", group.alias("group")).where("group.leader < group.last").distinct())
    nodes = members.select("node").distinct()
    one_text_each = saved(measured.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                     .select("doc_id").distinct())
    sets = saved(split_by_keys(documents, one_text_each, "doc_id")[0].join(one_text_each, "doc_id").select("text")
                 .mapInArrow(_describe(words), "node long, size long, sketch binary, shingles array<long>")
                 .join(nodes, "node").dropDuplicates(["node"]))

    to_leader = (members.select(F.col("group.leader").alias("a"), F.col("node").alias("b"))
                 .where("a <> b").distinct())
    stars = saved(connected_components(_verified(to_leader, sets, percent)))

    placed = members.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_groups = (placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.count("*").alias("size_of_group"))
                   .where("low < high").select("group", F.ceil(F.col("size_of_group") / BLOCK).alias("blocks")))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    blocks = (placed.join(open_groups, "group").join(sets.select("node", "size", "sketch"), "node")
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("group", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"),
                      F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side"),
                      "node", "component", "size", "sketch"))
    across = (blocks.groupBy("group", "i", "j")
              .agg(F.collect_list(F.struct("side", "node", "component", "size", "sketch")).alias("members"))
              .select("members").mapInArrow(_near_in_blocks(percent), "a long, b long").distinct())
    links = (_verified(across, sets, percent)
             .unionByName(stars.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    classes = connected_components(links)

    labelled = measured.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every group of ``link_near_copies``, all columns kept.

    Documents that are linked with nothing stay, those without words or without an
    id included.  Of rows that share an id one stays.
    """
    groups = link_near_copies(documents.select("doc_id", "text"), words, percent)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where("doc_id IS NULL"))
