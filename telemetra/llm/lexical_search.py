"""Find the documents that match short texts best, by weighted terms.

A term counts more the fewer documents hold it, and more the more often a
document repeats it, with less and less effect; long documents need more
repetitions.  All arithmetic is on integers, so scores are the same everywhere.

Documents keep only the terms that some item asks for, the most frequent first.
Each task arranges blocks of them as a tree in which documents with the same first
terms share a path.  A subtree knows the highest frequency of every term and
the least length of its documents, which bound the score of any of them.  An item walks the
tree depth first, the best bound ahead, and leaves out subtrees that cannot reach
its best documents so far.  The bounds are exact, so nothing is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.texts import PUNCTUATION, find_words, hash_words, slices
from telemetra.session import saved, ship_package

#: Bytes of items that are searched for together.
ITEM_BYTES = 1 << 18
#: Cells of the table of documents by terms that one tree covers.
CELLS = 1 << 22
#: Subtrees of up to this many documents are not divided further.
LEAF = 32
#: Subtrees within subtrees; what lies deeper is one subtree of any size.
LEVELS = 200


class Item(NamedTuple):
    """One text to search for: its terms by number, and their weights times repeats."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


def _term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts, PUNCTUATION)
    return hash_words(words, lower=True), words.bounds


def _restrict(vocabulary: np.ndarray):
    """Of each text the number of its terms, and which of the ``vocabulary`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, bounds = _term_hashes(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            place = np.searchsorted(vocabulary, hashes)
            known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes)
            cell, times = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(cell, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, values.astype(np.int32))
                     for values in (cell % len(vocabulary), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), *lists],
                                             names=["doc_id", "n_terms", "terms", "times"])
    return run


def _gain(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's repeats add to a score, before its weight: grows with repeats, falls with length."""
    return 1_000_000_000 * times // np.maximum(1000 * times + 8 * length, 1)


class Tree:
    """Documents arranged by their terms, with bounds for every subtree.

    ``times[i, t]`` is how often document ``i`` holds term ``t``; terms are numbered from the most
    frequent.  ``length[i]`` is the document's length figure.
    """

    def __init__(self, ids: np.ndarray, times: np.ndarray, length: np.ndarray):
        paths = [np.flatnonzero(row).astype(">u4").tobytes() for row in times]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids = ids[order]
        times, length = times[order], length[order]
        self.gains = _gain(times, length[:, None]).astype(np.int32)
        self._paths = [paths[i] for i in order]
        self._most: list[np.ndarray] = []
        self._least_length: list[int] = []
        self.least_id: list[int] = []
        self.children: list[np.ndarray | None] = []
        self.span: list[tuple[int, int]] = []
        self.root = self._grow(0, len(ids), 0, times, length, LEVELS)
        self.bounds = _gain(np.stack(self._most), np.array(self._least_length)[:, None])
        self.least_id = np.array(self.least_id)
        del self._most, self._least_length, self._paths

    def _add(self, start: int, end: int, most: np.ndarray, length: int, children: list[int] | None) -> int:
        self._most.append(most)
        self._least_length.append(length)
        self.least_id.append(self.ids[start:end].min())
        self.children.append(None if children is None else np.array(children))
        self.span.append((start, end))
        return len(self.span) - 1

    def _grow(self, start: int, end: int, depth: int, times: np.ndarray, length: np.ndarray,
              levels: int) -> int:
        """Add the subtree of the documents ``start:end``, whose paths agree in the first ``depth`` bytes."""
        first, last = self._paths[start], self._paths[end - 1]
        while depth < len(first) and first[depth:depth + 4] == last[depth:depth + 4]:
            depth += 4
        if end - start <= LEAF or depth == len(last) or not levels:
            return self._add(start, end, times[start:end].max(axis=0), length[start:end].min(), None)
        children, begin, branch = [], start, start
        for i in range(start + 1, end + 1):
            if i == end or self._paths[i][depth:depth + 4] != self._paths[branch][depth:depth + 4]:
                # Small neighbouring branches stay together.
                if branch > begin and i - begin > LEAF:
                    children.append(self._grow(begin, branch, depth, times, length, levels - 1))
                    begin = branch
                if i - begin > LEAF:
                    children.append(self._grow(begin, i, depth, times, length, levels - 1))
                    begin = i
                branch = i
        if begin < end:
            children.append(self._grow(begin, end, depth, times, length, levels - 1))
        most = np.max([self._most[c] for c in children], axis=0)
        return self._add(start, end, most, min(self._least_length[c] for c in children), children)

    def search(self, item: Item, k: int, best: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], int]:
        """The ``k`` best of ``best`` and this tree, as ``(-score, id)`` in order, and how many documents were scored."""
        scored = 0
        stack = [(self.root, int(self.bounds[self.root][item.terms] @ item.weights))]
        while stack:
            node, bound = stack.pop()
            if bound <= 0 or (len(best) == k and (-bound, self.least_id[node]) > best[-1]):
                continue
            children = self.children[node]
            if children is None:
                start, end = self.span[node]
                scores = self.gains[start:end, item.terms] @ item.weights
                hits = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1))
                best = sorted(best + [(-int(scores[i]), int(self.ids[start + i])) for i in hits])[:k]
                scored += end - start
            else:
                bounds = self.bounds[np.ix_(children, item.terms)] @ item.weights
                stack += [(int(children[i]), int(bounds[i])) for i in np.argsort(bounds, kind="stable")]
        return best, scored


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - count)
            held.append(part)
            count += part.num_rows
            batch = batch.slice(part.num_rows)
            if count == rows:
                yield pa.Table.from_batches(held)
                held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(items: list[Item], number: np.ndarray, documents: int, words: int, k: int):
    """The ``k`` best documents of a task for every item; ``number`` orders the vocabulary by frequency."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        for block in _blocks(batches, max(1, CELLS // len(number))):
            table = block.combine_chunks()
            terms, repeats = (table["terms"].combine_chunks(), table["times"].combine_chunks())
            times = np.zeros((len(table), len(number)), np.int64)
            row = np.repeat(np.arange(len(table)), terms.value_lengths().to_numpy())
            times[row, number[terms.flatten().to_numpy()]] = repeats.flatten().to_numpy()
            length = 100 - 75 + 75 * table["n_terms"].to_numpy() * documents // words
            tree = Tree(table["doc_id"].to_numpy(), times, length)
            for i, item in enumerate(items):
                best[i], _ = tree.search(item, k, best[i])
        found = [(item.item_id, doc_id, -score) for item, docs in zip(items, best) for score, doc_id in docs]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                                         names=["item_id", "doc_id", "score"])
    return run


def _items(rows: list, vocabulary: np.ndarray, number: np.ndarray, documents: int, held_by: np.ndarray) -> list[Item]:
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()],
                      np.int64)
    hashes, bounds = _term_hashes(pa.array([row.text for row in rows], pa.string()))
    items = []
    for row, start, end in zip(rows, bounds[:-1], bounds[1:]):
        place, repeats = np.unique(np.searchsorted(vocabulary, hashes[start:end]), return_counts=True)
        items.append(Item(row.item_id, number[place], weight[place] * repeats))
    return items


def _first(found: DataFrame, k: int, *group: str) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best.

    Takes ``doc_id`` (long) and ``text`` of the documents, ``item_id`` (long) and ``text`` of the items;
    other columns are ignored.  Terms are runs of letters and digits, with A-Z as a-z.  Returns ``item_id,
    rank, doc_id, score`` for scores above 0, equal scores by ascending ``doc_id``.

    Null or empty texts have no terms: such items find nothing and such documents are never found.
    Documents without an id count in the statistics only.  Rows that share a document id are judged by
    their own text; of items that share an id the smallest text takes part, of those without an id none.

    Items are handled in blocks of bounded size, each against all documents.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = saved(items.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
                  .agg(F.min("text").alias("text")).where("text <> ''"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary = np.unique(_term_hashes(pa.array([row.text for row in rows], pa.string()))[0])
        if not len(vocabulary):
            continue
        vectors = saved(documents.mapInArrow(_restrict(vocabulary),
                                             "doc_id long, n_terms long, terms array<int>, times array<int>")
                        .where("n_terms > 0"))
        size, words = vectors.agg(F.count("*"), F.sum("n_terms")).first()
        counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        held_by = np.zeros(len(vocabulary), np.int64)
        held_by[counts["term"].to_numpy()] = counts["count"].to_numpy()
        number = np.empty(len(vocabulary), np.int64)
        number[np.argsort(-held_by, kind="stable")] = np.arange(len(vocabulary))
        search = _search(_items(rows, vocabulary, number, size, held_by), number, size, words or 1, k)
        found = found.unionByName(vectors.where("doc_id IS NOT NULL AND size(terms) > 0")
                                  .mapInArrow(search, found.schema))
    # Every task adds its own best, so with very many tasks an item is first narrowed down in parts.
    narrowed = _first(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), k, "item_id", "part")
    return _first(narrowed, k, "item_id").select("item_id", "rank", "doc_id", "score")
