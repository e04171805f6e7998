"""Remove passages that an earlier document already holds, down to single words.

Every window of ``width`` consecutive words has a Rabin-Karp hash.  A word goes
when a window that covers it also starts in a document with a smaller id.

Shuffling every window would move several times the size of the corpus.  So the
windows of a text are cut into runs that share an *anchor*, the smallest hash
among the short word groups inside the window.  Equal windows have equal
anchors, hence only runs with the same anchor can share a window:

Only anchors that two documents share are kept.  Of those:

1. Runs with equal contents are counted as one; of them only the smallest
   document id stays of interest.
2. Where one anchor has runs with different contents, the single windows of one
   document for each content are counted.
3. Repeated windows of a document merge into maximal intervals, which are cut.

Anchor and window hash together are a key of 128 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.prefilter import split_by_keys
from telemetra.llm.texts import mix, sequence_hashes, slices, word_hashes
from telemetra.session import saved, ship_package

#: Words in the groups whose smallest hash is the anchor of a window.
ANCHOR_WORDS = 8

_ROW = ["doc_id", "text_key"]
_CONTENT = ["anchor", "content", "windows"]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while size * 2 <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def _runs_of_windows(width: int):
    """Rows of (document, anchor, hash of all windows in order, their number, first word)."""
    group = min(ANCHOR_WORDS, width)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            if len(words) < width:
                continue
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            whole = np.flatnonzero(row[:len(words) - width + 1] == row[width - 1:])
            if not len(whole):
                continue
            anchors = _sliding_min(sequence_hashes(words, group), width - group + 1)[whole]
            hashes, row = sequence_hashes(words, width)[whole], row[whole]
            first = np.flatnonzero(np.concatenate(
                [[True], (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])]))
            count = np.diff(np.append(first, len(whole)))
            place = (np.arange(len(whole)) - np.repeat(first, count)).astype(np.uint64)
            contents = np.add.reduceat(mix(hashes + place * _STEP), first)
            at = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("text_key").take(at),
                 pa.array(anchors[first].view(np.int64)), pa.array(contents.view(np.int64)),
                 pa.array(count.astype(np.int32)),
                 pa.array((whole[first] - bounds[row[first]]).astype(np.int32))],
                names=[*_ROW, *_CONTENT, "first"])

    return find


def _single_windows(width: int):
    """Rows of (document, anchor, window hash, first word) for the listed runs of a text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch.column("text"))
            for i, runs in enumerate(batch.column("runs")):
                hashes = sequence_hashes(words[bounds[i]:bounds[i + 1]], width).view(np.int64)
                runs = runs.values
                first, count = runs.field("first").to_numpy(), runs.field("windows").to_numpy()
                at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                same = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(same), batch.column("text_key").take(same),
                     pa.array(np.repeat(runs.field("anchor").to_numpy(), count)),
                     pa.array(hashes[at]), pa.array(at.astype(np.int32))],
                    names=[*_ROW, "anchor", "window", "first"])

    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a text's intervals and join the words outside them by single spaces."""
    for batch in slices(batches):
        counts, removed, kept, merged = [], [], [], []
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
            words = (text or "").encode().split()
            spans: list[list[int]] = []
            for cut in sorted(cuts or (), key=lambda c: c["first"]):
                if spans and cut["first"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], cut["end"])
                else:
                    spans.append([cut["first"], cut["end"]])
            left, at = [], 0
            for first, end in spans:
                left += words[at:first]
                at = end
            left += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
            merged.append([{"first": a, "end": b} for a, b in spans])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(merged, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
             pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "n_removed", "removed", "kept"])


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Cut the words of every window that also starts in a document with a smaller id.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, n_words, n_removed``, the maximal intervals
    ``removed`` (``first`` word, ``end`` exclusive) and the text ``kept``, its
    words joined by one space.  Windows are judged on the input, not on what is
    left.  A null text has no words; a text shorter than ``width`` words, a
    row without an id, and repeats inside one document stay whole.  Rows that
    share an id count as one document.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.xxhash64("text").alias("text_key"), "text")
    texts = documents.where("doc_id IS NOT NULL")
    runs = texts.mapInArrow(
        _runs_of_windows(width),
        "doc_id long, text_key long, anchor long, content long, windows int, first int")
    shared = (runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    runs = saved(runs.join(shared, "anchor"))

    contents = runs.groupBy(*_CONTENT).agg(F.min("doc_id").alias("earliest"))
    whole = (runs.join(contents, _CONTENT).where("earliest < doc_id")
             .select(*_ROW, "first", (F.col("first") + F.col("windows") + (width - 1)).alias("end")))

    varied = contents.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    listed = (runs.join(contents.join(varied, "anchor"), _CONTENT).where("earliest = doc_id")
              .groupBy(*_ROW).agg(F.collect_list(F.struct("anchor", "first", "windows")).alias("runs")))
    listed = saved(listed)
    windows = saved(split_by_keys(texts, listed, "text_key")[0].join(listed, _ROW).mapInArrow(
        _single_windows(width), "doc_id long, text_key long, anchor long, window long, first int"))
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("earliest"))
    single = (windows.join(earliest, ["anchor", "window"]).where("earliest < doc_id")
              .select(*_ROW, "first", (F.col("first") + width).alias("end")))

    cuts = saved(whole.unionByName(single).groupBy(*_ROW)
                 .agg(F.collect_list(F.struct("first", "end")).alias("cuts")))
    to_cut, whole = split_by_keys(documents, cuts, "text_key")
    return (to_cut.join(cuts, _ROW, "left").select("doc_id", "text", "cuts")
            .unionByName(whole.select("doc_id", "text"), allowMissingColumns=True)).mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, "
              "removed array<struct<first: int, end: int>>, kept string")
