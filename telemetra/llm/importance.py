"""Draw the documents that resemble a target collection, by importance resampling.

Every run of one to three words is a feature, hashed into a fixed number of
buckets.  A bucket's gain is the logarithm of how much more frequent it is in the
target than in the corpus; a document's weight is the sum of its features' gains,
and random noise that depends on its id alone turns the heaviest weights into a
random draw without replacement.

Corpora repeat lines: headers, licences, whole copied documents.  So texts are cut
at their line breaks, and the features of each *distinct* line are counted once
and multiplied by its occurrences.  Runs of words across a line break belong to no
line and are counted on the documents.  Both together are all features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.texts import PUNCTUATION, Words, find_words, slices
from telemetra.session import run_folder, saved, ship_package

#: Longest run of words that is one feature.
WORDS = 3
#: Words up to this many bytes are hashed together, longer ones singly.
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _byte_table() -> np.ndarray:
    """CRC-32 of single bytes, without the usual inversion of the result."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


_BYTE = _byte_table()


def _append_zero(crc: np.ndarray) -> np.ndarray:
    return _BYTE[crc & np.uint32(255)] ^ (crc >> np.uint32(8))


def _zeros_table() -> np.ndarray:
    """``[n, k, b]``: what ``n`` zero bytes make of a CRC whose ``k``-th byte is ``b``, the others zero."""
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(LONG_WORD):
        steps.append(_append_zero(steps[-1]))
    return np.stack(steps)


_ZEROS = _zeros_table()


def _shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 values moved ahead by ``length`` bytes: ``crc(a + b) = shift(crc(a), len(b)) ^ crc(b)``."""
    while True:
        now = np.minimum(length, LONG_WORD)
        crc = (_ZEROS[now, 0, crc & np.uint32(255)] ^ _ZEROS[now, 1, (crc >> np.uint32(8)) & np.uint32(255)]
               ^ _ZEROS[now, 2, (crc >> np.uint32(16)) & np.uint32(255)] ^ _ZEROS[now, 3, crc >> np.uint32(24)])
        length = length - now
        if not length.any():
            return crc


def _word_crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of the words ``data[start:start + length]``."""
    order = np.argsort(-np.minimum(lengths, LONG_WORD + 1), kind="stable")
    at, size = starts[order], lengths[order]
    long = int(np.searchsorted(-size, -LONG_WORD)) if len(size) else 0
    crc = np.full(len(at), 0xFFFFFFFF, np.uint32)
    left = np.searchsorted(np.sort(size[long:]), np.arange(LONG_WORD), "right")
    for step in range(int(size[long]) if long < len(size) else 0):
        end = len(size) - left[step]
        part = crc[long:end]
        crc[long:end] = _BYTE[(part ^ data[at[long:end] + step]) & np.uint32(255)] ^ (part >> np.uint32(8))
    crc = ~crc
    for i in range(long):
        crc[i] = zlib.crc32(data[at[i]:at[i] + size[i]].tobytes())
    out = np.empty_like(crc)
    out[order] = crc
    return out


def find_features(texts: pa.Array, buckets: int, across_lines: bool = False) -> tuple[np.ndarray, np.ndarray, Words]:
    """Row and bucket of every run of one to ``WORDS`` words; ``across_lines``: only runs with a line break inside."""
    words = find_words(texts, PUNCTUATION)
    count, lengths = len(words.starts), words.ends - words.starts
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    line = np.cumsum(words.data == ord("\n"))[words.starts] if across_lines and count else row
    firsts = []
    for width in range(1, WORDS + 1):
        first = np.arange(max(0, count - width + 1))
        last = first + width - 1
        inside = row[first] == row[last]
        firsts.append(first[inside & (line[first] != line[last]) if across_lines else inside])
    needed = np.zeros(count, bool)
    for width, first in enumerate(firsts):
        for step in range(width + 1):
            needed[first + step] = True
    crcs, used = np.zeros(count, np.uint32), np.flatnonzero(needed)
    crcs[used] = _word_crcs(_LOWER[words.data], words.starts[used], lengths[used])
    space = np.uint32(zlib.crc32(b" "))
    found = []
    for width, first in enumerate(firsts):
        crc = crcs[first]
        for step in range(1, width + 1):
            crc = _shift(crc, np.ones(len(first), np.int64)) ^ space
            crc = _shift(crc, lengths[first + step]) ^ crcs[first + step]
        found.append((crc % np.uint32(buckets)).astype(np.int64))
    return row[np.concatenate(firsts)], np.concatenate(found), words


def _count(buckets: int, across_lines: bool):
    """One row for each bucket that a task's texts fill; column ``n`` says how often each text occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            row, bucket, _ = find_features(batch.column("text"), buckets, across_lines)
            times = batch.column("n").to_numpy()[row]
            total += np.bincount(bucket, times, buckets).astype(np.int64)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])
    return run


def _weigh(gains: np.ndarray, across_lines: bool):
    """Sum of the gains and number of words of every text, instead of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket, words = find_features(batch.column("text"), len(gains), across_lines)
            weight = np.bincount(row, gains[bucket], batch.num_rows).astype(np.int64)
            yield (batch.drop_columns(["text"]).append_column("weight", pa.array(weight))
                   .append_column("n_words", pa.array(np.diff(words.bounds), pa.int64())))
    return run


def _lines(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select(*columns, F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Every distinct line and how often it occurs, stored once on shared storage."""
    path = run_folder(texts.sparkSession, "lines") + "/lines"
    lines = _lines(texts).groupBy(F.col("line").alias("text")).agg(F.count("*").alias("n"))
    lines.write.parquet(path)
    return texts.sparkSession.read.schema(lines.schema).parquet(path)


def _bucket_counts(texts: DataFrame, lines: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    schema = "bucket long, n long"
    counts = (lines.mapInArrow(_count(buckets, False), schema)
              .unionByName(texts.select("text", F.lit(1).cast("long").alias("n"))
                           .mapInArrow(_count(buckets, True), schema))
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and corpus, one feature added to every bucket."""
    size = len(corpus)
    ratio = (target + 1) * (corpus.sum() + size) / ((corpus + 1) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], float)


def _ranked(scored: DataFrame) -> DataFrame:
    """Add ``rank``, from 1 for the highest score; ties go to the smaller id.

    Rows are dealt out by ranges of the order, so that none but the number of rows of each range
    comes together.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    ranges = saved(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy("_range").agg(F.count("*").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(before, "_range").withColumn("rank", F.col("_before") + place).drop("_range", "_before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
             buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of them.

    Takes ``doc_id`` (long) and ``text`` of the documents and ``text`` of the target; other columns
    are ignored.  Returns one row per document: ``doc_id, n_features, weight, score, rank``, where
    ``rank`` counts the drawn documents from 1 and is null for the others.  Documents of fewer than
    ``least_words`` words are scored but never drawn.  A null or empty text has no features and weight 0.
    Rows without an id count towards the corpus and get a weight, but neither score nor rank.  Rows that
    share an id are weighed by their own text.  The same ``seed`` draws the same documents.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    target = target.select("text")
    lines = _distinct_lines(documents)
    gains = bucket_gains(_bucket_counts(documents, lines, buckets),
                         _bucket_counts(target, _distinct_lines(target), buckets))

    # A row is known by its id and text; equal rows have equal weights and are told apart by their number.
    keyed = documents.withColumn("mark", F.xxhash64("text"))
    digest = F.unhex(F.md5("line"))
    of_lines = (lines.withColumn("line", F.col("text")).withColumn("key", digest).select("text", "key")
                .mapInArrow(_weigh(gains, False), "key binary, weight long, n_words long")
                .where("weight <> 0").select("key", "weight"))
    within = (_lines(keyed, "doc_id", "mark").select("doc_id", "mark", digest.alias("key")).join(of_lines, "key")
              .select("doc_id", "mark", "weight", F.lit(0).cast("long").alias("n_words"), F.lit(0).alias("row")))
    across = (keyed.mapInArrow(_weigh(gains, True), "doc_id long, mark long, weight long, n_words long")
              .withColumn("row", F.lit(1)))
    runs = sum((F.greatest(F.col("n_words") - width, F.lit(0)) for width in range(WORDS)), F.lit(0))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("long") + 0.5) / 4294967296.0)))
    weighed = (within.unionByName(across).groupBy("doc_id", "mark")
               .agg(F.sum("weight").alias("weight"), F.max("n_words").alias("n_words"), F.sum("row").alias("rows"))
               .withColumn("weight", F.expr("weight div rows"))
               .select("doc_id", runs.cast("long").alias("n_features"), "weight",
                       (F.col("weight") + gumbel).alias("score"), "n_words",
                       F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col"))
    weighed = saved(weighed)
    may_draw = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    drawn = weighed.where(may_draw).count() * percent // 100
    rank = F.col("rank").cast("long")
    return (_ranked(weighed.where(may_draw)).withColumn("rank", F.when(rank <= drawn, rank))
            .unionByName(weighed.where(~may_draw).withColumn("rank", F.lit(None).cast("long")))
            .drop("n_words"))
