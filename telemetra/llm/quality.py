"""Score documents for quality from statistics of their texts.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics; ridge regression on them is fitted from normal equations that are
summed by partition; an isotonic curve turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.labelled import training_rows
from telemetra.llm.texts import find_words, hash_words, slices
from telemetra.session import saved, ship_package

#: Labelled rows that a model is fitted on at most.
FIT_ROWS = 20_000
#: Fourier features, penalty of the ridge, and the labelled part kept for calibration.
FEATURES, RIDGE, CALIBRATION_FOLD = 384, 1e-2, 3
PARTS = 8

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _SYMBOL, _OTHER = range(7)
_KIND = np.full(256, _SYMBOL)
_KIND[ord("a"):ord("z") + 1] = _LOWER
_KIND[ord("A"):ord("Z") + 1] = _UPPER
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[list(b".,;:'\"?!-")] = _STOP
_KIND[128:] = _OTHER


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text: sizes, kinds of characters, repetition."""
    words = find_words(column)
    hashes, sizes, kinds = hash_words(words), words.ends - words.starts, _KIND[words.data]
    last_kind = kinds[words.ends - 1]
    out = np.zeros((len(column), 18))
    for i in range(len(column)):
        start, end = words.bounds[i], words.bounds[i + 1]
        if start == end:
            continue
        text = slice(words.rows[i], words.rows[i + 1])
        share = np.bincount(kinds[text], minlength=7) / (text.stop - text.start)
        n, own = end - start, hashes[start:end]
        distinct, counts = np.unique(own, return_counts=True)
        lines = np.count_nonzero(words.data[text] == 10) + 1
        out[i] = [np.log1p(n), sizes[start:end].mean(), sizes[start:end].std(), *share,
                  len(distinct) / n, counts.max() / n, np.count_nonzero(own[1:] == own[:-1]) / n,
                  np.log(len(distinct)) / np.log(n + 1), np.count_nonzero(last_kind[start:end] == _SYMBOL) / n,
                  np.count_nonzero(last_kind[start:end] == _STOP) / n, np.log(n / lines),
                  np.count_nonzero(sizes[start:end] == 1) / n]
    return out


class QualityModel(NamedTuple):
    """Everything that scores a row of statistics; ``levels`` rise over ``outputs``."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    outputs: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        # A matrix product rounds equal rows differently by their place in the batch.
        return np.interp(np.round(self.features(statistics) @ self.weights, 9), self.outputs, self.levels)


def rising(outputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The isotonic curve nearest to weighted 0/1 labels, as points to interpolate between.

    Neighbours that would fall are pooled.  Every pool counts half a case of each
    label more, so no score is quite certain.
    """
    pools: list[list[float]] = []  # cases, labels, sum of outputs
    for output, label, weight in sorted(zip(outputs.tolist(), labels.tolist(), weights.tolist())):
        pools.append([weight, weight * label, weight * output])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    count, ones, total = np.array(pools).T
    return total / count, np.maximum.accumulate((ones + 0.5) / (count + 1))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_statistics(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float64()))],
                                         names=["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 18))


def _equations(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.value.features(_matrix(batch.column("statistics")))
            total += (x * batch.column("weight").to_numpy()[:, None]).T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])
    return run


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.score(_matrix(batch.column("statistics")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])
    return run


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit a model on rows of ``statistics, label`` (0 or 1), ``fold`` and ``weight``.

    Needs at most ``FIT_ROWS`` rows.  Without rows of both labels every score is the label's mean,
    or one half.
    """
    spark = labelled.sparkSession
    labelled = saved(labelled.select("statistics", "label", "fold", "weight").repartition(PARTS))
    places = [F.col("statistics")[i] for i in range(18)]
    moments = labelled.agg(F.mean("label"), *map(F.mean, places), *map(F.stddev_pop, places)).first()
    make = np.random.default_rng(11)
    zeros = np.zeros(18)
    model = QualityModel(zeros, zeros + 1, make.normal(size=(18, FEATURES)) / np.sqrt(18),
                         make.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1),
                         np.array([0.5 if moments[0] is None else float(moments[0])]))
    if moments[0] is None or moments[0] in (0, 1):
        return model
    model = model._replace(mean=np.array(moments[1:19]), scale=np.maximum(np.array(moments[19:]), 1e-6))
    fitted = labelled.where(F.col("fold") != CALIBRATION_FOLD).select("statistics", "label", "weight")
    sums = fitted.mapInArrow(_equations(spark.sparkContext.broadcast(model)), "total binary").collect()
    total = sum(np.frombuffer(r.total).reshape(FEATURES + 1, FEATURES + 2) for r in sums)
    weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    model = model._replace(weights=weights)
    kept = labelled.where(F.col("fold") == CALIBRATION_FOLD).select("statistics", "label", "weight").toArrow()
    if not kept.num_rows:
        return model._replace(outputs=np.array([0.0, 1.0]), levels=np.array([0.0, 1.0]))
    outputs = model.features(_matrix(kept["statistics"].combine_chunks())) @ weights
    outputs, levels = rising(outputs, kept["label"].to_numpy(), kept["weight"].to_numpy())
    return model._replace(outputs=outputs, levels=levels)


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """Score every text; ``labels`` has ``doc_id`` and a 0/1 column for some of them.

    Takes ``doc_id`` and ``text``; other columns are never inputs.  Returns one row
    per input row: ``doc_id, score`` (0 to 1, higher for label 1).  Null, empty and
    blank texts share one score.  The model learns from at most ``FIT_ROWS``
    labelled rows outside the held-out part of the ids.
    """
    ship_package(documents.sparkSession)
    known = saved(documents.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, statistics array<double>"))
    model = fit_quality(training_rows(known, labels, label, FIT_ROWS))
    return known.mapInArrow(_scores(documents.sparkSession.sparkContext.broadcast(model)),
                            "doc_id long, score double")
