"""Find toxic documents with a small recurrent network over all overlapping windows.

Each word has three inputs: how much its spelling as a whole, its strongest and
its average character sequence speak for a toxic document.  This evidence is
counted over labelled documents.  A bidirectional gated recurrent network reads
each window, attention pools its states, and the highest window makes the
document's score.  The network is trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telemetra.llm.labelled import training_rows
from telemetra.llm.texts import Words, find_words, hash_words, mix, slices
from telemetra.session import saved, ship_package

#: Labelled documents that a model is fitted on at most.
FIT_ROWS = 12_000
#: Words in a window, words between the starts of two windows, states of each direction.
WINDOW, STEP, STATES = 64, 32, 8
#: Bytes in a character sequence, and places in each evidence table.
GRAM, PLACES = 5, 1 << 17
PARTS, EPOCHS, BATCH, RATE = 8, 6, 256, 0.01

Model = dict[str, np.ndarray]


def _word_places(words: Words) -> np.ndarray:
    """Where each word stands in the table of words; A-Z are a-z, punctuation at the end does not count."""
    last = np.isin(words.data[np.maximum(words.ends - 1, 0)], list(b".,;:!?")) if len(words.ends) else words.ends
    bare = words._replace(ends=np.where(last & (words.ends - words.starts > 1), words.ends - 1, words.ends))
    return (hash_words(bare, lower=True) % np.uint64(PLACES)).astype(np.int64)


def _gram_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The places of all character sequences, and the words they belong to.

    A sequence may hold the space before or after its word; shorter words have
    one sequence.
    """
    space = np.zeros(GRAM, np.uint64) + 32
    data = words.data.astype(np.uint64)
    data = np.where((data >= 65) & (data <= 90), data + np.uint64(32), data)
    # One space in front of every word and one behind, words one after another.
    length = words.ends - words.starts + 2
    begin = np.cumsum(length) - length
    at = np.arange(length.sum()) - np.repeat(begin - words.starts + 1, length)
    edge = np.zeros(len(at), bool)
    edge[begin] = edge[begin + length - 1] = True
    row = np.where(edge, np.uint64(32), data[np.clip(at, 0, max(len(data) - 1, 0))] if len(data) else np.uint64(32))
    row = np.concatenate([row, space])
    code = np.zeros(len(at), np.uint64)
    for k in range(GRAM):
        code = (code << np.uint64(8)) | row[k:k + len(at)]
    count = np.maximum(length - GRAM + 1, 1)
    first = np.cumsum(count) - count
    pick = np.arange(count.sum()) + np.repeat(begin - first, count)
    return (mix(code[pick]) % np.uint64(PLACES)).astype(np.int64), first


def word_inputs(words: Words, model: Model) -> np.ndarray:
    """The evidence of each word: as a whole, of its strongest and of its average sequence."""
    out = np.zeros((len(words.starts), 3), np.float32)
    if len(out):
        grams, first = _gram_places(words)
        evidence = model["gram_evidence"][grams]
        out[:, 0] = model["word_evidence"][_word_places(words)]
        out[:, 1] = np.maximum.reduceat(evidence, first)
        out[:, 2] = np.add.reduceat(evidence, first) / np.diff(np.append(first, len(evidence)))
    return out


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts: their text, first word and number of words."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, np.maximum(1, -(-(sizes - WINDOW + STEP) // STEP)), 0)
    row = np.repeat(np.arange(len(sizes)), count)
    offset = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return row, bounds[row] + offset, np.minimum(WINDOW, sizes[row] - offset)


def _gather(inputs: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs by step and window, and which of them are words."""
    real = np.arange(WINDOW)[:, None] < size
    at = np.minimum(first + np.arange(WINDOW)[:, None], len(inputs) - 1)
    return inputs[at] * real[..., None], real


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, model: Model, side: str, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent direction after every step."""
    given = x @ model[f"w_{side}"] + model[f"b_{side}"]
    state = np.zeros((x.shape[1], STATES), x.dtype)
    out = np.empty((*x.shape[:2], STATES), x.dtype)
    for t in range(len(x)) if side == "f" else reversed(range(len(x))):
        own = state @ model[f"u_{side}"]
        gates = _sigmoid(given[t, :, :2 * STATES] + own[:, :2 * STATES])
        hold, reset = gates[:, :STATES], gates[:, STATES:]
        new = np.tanh(given[t, :, 2 * STATES:] + reset * own[:, 2 * STATES:])
        if keep is not None:
            keep.append((t, state, hold, reset, new, own[:, 2 * STATES:]))
        state = new + hold * (state - new)
        out[t] = state
    return out


def _pool(x: np.ndarray, real: np.ndarray, model: Model, keep: dict | None = None) -> np.ndarray:
    """The network's output for each window, before the sigmoid."""
    traces: dict[str, list | None] = {"f": None, "b": None} if keep is None else {"f": [], "b": []}
    states = np.concatenate([_read(x, model, side, traces[side]) for side in "fb"], axis=2)
    weight = np.where(real, states @ model["attention"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (states * weight[..., None]).sum(axis=0)
    if keep is not None:
        keep.update(states=states, weight=weight, pooled=pooled, traces=traces)
    return pooled @ model["out"] + model["bias"]


def gradients(x: np.ndarray, real: np.ndarray, label: np.ndarray, model: Model,
              weight_of: np.ndarray | float = 1.0) -> tuple[float, Model]:
    """Mean weighted cross entropy of a batch of windows, and its gradient."""
    keep: dict = {}
    output = _pool(x, real, model, keep)
    loss = float(np.mean(weight_of * (np.logaddexp(0, output) - label * output)))
    error = weight_of * (_sigmoid(output) - label) / len(label)
    states, weight = keep["states"], keep["weight"]
    grad = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * model["out"]
    to_weight = (states * to_pooled).sum(axis=2)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    grad["attention"] = np.einsum("tbs,tb->s", states, to_score)
    to_states = weight[..., None] * to_pooled + to_score[..., None] * model["attention"]
    for i, side in enumerate("fb"):
        own_part = to_states[..., i * STATES:(i + 1) * STATES]
        given = np.zeros((*x.shape[:2], 3 * STATES), x.dtype)
        grad[f"u_{side}"] = np.zeros_like(model[f"u_{side}"])
        later = np.zeros_like(own_part[0])
        for t, before, hold, reset, new, own in reversed(keep["traces"][side]):
            here = own_part[t] + later
            to_new = here * (1 - hold) * (1 - new ** 2)
            to_hold = here * (before - new) * hold * (1 - hold)
            to_reset = to_new * own * reset * (1 - reset)
            given[t] = np.concatenate([to_hold, to_reset, to_new], axis=1)
            to_own = np.concatenate([to_hold, to_reset, to_new * reset], axis=1)
            grad[f"u_{side}"] += before.T @ to_own
            later = here * hold + to_own @ model[f"u_{side}"].T
        grad[f"w_{side}"] = np.einsum("tbi,tbo->io", x, given)
        grad[f"b_{side}"] = given.sum(axis=(0, 1))
    return loss, grad


def new_network(seed: int = 0) -> Model:
    make = np.random.default_rng(seed)
    shapes = {f"{kind}_{side}": shape for side in "fb"
              for kind, shape in (("w", (3, 3 * STATES)), ("u", (STATES, 3 * STATES)), ("b", (3 * STATES,)))}
    shapes |= {"attention": (2 * STATES,), "out": (2 * STATES,), "bias": (1,)}
    return {k: (make.normal(size=s) * (0 if k[0] == "b" else 0.4)).astype(np.float32) for k, s in shapes.items()}


def train_network(x: np.ndarray, real: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Model:
    """Fit the network to windows (by step, then window) with Adam; equal input gives equal results."""
    model, make = new_network(), np.random.default_rng(1)
    first, second = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step, epochs = 0, max(EPOCHS, -(-300 * BATCH // max(1, len(label))))
    for _ in range(epochs):
        order = make.permutation(len(label))
        for start in range(0, len(order), BATCH):
            pick, step = order[start:start + BATCH], step + 1
            _, grad = gradients(x[:, pick], real[:, pick], label[pick], model, weight[pick])
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                model[k] -= (RATE * first[k] / (1 - 0.9 ** step)
                             / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label every place of the two tables occurs."""
    seen, totals = np.zeros((2, 2, PLACES), np.int32), np.zeros(2, np.int32)
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        grams, first = _gram_places(words)
        first, places = np.append(first, len(grams)), _word_places(words)
        for i, label in enumerate(batch.column("label").to_pylist()):
            start, end = words.bounds[i], words.bounds[i + 1]
            seen[0, label, np.unique(places[start:end])] += 1
            seen[1, label, np.unique(grams[first[start]:first[end]])] += 1
            totals[label] += 1
    yield pa.RecordBatch.from_arrays([pa.array([seen.tobytes()]), pa.array([totals.tobytes()])],
                                     names=["seen", "totals"])


def _evidence(seen: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed log odds of a toxic document, 0 for what few documents have."""
    odds = np.log((seen[1] + 0.5) / (totals[1] + 1)) - np.log((seen[0] + 0.5) / (totals[0] + 1))
    return np.where(seen.sum(axis=0) >= 4, np.clip(odds, -4, 4), 0).astype(np.float32)


def _telling_windows(model):
    """For each labelled text the window with the most evidence, and one more of a harmless text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            inputs = word_inputs(words, model.value)
            row, first, size = windows(words.bounds)
            if not len(row):
                continue
            strength = np.maximum(inputs[:, 0], 0) + np.maximum(inputs[:, 1], 0)
            total = np.concatenate([[0], np.cumsum(strength, dtype=np.float64)])
            order = np.lexsort((total[first] - total[first + size], row))
            rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
            label = batch.column("label").to_numpy()[row[order]]
            pick = order[(rank == 0) | ((rank == 1) & (label == 0))]
            x, _ = _gather(inputs, first[pick], size[pick])
            yield pa.RecordBatch.from_arrays(
                [pa.array([w.tobytes() for w in x.transpose(1, 0, 2).astype(np.float32)]), pa.array(size[pick]),
                 pa.array(batch.column("label").to_numpy()[row[pick]]),
                 pa.array(batch.column("weight").to_numpy()[row[pick]])], names=["x", "size", "label", "weight"])
    return run


def fit_toxicity(labelled: DataFrame) -> Model:
    """Count evidence and train the network on rows of ``text, label`` (0 or 1) and ``weight``.

    Needs at most ``FIT_ROWS`` rows.  Without rows of both labels the model finds nothing.
    """
    spark = labelled.sparkSession
    labelled = saved(labelled.select("text", "label", "weight").repartition(PARTS))
    counts = labelled.mapInArrow(_count, "seen binary, totals binary").collect()
    seen = sum(np.frombuffer(r.seen, np.int32).reshape(2, 2, PLACES) for r in counts)
    totals = sum(np.frombuffer(r.totals, np.int32) for r in counts)
    if not counts or not totals.all():
        none = np.zeros(PLACES, np.float32)
        return {k: v * 0 for k, v in new_network().items()} | {
            "word_evidence": none, "gram_evidence": none, "bias": np.float32([-9])}
    tables = {"word_evidence": _evidence(seen[0], totals), "gram_evidence": _evidence(seen[1], totals)}
    rows = labelled.mapInArrow(_telling_windows(spark.sparkContext.broadcast(tables)),
                               "x binary, size long, label int, weight double").toArrow().sort_by([("x", "ascending")])
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, WINDOW, 3).transpose(1, 0, 2)
    real = np.arange(WINDOW)[:, None] < rows["size"].to_numpy()
    return tables | train_network(
        x, real, rows["label"].to_numpy().astype(np.float32), rows["weight"].to_numpy().astype(np.float32))


def _text_scores(column: pa.Array, model: Model) -> np.ndarray:
    """The score of each text's highest window; 0 without words."""
    words = find_words(column)
    inputs = word_inputs(words, model)
    row, first, size = windows(words.bounds)
    scores = np.zeros(len(column))
    for start in range(0, len(row), 2048):
        part = slice(start, start + 2048)
        np.maximum.at(scores, row[part], _sigmoid(_pool(*_gather(inputs, first[part], size[part]), model)))
    return scores


def _scores(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(_text_scores(batch.column("text"), model.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])
    return run


def _below(model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_text_scores(batch.column("text"), model.value) < threshold))
    return run


def score_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """Score every text; ``labels`` has ``doc_id`` and a 0/1 column for some of them.

    Takes ``doc_id`` and ``text``; other columns are never inputs.  Returns one row
    per input row: ``doc_id, score`` (0 to 1).  Null, empty and blank texts score 0.
    The model learns from at most ``FIT_ROWS`` labelled rows outside the held-out
    part of the ids.
    """
    ship_package(documents.sparkSession)
    texts = documents.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text")
    model = fit_toxicity(training_rows(texts, labels, label, FIT_ROWS))
    return texts.mapInArrow(_scores(documents.sparkSession.sparkContext.broadcast(model)),
                            "doc_id long, score double")


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float, label: str = "toxic") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns.

    Scores are those of ``score_toxicity``, so texts without words stay.
    """
    ship_package(documents.sparkSession)
    model = fit_toxicity(training_rows(documents.select("doc_id", "text"), labels, label, FIT_ROWS))
    return documents.mapInArrow(_below(documents.sparkSession.sparkContext.broadcast(model), threshold),
                                documents.schema)
