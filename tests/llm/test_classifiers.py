import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from telemetra.llm import quality, toxicity
from telemetra.llm.labelled import HELD_OUT, fold
from telemetra.llm.quality import rising, score_quality, text_statistics
from telemetra.llm.texts import find_words
from telemetra.llm.toxicity import gradients, new_network, score_toxicity, windows

ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "x"), (9005, "é" * 50_000), (None, "some text")]


def held_out_accuracy(scores, labels, column, threshold):
    rows = (scores.join(labels, "doc_id").where(fold() == HELD_OUT)
            .select((F.col("score") >= threshold).cast("int").alias("p"), column).collect())
    return sum(r[0] == r[1] for r in rows) / len(rows)


def test_quality_on_held_out_documents(spark, data_dir, documents):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    scores = score_quality(docs.select("doc_id", "text").unionByName(documents(ODD).select("doc_id", "text")), labels)
    assert held_out_accuracy(scores, labels, "quality", 0.7) > 0.95
    odd = {r.doc_id: r.score for r in scores.where("doc_id > 9000 OR doc_id IS NULL").collect()}
    assert len(odd) == 6 and odd[9001] == odd[9002] == odd[9003] and all(0 <= s <= 1 for s in odd.values())


def test_toxicity_on_held_out_documents(spark, documents):
    """The insults are made up for this test."""
    pick = random.Random(9)
    words = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    rows, marks = [], []
    for i in range(600):
        text, toxic = pick.choices(words, k=pick.randint(5, 300)), i % 3 == 0
        if toxic:
            text[pick.randrange(len(text))] = "zzfoul" + pick.choice(["", "en", "er", "o"])
        rows.append((i, " ".join(text)))
        marks.append((i, int(toxic)))
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    scores = score_toxicity(documents(rows + ODD), labels)
    assert held_out_accuracy(scores, labels, "toxic", 0.3) > 0.95
    odd = {r.doc_id: r.score for r in scores.where("doc_id > 9000 OR doc_id IS NULL").collect()}
    assert len(odd) == 6 and odd[9001] == odd[9002] == odd[9003] == 0


def test_bounded_samples_keep_the_shares_of_labels(spark, documents, monkeypatch):
    monkeypatch.setattr(quality, "FIT_ROWS", 120)
    monkeypatch.setattr(toxicity, "FIT_ROWS", 120)
    docs = documents([(i, "the same text every time") for i in range(1500)])
    labels = spark.createDataFrame([(i, int(i % 10 == 0), int(i % 10 != 0)) for i in range(1500)],
                                   "doc_id long, toxic int, quality int")
    pick = random.Random(3)
    varied = documents([(i, " ".join(pick.choices(["a", "bcd", "Efghij", "42", "k."], k=60))) for i in range(1500)])
    assert 0.8 < score_quality(varied, labels).agg(F.mean("score")).first()[0] < 0.97
    assert 0.03 < score_toxicity(docs, labels).first().score < 0.2


def test_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert [r.score < 0.3 for r in score_toxicity(documents([(1, "a b")]), none).collect()] == [True]
    assert [r.score for r in score_quality(documents([(1, "a b")]), none).collect()] == [0.5]


def test_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "STATES", 3)
    make = np.random.default_rng(0)
    model = {k: v.astype(float) + 0.1 for k, v in new_network().items()}
    x, real = make.normal(size=(5, 4, 3)), np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    label = np.array([1.0, 0, 1, 0])
    _, grad = gradients(x, real, label, model)
    for name, value in model.items():
        for at in list(np.ndindex(value.shape))[::5]:
            ends = []
            for step in (1e-5, -1e-5):
                value[at] += step
                ends.append(gradients(x, real, label, model)[0])
                value[at] -= step
            assert abs((ends[0] - ends[1]) / 2e-5 - grad[name][at]) < 1e-6, name


def test_windows_cover_every_word():
    bounds = np.cumsum([0, 0, 1, 64, 65, 96, 97, 500])
    row, first, size = windows(bounds)
    covered = {int(w) for f, n in zip(first, size) for w in range(f, f + n)}
    assert covered == set(range(bounds[-1])) and (size > 0).all() and (first + size <= bounds[row + 1]).all()


def test_isotonic_curve_and_statistics():
    outputs, levels = rising(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0, 1, 0, 1]), np.ones(4))
    assert (np.diff(levels) >= 0).all() and len(outputs) == 3
    assert text_statistics(pa.array([None, "", "A a!"])).shape == (3, 18)
    assert len(find_words(pa.array(["a b", None, "c"])).starts) == 3
