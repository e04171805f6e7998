import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from telemetra.llm.importance import find_features, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features_of(text, buckets):
    words = words_of(text)
    return Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                   for n in (1, 2, 3) for i in range(len(words) - n + 1))


def by_hand(documents, target, percent, least, buckets, seed):
    corpus = sum((features_of(t, buckets) for _, t in documents), Counter())
    wanted = sum((features_of(t, buckets) for t in target), Counter())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets)
                                       / ((corpus[b] + 1) * (wanted.total() + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in documents:
        found = features_of(text, buckets)
        weight = sum(gain[b] * n for b, n in found.items())
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, found.total(), weight, score, None])
    drawable = sorted((r for r, (_, t) in zip(rows, documents) if r[3] is not None and len(words_of(t)) >= least),
                      key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(drawable[:percent * len(drawable) // 100], 1):
        row[4] = rank
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x) for x in r))


def test_features_match_plain_hashing():
    long = "x" * 64 + " " + "Y" * 65 + " z " + "w" * 1000 + " ä" * 3
    texts = ["One two\nTHREE,four\n\n five", None, "", " \n ", "a", "\n".join("abcde"), long, long + "\n" + long]
    row, bucket, words = find_features(pa.array(texts), 997)
    across, at, _ = find_features(pa.array(texts), 997, across_lines=True)
    for i, text in enumerate(texts):
        assert Counter(bucket[row == i].tolist()) == features_of(text, 997)
        assert words.bounds[i + 1] - words.bounds[i] == len(words_of(text))
        inside = sum((features_of(line, 997) for line in (text or "").split("\n")), Counter())
        assert Counter(at[across == i].tolist()) + inside == features_of(text, 997)


def test_same_as_plain_python(spark, documents):
    make = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["Ä", "the", "\n", "\n"]
    texts = [" ".join(make.choice(vocabulary, make.integers(1, 70))) for _ in range(300)]
    docs = [(i * 3, t) for i, t in enumerate(texts)] + [(5000 + i, texts[0] + "\nheader line") for i in range(100)]
    docs += [(1, None), (2, ""), (4, "\n\n"), (None, texts[2]), (3, texts[1]), (3, texts[1]), (7, "w1\n" * 3000)]
    wanted = [" ".join(make.choice(vocabulary[:9], 30)) for _ in range(9)] + [None, ""]
    target = spark.createDataFrame([(t, 1) for t in wanted], "text string, n long")
    got = resample(documents(docs), target, percent=10, least_words=20, buckets=500, seed=9)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert in_order(got.collect()) == in_order(by_hand(docs, wanted, 10, 20, 500, 9))


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resample(documents([]), none).count() == 0
    assert [tuple(r)[:3] for r in resample(documents([(1, "a b")]), none).collect()][0][:2] == (1, 3)
