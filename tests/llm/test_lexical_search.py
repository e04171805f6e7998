import math
import re
from collections import Counter

import numpy as np
import pytest

from telemetra.llm import lexical_search
from telemetra.llm.lexical_search import Item, Tree, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(documents, items, k):
    docs = [(i, Counter(terms_of(t))) for i, t in documents]
    docs = [(i, c) for i, c in docs if c]
    count, words = len(docs), sum(c.total() for _, c in docs)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, held in docs:
            length, score = 25 + 75 * held.total() * count // words, 0
            for term in terms_of(text):
                if held[term]:
                    holders = sum(term in c for _, c in docs)
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders + 1)))
                    score += weight * (10**9 * held[term] // (1000 * held[term] + 8 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def random_texts(seed, count, words):
    make = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ärger", "ÄRGER", "THE", "the"]
    shares = 1 / np.arange(1, len(vocabulary) + 1)
    return [" ".join(make.choice(vocabulary, make.integers(1, words), p=shares / shares.sum())) for _ in range(count)]


def ranked(found):
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


@pytest.mark.parametrize("cells", [700, 1 << 22])
def test_same_as_scoring_every_document(spark, documents, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "LEAF", 3)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    texts = random_texts(1, 240, 40)
    docs = list(enumerate(texts)) + [(1000 + i, texts[7]) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "..."), (None, texts[3]), (2003, "w1 " * 5000), (2003, texts[9])]
    items = list(enumerate(random_texts(2, 12, 12))) + [(50, "nowhere"), (51, "?"), (52, "the-THE, w59_w58")]
    table = spark.createDataFrame([(i, t, "x") for i, t in items + [(53, None), (None, "w1")]],
                                  "item_id long, text string, score string")
    assert ranked(rank_documents(documents(docs), table, k=5)) == sorted(by_hand(docs, items, 5))


def test_subtrees_out_of_reach_are_left_out():
    make = np.random.default_rng(5)
    times = make.poisson(0.3, (3000, 80))
    times[:20, 70:] += 9
    tree = Tree(np.arange(3000), times, make.integers(60, 140, 3000))
    item = Item(0, np.arange(68, 80), np.full(12, 1000))
    best, scored = tree.search(item, 10, [])
    everything = sorted((-int(s), int(i)) for i, s in zip(tree.ids, tree.gains[:, item.terms] @ item.weights))
    assert best == everything[:10] and scored < len(times)


def test_deeply_nested_documents():
    times = np.tril(np.ones((2500, 2500), np.int64))
    best, _ = Tree(np.arange(2500), times, np.full(2500, 100)).search(Item(0, np.array([2499]), np.array([7])), 2, [])
    assert [doc_id for _, doc_id in best] == [2499]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a")]), items.limit(0)).count() == 0
