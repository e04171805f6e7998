import random

import numpy as np
import pyarrow as pa

from telemetra.llm.components import connected_components
from telemetra.llm import ngram_join
from telemetra.llm.ngram_join import link_near_copies, part_keys, shingle_sets


def by_hand(rows, words=5, percent=80):
    """Every pair of documents compared; components by repeated merging."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = [r[0] for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label))


def edited(pick, words, share):
    return [pick.choice("qrst") + w if pick.random() < share else w for w in words]


def test_matches_brute_force(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    pick = random.Random(3)
    passage = pick.choices([f"p{i}" for i in range(40)], k=25)
    rows = []
    for _ in range(25):
        base = pick.choices([f"w{i}" for i in range(300)], k=pick.choice([1, 3, 5, 7, 9, 12, 30, 80, 200]))
        base += passage if pick.random() < 0.4 else []
        for share in [0, 0, 0.01, 0.02, 0.03, 0.05][:pick.randint(1, 6)]:
            rows.append((len(rows) * 3 - 20, " ".join(edited(pick, base, share))))
    rows += [(900, None), (901, " \n"), (902, rows[0][1].upper() + "  "), (903, "")]
    got = link_near_copies(documents(rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == by_hand(rows)


def test_linked_sets_always_share_a_part():
    make = np.random.default_rng(1)
    for size in [4, 5, 6, 8, 9, 11, 17, 40, 41, 97, 500, 2000]:
        for _ in range(40):
            common = make.integers(0, 2**64, size, dtype=np.uint64)
            extra = int(make.integers(0, size // 4 + 1))
            a, b = np.unique(common), np.unique(np.append(common, make.integers(0, 2**64, extra, dtype=np.uint64)))
            drop = int(make.integers(0, max(1, size // 5 - extra + 1)))
            a = np.delete(a, make.choice(len(a), min(drop, len(a) - 1), replace=False))
            shared = len(np.intersect1d(a, b))
            if a.shape != b.shape and 100 * shared >= 80 * (len(a) + len(b) - shared):
                assert len(np.intersect1d(part_keys(a, 80), part_keys(b, 80))), size


def test_shingles_of_short_and_missing_texts():
    sets = list(shingle_sets(pa.array(["a b c", None, "A b\tC", "a b c d e f", "a b c d e a b c d e"]), 5))
    assert [len(s) for s in sets] == [1, 0, 1, 2, 5] and sets[0] == sets[2]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 199)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}, 199: 199, 200: 199}


def test_empty_table(documents):
    assert link_near_copies(documents([])).count() == 0
