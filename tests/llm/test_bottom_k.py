import random

import pytest

from telemetra.llm import bottom_k
from telemetra.llm.bottom_k import group_near_copies, overlap_lists


def by_hand(rows, words, percent):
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
    return sorted((r[0], len(s), c, r[0] == c) for r, s, c in zip(rows, sets, label))


def edited(pick, words, share):
    return [pick.choice("qrst") + w if pick.random() < share else w for w in words]


@pytest.mark.parametrize("kept", [64, 256])
def test_matches_brute_force(documents, monkeypatch, kept):
    monkeypatch.setattr(bottom_k, "KEPT", kept)
    monkeypatch.setattr(bottom_k, "BLOCK", 4)
    bottom_k.least_common.cache_clear()
    pick = random.Random(kept)
    passage = pick.choices([f"p{i}" for i in range(40)], k=25)
    rows = []
    for _ in range(30):
        base = pick.choices([f"w{i}" for i in range(300)], k=pick.choice([1, 2, 3, 5, 9, 12, 30, 80, 200, 400]))
        base += passage if pick.random() < 0.4 else []
        for share in [0, 0, 0.01, 0.02, 0.02, 0.03, 0.03, 0.04][:pick.randint(1, 8)]:
            rows.append((len(rows) * 3 - 20, " ".join(edited(pick, base, share))))
    rows += [(900, None), (901, " \n"), (902, rows[0][1].upper() + "  "), (903, "")]
    pick.shuffle(rows)
    got = group_near_copies(documents(rows)).collect()
    bottom_k.least_common.cache_clear()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 3, 85)


def test_chains_of_copies_in_one_list(documents, monkeypatch):
    monkeypatch.setattr(bottom_k, "BLOCK", 5)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([f"v{j}" for j in range(2 * i)] + words[2 * i:])) for i in range(40)]
    got = group_near_copies(documents(rows)).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 3, 85)


def test_pages_of_one_template_are_not_looked_up(spark):
    """Pages that share two thirds of their values, and are no copies, meet in no list however many there are."""
    make = random.Random(1)
    template = [make.getrandbits(62) for _ in range(170)]
    pages = [(i, 400, sorted(template + [make.getrandbits(62) for _ in range(86)])) for i in range(500)]
    copies = [(1000 + i, 400, sorted(pages[0][2][:250] + [make.getrandbits(62) for _ in range(6)])) for i in range(3)]
    table = spark.createDataFrame(pages + copies, "node long, size long, kept array<long>")
    lists = overlap_lists(table, 85).collect()
    assert {r.node for r in lists} == {0, 1000, 1001, 1002}


def test_rows_without_id_and_repeated_ids(documents):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [(None, long), (None, None), (5, long), (5, "a b c"), (9, long + " x"), (9, "a b c d"), (7, "A  b\tc")]
    got = sorted((tuple(r) for r in group_near_copies(documents(rows)).collect()), key=str)
    assert got == sorted([(None, 98, None, True), (None, 0, None, True), (5, 98, 5, True), (5, 1, 5, True),
                          (9, 99, 5, False), (9, 2, 9, True), (7, 1, 5, False)], key=str)


def test_empty_table(documents):
    assert group_near_copies(documents([])).count() == 0
