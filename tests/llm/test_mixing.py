import random
from collections import Counter, defaultdict

import pytest

from telemetra.llm import mixing
from telemetra.llm.mixing import mix_documents, plan_mix


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, part string, n_chars long")


def targets_by_hand(sizes, weights, budget, repeats):
    """Share by weight, cap, and share the excess again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = budget * sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        free = [s for s in order if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if share[s] > repeats * sizes[s]}
        if not over:
            return fixed | share
        fixed |= over


@pytest.mark.parametrize("sources", [["a"], ["a", "b", None], ["", "B", "a", "é", "\U0001F600", None, "zz", "one"]])
def test_every_source_meets_its_target(spark, sources):
    pick = random.Random(len(sources))
    rows = [(i, pick.choice(sources[:1] * 4 + sources), "w\t" * pick.randint(0, 90), "x", 1) for i in range(700)]
    rows += [rows[0], rows[0], (None, sources[0], "a b", None, None), (9000, sources[-1], None, "x", 0)]
    got = plan_mix(table(spark, rows), (3, 1, 2), 1.5, 2).collect()
    again = plan_mix(table(spark, rows[::-1]), (3, 1, 2), 1.5, 2).collect()
    assert sorted(got, key=str) == sorted(again, key=str)
    source_of, sizes, taken = {r[0]: r[1] for r in rows}, defaultdict(int), defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        sizes[source_of[r.doc_id]] += r["size"]
        taken[source_of[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    target = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(target[source])
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 2


def test_documents_repeat_and_the_last_is_cut(spark):
    rows = [(i, "ab"[i % 2], f" doc{i} two\nthree  four", "kept", 99) for i in range(41)] + [(50, "a", None, "kept", 9)]
    planned = {r.doc_id: r for r in plan_mix(table(spark, rows), (1, 5)).collect()}
    mixed = mix_documents(table(spark, rows), (1, 5))
    assert mixed.columns == ["doc_id", "source", "text", "part", "n_chars"]
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
        assert r.text is None or rows[r.doc_id][2].startswith(r.text) and r.n_chars == len(r.text)
    assert {i: n for i, n in words.items() if n} == {i: r.taken for i, r in planned.items() if r.taken}
    assert 50 in words


def test_sources_are_interleaved_by_their_targets(spark):
    rows = [(i, "aab"[i % 3], "word " * 10, i, i, "kept") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, whole long, _size long, doc string")
    mixed = mix_documents(docs, (1, 3)).collect()
    assert all((r.whole, r._size, r.doc) == (r.doc_id, r.doc_id, "kept") for r in mixed)
    shares = [sum(r.source == "b" for r in mixed[at:at + 450]) / 450 for at in range(0, 4500, 450)]
    assert len(mixed) == 4500 and all(abs(share - 2000 / 4500) < 0.1 for share in shares)


def test_empty_and_wordless_tables(spark):
    assert plan_mix(table(spark, []), (1,)).count() == 0
    assert [r.taken for r in plan_mix(table(spark, [(1, "a", " ", None, 1)]), (1,)).collect()] == [0]


def test_texts_stay_in_place_unless_there_are_too_many_sources(spark, monkeypatch):
    rows = [(i, [None, "a", "b"][i % 3], "word " * (i % 7), "p", 5 * (i % 7)) for i in range(60)]
    sent = mix_documents(table(spark, rows), (3, 1, 2))
    assert "Exchange hashpartitioning" not in sent._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(mixing, "SENT_BYTES", 0)
    shuffled = mix_documents(table(spark, rows), (3, 1, 2))
    assert "Exchange hashpartitioning" in shuffled._jdf.queryExecution().executedPlan().toString()
    assert Counter(sent.collect()) == Counter(shuffled.collect())
