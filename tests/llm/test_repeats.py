import random

from telemetra.llm.repeats import remove_repeated_passages


def by_hand(rows, width):
    """Every window compared with every other, for (doc_id, text) rows."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    starts = {}
    for i, words in split:
        for k in range(len(words) - width + 1):
            if i is not None:
                key = tuple(words[k:k + width])
                starts[key] = min(i, starts.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - width + 1):
            if i is not None and starts[tuple(words[k:k + width])] < i:
                gone.update(range(k, k + width))
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), left))
    return sorted(out, key=str)


def test_matches_brute_force_on_shared_passages(documents):
    pick = random.Random(5)
    passages = [" ".join(pick.choices("abcdefgh", k=pick.randint(8, 60))) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [" ".join(pick.choices("abcdefghijklmnop", k=pick.randint(0, 30)))]
        parts += [pick.choice(passages) for _ in range(pick.randint(0, 3))]
        parts.append(" ".join(pick.choices("xyz", k=pick.randint(0, 12))))
        rows.append((i, pick.choice(["\n", "\t ", " "]).join(parts)))
    rows += [(70, rows[3][1]), (71, rows[3][1]), (71, rows[5][1]), (71, rows[3][1]),
             (None, rows[3][1]), (72, None), (73, ""), (74, "é ö " * 40), (-1, "é ö " * 30)]
    for width in (5, 12):
        got = remove_repeated_passages(documents(rows), width).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == by_hand(rows, width)


def test_repetitive_texts_that_differ_in_the_middle_keep_what_is_new(documents):
    rows = []
    for i in range(0, 120, 3):
        same = [f"again{i}"] * 60
        rows += [(i, " ".join([*same, f"old{i}", *same])), (i + 1, " ".join([*same, f"new{i}", *same])),
                 (i + 2, " ".join([*same[:25], f"new{i}", *same[:25], "end"]))]
    got = remove_repeated_passages(documents(rows), 30).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got), key=str) == by_hand(rows, 30)


def test_intervals_are_maximal_and_an_empty_table_gives_no_rows(documents):
    text = " ".join(f"w{i}" for i in range(30))
    got = {r.doc_id: r for r in remove_repeated_passages(
        documents([(1, text), (2, f"new {text} end")]), 10).collect()}
    assert [(r.first, r.end) for r in got[2].removed] == [(1, 31)] and got[2].kept == "new end"
    assert got[1].removed == []
    assert remove_repeated_passages(documents([]), 10).count() == 0
