import random

from pyspark.sql import functions as F

from telemetra.llm.fingerprints import edited_paragraphs, likeness, with_fingerprint

PAIRS = [
    ("a\nb\n\nc", "a\nb\n\nc", []), ("a\nb\n\nc", "a\nX\n\nc", [(0, 1)]), ("a\nb\n\nc", "a\nb\n\nc\nd", [(1, 1)]),
    ("a", "a\n\nb", [(1, 0)]), ("", None, []), ("", "\n", [(0, 1)]), (" ", "", [(0, 0)]), ("a\n\n\nb", "a\n\nb", [(1, 0), (1, 1)]),
]


def test_differing_branches_locate_edits(spark):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b, _) in enumerate(PAIRS)], "i int, text string, other string")
    rows = with_fingerprint(with_fingerprint(rows), "other", "changed")
    got = rows.orderBy("i").select(
        "*", edited_paragraphs(F.col("fingerprint"), F.col("changed")).alias("edits"),
        likeness(F.col("fingerprint"), F.col("changed")).alias("near")).collect()
    for (a, b, edits), r in zip(PAIRS, got):
        assert [tuple(e) for e in r.edits] == edits
        assert (r.near == 1) == (not edits) == (r.fingerprint == r.changed)


def test_likeness_follows_the_shared_part(spark):
    pick = random.Random(4)
    text = "".join(pick.choices("abcdefgh \n\U0001F600", k=30_000))
    cuts = [0.0, 0.25, 0.5, 0.75, 1.0]
    rows = [(c, text, text[:int(len(text) * c)] + "".join(pick.choices("ijkl \n", k=int(len(text) * (1 - c)))))
            for c in cuts]
    rows = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "c double, text string, other string")),
                            "other", "changed")
    for r in rows.select("c", likeness(F.col("fingerprint"), F.col("changed")).alias("near")).collect():
        assert abs(r.near - r.c) < 0.03


def test_empty_table_keeps_its_columns(documents):
    assert with_fingerprint(documents([])).columns == ["doc_id", "text", "first", "fingerprint"]
    assert with_fingerprint(documents([])).count() == 0
