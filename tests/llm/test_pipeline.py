import random

import corpus_pipeline


def test_stages_apply_in_order(spark, tmp_path):
    """The insults, the copies and the key are made up for this test."""
    pick = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in "nrst"]
    rows, labels = [], []
    for i in range(400):
        text = pick.choices(words, k=120)
        toxic = i % 4 == 0
        if toxic:
            for _ in range(12):
                text[pick.randrange(120)] = "zzinsult"
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 1))
        labels.append((i, 1, int(toxic)))
    rows += [(1001, rows[1][1] + " end", "en", "s1", 1), (1002, "password=0a1b2c3d4e5f60718293 here", None, None, None),
             (1003, None, None, None, None), (1004, "", "en", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, str(tmp_path))
        if name != "encoding":
            assert after.schema.simpleString() == docs.schema.simpleString()
        docs = after.checkpoint()
        seen[name] = {r.doc_id: r for r in docs.collect()}
    clean = {r[0] for r in rows if r[0] > 400 or r[0] % 4}
    assert set(seen["toxicity"]) == clean
    assert set(seen["near copies"]) == clean - {1001}
    assert seen["secrets"][1002].text == "password=[SECRET] here"
    assert {1003, 1004} <= set(seen["mixing"]) and seen["encoding"][1003].ids == []
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.ids for r in result.collect()} == {i: r.ids for i, r in seen["encoding"].items()}
