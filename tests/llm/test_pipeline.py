"""The whole pipeline on made-up documents: what each stage removes, and what odd rows become."""

import os
import random

from adlake.llm.storage import written

import corpus_pipeline


def test_each_stage_does_its_work(spark, scratch, monkeypatch):
    rng = random.Random(8)
    words = lambda n, end="": ["".join(rng.choice("abcdefghijkl") for _ in range(6)) + end for _ in range(n)]
    lines = lambda w: "\n".join(" ".join(w[i : i + 10]) for i in range(0, len(w), 10))
    good = {i: words(120) for i in range(300)}
    junk = {i: words(120, "!!") for i in range(1000, 1100)}
    near, passage, item = list(good[0]), words(40), words(20)
    near[60] = "changed"
    extra = {2000: near, 2001: good[1], 2002: words(100) + passage, 2003: words(100) + passage, 2004: words(70) + item + words(30), 2005: good[2]}
    one_line = {0, 2000, 2, 2005}  # line deduplication leaves these copies to the next stage
    docs = [(i, " ".join(w) if i in one_line else lines(w), "x") for i, w in (good | junk | extra).items()]
    docs += [(3000, None, None), (3001, "", "x"), (None, lines(words(100)), "x"), docs[5], docs[5]]
    labels = [(i, int(i < 1000)) for i in [*good, *junk]]
    tables = {
        "documents": (docs, "doc_id long, text string, item string"),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, " ".join(item)), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    stages = []
    monkeypatch.setattr(corpus_pipeline, "written", lambda df, work, name: stages.append(written(df, work, name)) or stages[-1])
    packed = corpus_pipeline.run(spark, scratch)
    assert all(s.columns == ["doc_id", "text", "item"] for s in stages[:-1])
    quality, passages, distinct, clean = ([(r.doc_id, r.text) for r in s.collect()] for s in stages[:-1])
    ids = lambda rows: {i for i, _ in rows}
    textless = {3000, 3001}

    assert ids(quality) - textless == {*good, *extra, None}  # junk goes; a text without words has the average score
    assert ids(passages) == ids(quality) - {2001}  # a copy has no lines left
    shared = lines(passage)
    assert shared in dict(passages)[2002] and shared not in dict(passages)[2003]
    assert ids(distinct) - textless == ids(passages) - textless - {2000, 2005}
    assert len(distinct) == len(ids(distinct)) and len(ids(distinct) & textless) <= 1
    assert ids(clean) == ids(distinct) - {2004}
    assert {r.doc_id for r in packed.collect()} == ids(clean)
