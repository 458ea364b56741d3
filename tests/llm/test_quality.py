import random

from pyspark.sql import functions as F

from adlake.llm.quality import quality_score, train


def test_learns_to_tell_made_up_junk(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(5))
    text = lambda good: " ".join(word() + ("" if good else "!!") for _ in range(60))
    docs = [(i, text(i % 4 > 0), "x") for i in range(600)]
    odd = [(None, None, "x"), (9001, "", None), (9002, None, "x"), (5, docs[5][1], "x")]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(1, None), (None, 1)], "doc_id long, label int")
    rows = df.select("doc_id", quality_score(df, train(df, labels)).alias("p")).collect()
    assert len(rows) == 604 and all(0 <= r.p <= 1 for r in rows)
    assert all((r.p >= 0.5) == (r.doc_id % 4 > 0) for r in rows if r.doc_id is not None and 400 <= r.doc_id < 600)
    none = train(df, labels.limit(0))
    assert df.limit(3).select(quality_score(df, none).alias("p")).filter(F.col("p") != 0.5).count() == 0
