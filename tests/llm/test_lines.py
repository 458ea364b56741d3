import random

from adlake.llm.lines import drop_repeated_lines, without_repeated_lines

SCHEMA = "doc_id long, text string, lang string, n_chars long, row string, starts int"


def brute(docs):
    """Kept text of each distinct (id, text), from all windows in order."""
    rows = {(i, t) for i, t, *_ in docs}
    seen, out = {}, {}
    places = []
    for i, t in rows:
        lines = (t or "").split("\n") if t else []
        for p in range(len(lines) - 2):
            w = tuple(x if x.strip(" ") else None for x in lines[p : p + 3])
            if any(w):
                places.append((w, (i is not None, i or 0), hash_of(t), p, (i, t)))
    for w, i, h, p, doc in places:
        if w not in seen or (i, h, p) < seen[w]:
            seen[w] = (i, h, p)
    gone = {}
    for w, i, h, p, doc in places:
        if (i, h, p) != seen[w]:
            gone.setdefault(doc, set()).update(range(p, p + 3))
    for i, t in rows:
        if (i, t) in gone:
            out[i, t] = "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i, t])
        else:
            out[i, t] = t
    return out


HASHES = {}


def hash_of(text):
    return HASHES[text]


def test_matches_brute_force(spark):
    rng = random.Random(7)
    docs = []
    for i in range(120):
        lines = [rng.choice(["", "  ", "a", "b", "c", "dé", "x y"]) if rng.random() < 0.5 else f"line {rng.randrange(40)}" for _ in range(rng.randrange(0, 14))]
        docs.append((rng.randrange(60), "\n".join(lines), "en", 1, "clash", 3))
    docs += [(None, "line 1\nline 2\nline 3\nline 4", "en", 0, None, None), (5, None, None, None, None, None), (6, "", "en", 0, "r", 1)]
    docs += [(200, "A\nA\nA\nA\nA", "en", 1, "", 1), docs[0], docs[0], (300, "\n\n\n\n", "en", 4, "", 1)]
    df = spark.createDataFrame(docs, SCHEMA)
    HASHES.update({r[0]: r[1] for r in df.selectExpr("text", "xxhash64(text)").collect()})
    want = brute(docs)
    got = drop_repeated_lines(df).collect()
    assert len(got) == len(docs)
    for r in got:
        assert r.text == want[r.row.doc_id, r.row.text]
        before = len(r.row.text.split("\n")) if r.row.text else 0
        assert r.n_lines == before
        left = before - r.n_removed
        assert left == 0 or r.n_removed == 0 or len(r.text.split("\n")) == left
    assert {r.text for r in got if r.row.doc_id == 200} == {"A"}


def test_every_distinct_line_stays(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    lines = lambda d, c: {r[0] for r in d.selectExpr(f"explode(split({c}, '\n'))").distinct().collect()}
    assert lines(df, "text") - {""} == lines(drop_repeated_lines(df), "text") - {""}


def test_empty_table_and_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).count() == 0
    long = "\n".join(str(i % 5000) for i in range(200_000))
    (r,) = drop_repeated_lines(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()
    assert r.n_removed == 195_000 and r.text == "\n".join(map(str, range(5000)))


def test_stage_keeps_columns_and_drops_emptied_documents(spark):
    same = "one line\nand two\nand three"
    rows = [(1, same, "en", "s", len(same)), (2, same, "en", "s", len(same)), (3, same + "\nown line", "en", "s", 1), (4, "", "en", "s", 0), (5, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    out = without_repeated_lines(df)
    assert out.columns == df.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {1: (same, len(same)), 3: ("own line", 8), 4: ("", 0), 5: (None, None)}
