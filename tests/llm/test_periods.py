"""Periodic runs against a brute-force search, on made-up texts that repeat themselves."""

import random

from adlake.llm import periods

SCHEMA = "doc_id long, text string, runs string, kept int"


def brute(words):
    """For each period the longest stretches; the smallest period of equal ones counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    runs = sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed):
    rng = random.Random(seed)
    for k in range(600):
        words = [rng.choice(["é", "b", "cc", *map(str, range(k % 30))]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            i, period = rng.randrange(len(words) + 1), rng.randrange(1, 15)
            words[i:i] = words[i : i + period] * rng.randrange(2, 6)
        yield k, rng.choice([" ", "\n", " \t "]).join(words), "x", 1


def test_same_as_brute_force(spark, monkeypatch):
    docs = [*made_up(1), (7, "x " * 40, "", 0), (7, "x " * 40, "", 0), (8, None, None, None), (9, "", "", 0), (10, " \n ", "", 0), (None, "x " * 12, "", 0)]
    got = periods.find_runs(spark.createDataFrame(docs, SCHEMA)).collect()
    key = lambda r: (r[0] is None, r)
    want = [(d[0], len((d[1] or "").split()), *brute((d[1] or "").split())) for d in docs]
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept) for r in got), key=key) == sorted(want, key=key)
    assert sum(len(r.runs) for r in got) > 400


def test_very_long_texts_and_short_chunks(monkeypatch):
    import pyarrow as pa

    texts = ["x " * 300_000, " ".join(map(str, range(100_000))) + " " + " ".join(map(str, range(100_000))), "a b c d e f g " * 3, "end"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array(texts)], names=["doc_id", "text"])
    for size in (periods.CHUNK_BYTES, 1):
        monkeypatch.setattr(periods, "CHUNK_BYTES", size)
        out = [r for b in periods._find([batch]) for r in b.to_pylist()]
        assert [[tuple(x.values()) for x in r["runs"]] for r in out] == [[(0, 300_000, 1)], [(0, 200_000, 100_000)], [(0, 21, 7)], []]
        assert [r["kept"] for r in out] == ["x", " ".join(map(str, range(100_000))), "a b c d e f g", "end"]


def test_report(spark):
    from hashlib import sha256

    digest = lambda s: sha256(s.encode()).hexdigest()
    docs = [(1, "a b " * 7 + "z " + "c " * 14, "", 0), (2, "no run", "", 0)]
    got = {r[0]: tuple(r) for r in periods.summarised_runs(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got[1] == (1, 2, 0, 14, 2, 7000, digest("0,14,2\n15,14,1\n"), digest("a b z c"))
    assert got[2] == (2, 0, None, None, None, None, digest(""), digest("no run"))


def test_no_documents(spark):
    assert periods.summarised_runs(spark.createDataFrame([], SCHEMA)).count() == 0
