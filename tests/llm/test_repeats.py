"""Repeated passages and substrings against brute force, on made-up texts with copies and shared parts."""

import random
from collections import defaultdict

import pytest

from adlake.llm import runs
from adlake.llm.passages import drop_repeated_passages
from adlake.llm.substrings import drop_repeated_substrings

SCHEMA = "doc_id long, text string, digest string, doc int"


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    fresh = lambda n: [word() for _ in range(n)]
    shared = [fresh(rng.choice([49, 50, 51, 60, 130])) for _ in range(12)]
    docs = []
    for i in range(160):
        text = []
        for _ in range(rng.randrange(0, 5)):
            text += fresh(rng.randrange(0, 80)) if rng.random() < 0.6 else rng.choice(shared)
        docs.append((rng.randrange(130), rng.choice([" ", "\n", "  "]).join(text), "x", 1))
    long = fresh(300)
    for i in range(25):
        copy = list(long)
        copy[rng.randrange(300)] = word()
        docs.append((200 + i, " ".join(copy), None, None))
    docs += [docs[3], docs[3], docs[-1], (None, docs[5][1], "", 0), (None, None, "", 0), (7, "", "", 0), (8, None, None, None)]
    docs += [(300, "on " * 400, "", 0), (301, "on " * 120 + "off", "", 0), (302, "a b c " * 300 + "end", "", 0), (303, "\t \n", "", 0)]
    return docs


def brute_words(docs):
    last = 1 << 63
    first = {}
    for i, t, *_ in docs:
        w = (t or "").encode().split()
        for p in range(len(w) - 49):
            k = tuple(w[p : p + 50])
            first[k] = min(first.get(k, last), last if i is None else i)
    for i, t, *_ in docs:
        w = (t or "").encode().split()
        gone = set()
        for p in range(len(w) - 49):
            if first[tuple(w[p : p + 50])] < (last if i is None else i):
                gone.update(range(p, p + 50))
        yield i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


def brute_bytes(docs):
    count = defaultdict(int)
    for _, t, *_ in docs:
        b = (t or "").encode()
        for p in range(len(b) - 399):
            count[b[p : p + 400]] += 1
    for i, t, *_ in docs:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for p in range(len(b) - 399):
            if count[b[p : p + 400]] > 1:
                gone[p : p + 400] = b"\x01" * 400
        spans = sum(1 for p in range(len(b)) if gone[p] and (p == 0 or not gone[p - 1]))
        yield i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)


key = lambda r: tuple((x is not None, x) for x in r)


@pytest.mark.parametrize("hot", [50_000, 3])
def test_both_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(runs, "HOT_RUNS", hot)
    docs = made_up(hot)
    df = spark.createDataFrame(docs, SCHEMA)
    got = drop_repeated_passages(df).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, got), key=key) == sorted(brute_words(docs), key=key)
    got = drop_repeated_substrings(df).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert sorted(((*r[:4], bytes(r[4])) for r in got), key=key) == sorted(brute_bytes(docs), key=key)


def test_segments_cut_no_window(monkeypatch):
    """Runs of short segments cover the same windows as those of one long segment."""
    import numpy as np
    from adlake.llm.passages import _words

    kind = runs.Windows(_words, 50, 5)
    values = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    bounds = np.array([0, 10, 10, 2000, 2049, 2099, 5000])
    whole = {(a + k, m) for _, at, n, mins, _ in runs.find_runs(values, bounds, kind) for a, c, m in zip(at, n, mins) for k in range(c)}
    monkeypatch.setattr(runs, "SEGMENT_TOKENS", 300)
    cut = {(a + k, m) for _, at, n, mins, _ in runs.find_runs(values, bounds, kind) for a, c, m in zip(at, n, mins) for k in range(c)}
    assert whole == cut and len(whole) == 1941 + 1 + 2852


def test_copies_go_whole_however_batches_are_formed(spark):
    """Texts are read twice, with other columns, so small batches end at different documents."""
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghijklmnop") + rng.choice("qrstuvwxyz") for _ in range(330)) for _ in range(3000)]
    docs = [(i, t, "x", 1) for i, t in enumerate(texts + texts)]
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1000000")
    try:
        df = spark.createDataFrame(docs, SCHEMA).coalesce(1)
        left = drop_repeated_substrings(df).filter("n_removed < n_bytes").count()
        removed = {r.doc_id: r.n_removed for r in drop_repeated_passages(df).select("doc_id", "n_removed").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", before)
    assert left == 0
    assert removed == {i: 330 * (i >= 3000) for i in range(6000)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_passages(empty).count() == 0 and drop_repeated_substrings(empty).count() == 0


def peak_mb(work):
    import tracemalloc

    tracemalloc.start()
    for _ in work:
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak / (1 << 20)


def test_memory_does_not_follow_the_batch_or_a_hot_bucket():
    """A batch of 64 MB is worked on in segments, and the largest bucket that is compared stays small."""
    import numpy as np
    import pyarrow as pa
    from adlake.llm import substrings

    kind = runs.Windows(substrings._bytes, 400, 16)
    rng = np.random.default_rng(3)
    data = rng.integers(97, 123, 64 << 20, dtype=np.uint8)
    bounds = np.append(np.arange(0, len(data), 20_000), len(data))
    assert peak_mb(runs.find_runs(*kind.tokens(data, bounds)[:2], kind)) < 80

    packed = pa.array([rng.integers(97, 123, 783, dtype=np.uint8).tobytes() for _ in range(runs.HOT_RUNS)], pa.binary())
    ids = np.arange(len(packed))
    one = pa.RecordBatch.from_arrays([pa.array(ids * 0), pa.array(ids), pa.array(ids), packed], names=["minimiser", "fingerprint", "doc", "packed"])
    assert peak_mb(runs._compare(kind, substrings._repeated)([one])) < 300
