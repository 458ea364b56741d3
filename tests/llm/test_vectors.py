"""Collision counting against all pairs, on made-up vectors in tight and loose groups."""

import numpy as np
import pytest

from adlake.llm import similar
from adlake.llm.vectors import join_vectors

SCHEMA = "vec_id long, embedding array<float>, item string"


def brute(rows):
    x = {}
    for k, (_, v, _) in enumerate(rows):
        if v and all(e is not None and np.isfinite(e) for e in v) and any(v):
            a = np.array(v, dtype=np.float32).astype(np.float64)
            x[k] = a / np.linalg.norm(a)
    links = {k: {j for j in x if j != k and len(x[j]) == len(x[k]) and x[j] @ x[k] >= 0.95} for k in x}
    out = []
    for k, (i, *_) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        low = min(ids) if ids else None
        out.append((i, len(links.get(k, ())), low, i == low))
    return out


@pytest.mark.parametrize("hot,block", [(50_000, 1000), (20, 9)])
def test_matches_all_pairs(spark, monkeypatch, hot, block):
    monkeypatch.setattr(similar, "HOT_ROWS", hot)
    monkeypatch.setattr(similar, "BLOCK_ITEMS", block)
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 1, 1, 2, 5, 60) * 12:
        base = rng.standard_normal(64)
        for _ in range(size):
            noise = rng.standard_normal(64) * rng.choice([0, 0.05, 0.15, 0.2])
            rows.append((len(rows), [float(e) for e in (base + noise) * 3], "x"))
    rows += [(5000, None, "x"), (5001, [], "x"), (5002, [0.0] * 64, None), (5003, [1.0, None], "x"), (5004, [float("nan")] * 64, "x"), (5005, [float("inf"), 1.0], "x")]
    rows += [(5006, [1.0, 2.0], "x"), (5007, [2.0, 4.0], "x"), (3, rows[3][1], "x"), (6000, [-0.0, 1e-30, 0.0], "x"), (6001, [0.0, 3.0, 0.0], "x")]
    got = join_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows)
    assert sum(r.n_links for r in got) >= 0.999 * sum(w[1] for w in want)
    wrong = set(map(tuple, got)) ^ set(want)
    assert len(wrong) <= 0.005 * len(rows), wrong


def test_empty_table(spark):
    assert join_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
