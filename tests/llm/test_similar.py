"""Keys that very many items share, and groups found without comparing all pairs."""

import sys

import numpy as np
from pyspark import cloudpickle

from adlake.llm import similar
from adlake.llm.words import mix

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # the workers can't import this module


class Nearby:
    """Made up for the test: integers at a distance of one are linked; all of them share their first key."""

    def sketch(self, values):
        x = values.to_numpy().astype(np.uint64)
        keys = np.stack([np.ones_like(x)] + [mix((x + np.uint64(k % 4)) // np.uint64(4) * np.uint64(16) + np.uint64(k)) for k in range(8)], axis=1)
        return np.arange(len(x)), keys, x.view(np.uint8).reshape(len(x), 8)

    def screen(self, lead, others):
        apart = np.abs(np.ascontiguousarray(others).view(np.int64).ravel() - np.ascontiguousarray(lead).view(np.int64))
        return apart <= 1, np.zeros(len(others), dtype=bool)

    def linked(self, values):
        x = values.to_numpy()
        return np.abs(x[:, None] - x) <= 1


def chains(spark):
    """400 chains of three numbers, far from each other, and the group that each number belongs to."""
    numbers = [1000 * c + k for c in range(400) for k in range(3)]
    return spark.createDataFrame([(n, n) for n in numbers], "item long, value long"), {n: n // 1000 * 1000 for n in numbers}


def test_unrelated_items_of_a_hot_key_stay_apart(spark, monkeypatch, scratch):
    rows, want = chains(spark)
    monkeypatch.setattr(similar, "HOT_ROWS", 100)
    candidates = []
    plain = similar._candidates
    monkeypatch.setattr(similar, "_candidates", lambda *args: candidates.append(plain(*args)) or candidates[0])
    found = similar.similar_items(rows, Nearby(), scratch).collect()
    assert {r.item: r.component for r in found} == want
    assert {r.item: r.links for r in found} == {n: 2 if n % 1000 == 1 else 1 for n in want}
    assert {r.item: r.component for r in candidates[0].collect()} == want


def test_groups_need_few_comparisons(spark, monkeypatch, scratch):
    """One dense group of 600 and 5 outliers, joined as candidates: blocks are compared with the outliers only."""
    monkeypatch.setattr(similar, "BLOCK_ITEMS", 20)

    class Dense(Nearby):
        def sketch(self, values):
            x = values.to_numpy()
            return np.arange(len(x)), np.ones((len(x), 1), dtype=np.uint64), x.view(np.uint8).reshape(len(x), 8)

        def screen(self, lead, others):
            return np.ones(len(others), dtype=bool), np.zeros(len(others), dtype=bool)

        def linked(self, values):
            x = values.to_numpy()
            return (x[:, None] < 1000) & (x < 1000) | (x[:, None] == x)

    numbers = [*range(600), *range(5000, 5005)]
    rows = spark.createDataFrame([(n, n) for n in numbers], "item long, value long")
    found = similar.similar_items(rows, Dense(), scratch, counts=False).collect()
    assert {r.item: r.component for r in found} == {n: 0 for n in range(600)}
    compared = sum(spark.read.parquet(f"{scratch}/{name}").count() for name in ("near", "far"))
    assert compared < 3500 < 605 * 31
