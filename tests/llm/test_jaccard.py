"""The similarity join against brute force, on made-up texts with exact and near copies."""

import random
from collections import Counter

import pytest

from adlake.llm import similar
from adlake.llm.jaccard import Shingles, join_documents, one_of_each_group

SCHEMA = "doc_id long, text string, item string, times int"


def made_up():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 9)))
    docs = []
    for g in range(40):
        base = [word() for _ in range(rng.choice([3, 5, 30, 80, 400]))]
        for _ in range(rng.choice([1, 1, 2, 3, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4]) * len(base) // 100 if len(base) > 50 else rng.randrange(2)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((len(docs), " ".join(copy), "x", 1))
    rng.shuffle(docs)
    return docs + [(900, "", "", 1), (901, None, None, None), (902, " \n", "", 1), docs[0], docs[0], (None, docs[1][1], "", 1), (5, "same id", "", 1), (5, "same id", "", 1), (5, "another text", "", 1)]


def grams(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(docs):
    """Per text: number of linked texts and all texts of its group."""
    texts = sorted({t or "" for _, t, *_ in docs})
    sets = {t: grams(t) for t in texts}
    near = {t: {u for u in texts if u != t and sets[t] & sets[u] and len(sets[t] & sets[u]) * 5 >= 4 * len(sets[t] | sets[u])} for t in texts}
    group = {}
    for t in texts:
        if t not in group:
            seen, todo = {t}, [t]
            while todo:
                new = near[todo.pop()] - seen
                seen |= new
                todo += new
            group.update((u, frozenset(seen)) for u in seen)
    return {t: len(near[t]) for t in texts}, group


@pytest.mark.parametrize("hot,block", [(50_000, 1000), (8, 7)])
def test_finds_every_link(spark, monkeypatch, hot, block):
    monkeypatch.setattr(similar, "HOT_ROWS", hot)
    monkeypatch.setattr(similar, "BLOCK_ITEMS", block)
    docs = made_up()
    links, group = brute(docs)
    rows = join_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert len(rows) == len(docs)
    text_of = {}
    for i, t, *_ in docs:
        text_of.setdefault(i, set()).add(t or "")
    copies = Counter(t or "" for _, t, *_ in docs)
    ids = lambda texts: {i for i, t, *_ in docs if (t or "") in texts and i is not None}
    by = Counter()
    for t in {t or "" for _, t, *_ in docs}:
        for i, u, *_ in docs:
            if (u or "") == t:
                by[i, copies[t], links[t], min(ids({t})), min(ids(group[t]))] += 1
    assert Counter((r.doc_id, r.copies, r.n_links, r.class_id, r.group_id) for r in rows) == by


@pytest.mark.parametrize("hot,block", [(50_000, 1000), (8, 7)])
def test_keeps_one_document_of_each_group(spark, monkeypatch, hot, block):
    monkeypatch.setattr(similar, "HOT_ROWS", hot)
    monkeypatch.setattr(similar, "BLOCK_ITEMS", block)
    monkeypatch.setattr(similar, "COMMON_ITEMS", 2)
    docs = made_up()
    _, group = brute(docs)
    df = spark.createDataFrame(docs, SCHEMA)
    out = one_of_each_group(df)
    kept = out.collect()
    assert out.columns == df.columns and len(kept) == len(set(group.values()))
    assert {group[r.text or ""] for r in kept} == set(group.values())


def test_empty_table(spark):
    assert join_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_posterior_bounds():
    s = Shingles()
    assert s.loose == pytest.approx(0.6) and s.needs[0][1] < 15 < s.needs[-1][1] < 75 and 100 < s.sure <= 125
