import random
from collections import Counter

import pytest

from adlake.llm import contamination
from adlake.llm.contamination import contained_items, without_items


def grams(text, width=5):
    w = (text or "").split()
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)}


def contains(text, item):
    """At least 0.8 of the item's runs of five words, or of all its words if it has fewer."""
    width = min(5, len((item or "").split()))
    return width > 0 and len(grams(item, width) & grams(text, width)) >= 0.8 * len(grams(item, width))


def test_case_and_punctuation_do_not_hide_an_item(spark):
    item = "Which river flows through Zürich, and where does it end?"
    docs = [(1, f"Before. {item.upper()} After."), (2, "so “which river” flows through zürich and - where - does it end"), (3, "Which river flows elsewhere?")]
    df, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(map(tuple, contained_items(df, tests).collect())) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert [r.doc_id for r in without_items(df, tests).collect()] == [3]


@pytest.mark.parametrize("block", [8 << 20, 5000])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([1, 2, 4, 5, 9, 20, 60])))) for i in range(40)] + [(90, ""), (91, None), (None, "an item without id but with words")]
    docs = []
    for i in range(150):
        part = (rng.choice(items)[1] or "").split()
        if part and rng.random() < 0.4:
            part[rng.randrange(len(part))] = "edited"
        docs.append((i, " ".join(words(rng.choice([0, 3, 200, 5000])) + part + words(rng.choice([0, 50])))))
    docs += [(500, None), (501, ""), docs[0], (None, items[-1][1])]
    df, tests = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: tuple((x is not None, x) for x in r)
    got = [(r.doc_id, r.item_id) for r in contained_items(df, tests).collect()]
    want = [(i, j) for i, t in docs for j, u in items if contains(t, u)]
    assert sorted(got, key=key) == sorted(want, key=key) and len(want) > 50
    clean = [(i, t) for i, t in docs if not any(contains(t, u) for _, u in items)]
    assert Counter(map(tuple, without_items(df, tests).collect())) == Counter(clean)
    assert contained_items(df, tests.limit(0)).count() == 0 and without_items(df, tests.limit(0)).count() == len(docs)


def test_short_items_in_long_documents_and_no_documents(spark):
    docs = [(1, "word " * 5000 + "forty-two! " + "word " * 5000, 0), (2, "forty", 0), (3, "two forty", 0), (3, "(Forty two)", 0), (4, None, 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([(7, "Forty two"), (8, "forty two"), (9, "forty")], "item_id long, text string")
    found = contained_items(df, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (1, 8), (1, 9), (2, 9), (3, 7), (3, 8), (3, 9), (3, 9)]
    assert without_items(df, tests).collect() == [(4, None, 0)]
    assert contained_items(df.limit(0), tests).count() == 0 == without_items(df.limit(0), tests).count()
