import os
import random
from collections import Counter, defaultdict
from zlib import crc32

from adlake.llm.packing import token_ids
from adlake.llm.shards import balanced_shards, shard_documents

SCHEMA = "doc_id long, text string, shard string, size int"


def check(rows, docs, shards):
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in rows) == sorted(
        (d[0] if d[0] is not None else -1, len((d[1] or "").encode()) + 1, crc32((d[1] or "").encode())) for d in docs
    )
    slots = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_levels_bytes_and_rows_and_keeps_copies_together(spark):
    docs = [(i, f"text {i % 1500} " + "é word" * (i % 1500 * 7 % 90), "x", 1) for i in range(4000)]
    rows = shard_documents(spark.createDataFrame(docs, SCHEMA), 8).collect()
    check(rows, docs, 8)
    size, count, homes = Counter(), Counter(), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        count[r.shard] += 1
        homes[r.text_crc32, r.size].add(r.shard)
    assert max(size.values()) < 1.01 * min(size.values()) and max(count.values()) < 1.05 * min(count.values())
    assert all(len(h) == 1 for h in homes.values())


def test_levels_tokens_of_texts_without_spaces(spark, tmp_path):
    rng = random.Random(3)
    size = lambda: rng.randrange(2000, 6000)
    docs = [(i, "".join(rng.choices("abcdefgh0123456789", k=size())) if rng.random() < 0.5 else "-" * size(), "x", 1) for i in range(800)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = Counter()
    for r in balanced_shards(spark, str(tmp_path)).collect():
        tokens[r.shard] += len(token_ids(docs[r.doc_id][1], os.environ["TOKENIZER_DIR"]))
    assert max(tokens.values()) < 1.1 * min(tokens.values())


def test_cuts_a_group_that_holds_a_third_of_all_rows(spark):
    docs = [(i, "the same text" if i % 3 == 0 else f"own text {i:06}", None, None) for i in range(6000)]
    rows = shard_documents(spark.createDataFrame(docs, SCHEMA), 16).collect()
    check(rows, docs, 16)
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) < 1.03 * min(size.values())


def test_odd_rows_and_empty_table(spark):
    docs = [(None, None, None, None), (1, "", None, 2), (1, "", None, 2), (2, None, "a", 1), (3, "long " * 100_000, "b", 1), (3, "x", "b", 1)]
    check(shard_documents(spark.createDataFrame(docs, SCHEMA)).collect(), docs, 16)
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
