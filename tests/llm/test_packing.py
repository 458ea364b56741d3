import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlake.llm.packing import cut, pack, pack_documents


def test_pack_fills_sequences_without_overlap():
    rng = np.random.default_rng(3)
    lengths = np.concatenate([rng.integers(1, 2049, 300), rng.integers(1, 200, 3000), [2048, 2048, 1]])
    sequence, offset = pack(lengths)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own[0]] == 0 and (offset[own][1:] == (offset[own] + lengths[own])[:-1]).all()
        assert lengths[own].sum() <= 2048
    assert sequence.max() + 1 <= -(-lengths.sum() // 2048) + 1
    assert len(pack(np.zeros(0, dtype=np.int64))[0]) == 0


def test_cut():
    assert cut(2048) == [(0, 2048)] and cut(1) == [(0, 1)]
    assert cut(4100) == [(0, 4), (4, 2052), (2052, 4100)]


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_pieces_match_the_reference_tokenizer(spark, rows):
    folder = os.environ["TOKENIZER_DIR"]
    # Made-up texts, some with odd characters and a special token's name.
    texts = ["", None, "Hello  world's\n\n end ", "a<|endoftext|>b  <|endoftext|>", "é ñ 漢字 🎉 \u0000 \r\n\t x", "word " * 5000, "Hello  world's\n\n end "]
    docs = [(i if i != 2 else None, t, 7) for i, t in enumerate(texts)] if rows == "odd" else []
    df = spark.createDataFrame(docs, "doc_id long, text string, length int")
    out = pack_documents(df, folder).collect()
    known = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = []
    for i, t, _ in docs:
        ids = np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want += [(i, k, lo, hi - lo, crc32(ids[lo:hi].tobytes())) for k, (lo, hi) in enumerate(cut(len(ids)))]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((tuple(r)[:5] for r in out), key=key) == sorted(want, key=key)
