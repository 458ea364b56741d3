"""Token alignment against a brute-force version that uses the slower tokenizer library."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import tokenizers

from adlake.llm import alignment

SCHEMA = "doc_id long, text string, pairs string, row int"
ALPHABET = ["the ", "of", "tion", "  ", "\n", "é", "日本", "😀", "<s>", "<|endoftext|>", "ab", "1234", "\x00", "ñ", "...", "'s", " \t", "ﬁ", "<0x41>"]


def byte_of():
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def brute(text):
    """Groups of ids that end at the same byte."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second, letters = alignment.piece_tokenizer(folder), byte_of()
    for text in text:
        whole = (" " + text).encode() if text else b""
        sides = [], []
        if text:
            for i in first.encode(" " + text, add_special_tokens=False).ids:
                sides[0].append((i, bytes(letters[c] for c in first.id_to_token(i))))
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                sides[1].append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        groups = []
        if all(b"".join(b for _, b in side) == whole for side in sides) and text:
            ends = []
            for side in sides:
                at, own = 0, []
                for i, b in side:
                    at += len(b)
                    own.append((i, at))
                ends.append(own)
            cuts = sorted({e for _, e in ends[0]} & {e for _, e in ends[1]})
            groups = [tuple([i for i, e in own if lo < e <= hi] for own in ends) for lo, hi in zip([0, *cuts], cuts)]
        yield groups


def expected(docs):
    every = list(brute(d[1] for d in docs))
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in every]
    count, best = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    for d, groups, own in zip(docs, every, links):
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        n_best = sum(n for p, n in own.items() if count[p] == best[p[0]])
        yield (d[0], sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(own.values()), shown, n_best,
               sum(n * count[p] for p, n in own.items()))


@pytest.mark.parametrize("frequent, ends, large", [(500_000, 1 << 16, 256), (40, 7, 2)])
def test_same_as_brute_force(spark, monkeypatch, frequent, ends, large):
    """Also with few pairs sent to all tasks; pieces and large groups are tried in `_align` itself."""
    rng = random.Random(frequent)
    docs = [(i, "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(40))), "x", 1) for i in range(150)]
    docs += [docs[3], docs[3], (3, "another", "", 0), (500, None, None, None), (501, "", "", 0), (502, "a▁b", "", 0), (503, "日" * 3000, "", 0)]
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    folder = os.environ["TOKENIZER_DIR"]
    got = alignment.align_documents(spark.createDataFrame(docs, SCHEMA), folder)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    want = sorted(expected(docs))
    assert sorted(map(tuple, got.collect())) == want
    monkeypatch.setattr(alignment, "PIECE_ENDS", ends)
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    columns = [c.to_pylist() for c in alignment._align([d[1] for d in docs], folder, True)]
    assert sorted(zip([d[0] for d in docs], *columns[:5])) == sorted((*r[:5], sha256(r[5].encode()).hexdigest() if r[5] else "") for r in want)


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], SCHEMA), os.environ["TOKENIZER_DIR"]).count() == 0
