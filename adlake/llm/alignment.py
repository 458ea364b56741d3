"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same bytes of a text."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from adlake.llm.packing import tokenizer
from adlake.llm.storage import written
from adlake.session import run_dir
from adlake.sources.tables import read_table

CHUNK_BYTES = 1 << 20
PIECE_ENDS = 1 << 16
LARGE_GROUP = 256
FREQUENT_PAIRS = 500_000
ID_BITS = 17
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups {groups}, "
    "pairs array<bigint>, links array<bigint>"
)


@cache
def piece_tokenizer(folder: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


@cache
def token_bytes(folder: str) -> tuple[list[bytes], list[bytes]]:
    """The bytes of each token of both vocabularies."""
    first, second = tokenizer(folder), piece_tokenizer(folder)
    pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    return (
        [first.decode_single_token_bytes(i) for i in range(first.n_vocab)],
        [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
    )


@cache
def token_lengths(folder: str) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(b) for b in side]) for side in token_bytes(folder))


def diagonal(a: np.ndarray, b: np.ndarray, d: int) -> tuple[int, int]:
    """How many of the first `d` merged ends are from `a` and from `b`; of equal ends that of `a` comes first."""
    lo, hi = max(0, d - len(b)), min(d, len(a))
    while lo < hi:
        mid = (lo + hi) // 2
        if a[mid] <= b[d - 1 - mid]:
            lo = mid + 1
        else:
            hi = mid
    return lo, d - lo


def _overlaps(a: np.ndarray, b: np.ndarray, start: tuple[int, int], stop: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The token of `a` and that of `b` before each merged end of a piece; equal ends count once."""
    (i, j), own_a, own_b = start, a[start[0] : stop[0]], b[start[1] : stop[1]]
    b_before, a_before = np.searchsorted(own_b, own_a), np.searchsorted(own_a, own_b, "right")
    at_a, at_b = np.arange(len(own_a)), np.arange(len(own_b))
    first, second = np.empty((2, len(own_a) + len(own_b)), dtype=np.int64)
    first[at_a + b_before], second[at_a + b_before] = i + at_a, j + b_before
    first[at_b + a_before], second[at_b + a_before] = i + a_before, j + at_b
    keep = np.ones(len(first), dtype=bool)
    last_a = i + a_before - 1
    keep[at_b + a_before] = (last_a < 0) | (a[last_a] != own_b)
    return first[keep], second[keep]


def groups(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the byte offsets at which the tokens of `a` and `b` end.

    The merged ends are cut at diagonals into pieces of equal work that don't need each other. Each piece
    gives its overlaps; put together, a group ends where the tokens of both sides change at once, also
    when that is between two pieces.
    """
    total = len(a) + len(b)
    cuts = [diagonal(a, b, d) for d in (*range(0, total, PIECE_ENDS), total)]
    pieces = [_overlaps(a, b, *ends) for ends in pairwise(cuts)]
    first, second = (np.concatenate([p[k] for p in pieces]) if pieces else np.zeros(0, np.int64) for k in (0, 1))
    group = np.zeros(len(first), dtype=np.int64)
    np.cumsum((first[1:] > first[:-1]) & (second[1:] > second[:-1]), out=group[1:])
    of_a, of_b = np.empty(len(a), np.int64), np.empty(len(b), np.int64)
    of_a[first], of_b[second] = group, group
    return of_a, of_b


def _linked(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's linked id pairs with their number of links: (document, pair, links)."""
    n_a, n_b = np.bincount(of_a), np.bincount(of_b)
    at_a, at_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    each = n_a * n_b
    large = np.flatnonzero(each > LARGE_GROUP)
    each[large] = 0
    group = np.repeat(np.arange(len(each)), each)
    k = np.arange(len(group)) - np.repeat(np.cumsum(each) - each, each)
    pair = a[at_a[group] + k // n_b[group]] << ID_BITS | b[at_b[group] + k % n_b[group]]
    parts = [(doc[group], pair, np.ones(len(pair), np.int64))]
    for g in large:  # equal ids are counted, not paired one by one
        ids_a, many_a = np.unique(a[at_a[g] : at_a[g] + n_a[g]], return_counts=True)
        ids_b, many_b = np.unique(b[at_b[g] : at_b[g] + n_b[g]], return_counts=True)
        pair = (ids_a[:, None] << ID_BITS | ids_b).ravel()
        parts.append((np.full(len(pair), doc[g]), pair, np.outer(many_a, many_b).ravel()))
    doc, pair, links = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((pair, doc)) if len(large) else np.argsort(doc << 2 * ID_BITS | pair)
    doc, pair, links = doc[order], pair[order], links[order]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (pair[1:] != pair[:-1])]))
    return doc[new], pair[new], np.add.reduceat(links, new)


@cache
def _decimals() -> np.ndarray:
    """The decimal digits of all ids, with zero bytes before them."""
    width = len(str(1 << ID_BITS))
    return np.array([str(i).rjust(width, "\0").encode() for i in range(1 << ID_BITS)], f"S{width}").view(np.uint8).reshape(-1, width)


def _rendered(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, tokens: np.ndarray) -> list[bytes]:
    """`a1,a2|b1;a3|b2,b3` for each document, of which `tokens` tells the number of tokens on both sides."""
    n_a, n_b = np.bincount(of_a), np.bincount(of_b)
    at_a = np.arange(len(a)) + (np.cumsum(n_b) - n_b)[of_a]
    at_b = np.arange(len(b)) + np.cumsum(n_a)[of_b]
    ids, sign = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    sign[at_a[np.cumsum(n_a) - 1]], sign[at_b[np.cumsum(n_b) - 1]] = ord("|"), ord(";")
    letters = np.column_stack([_decimals()[ids], sign])
    shown = letters > 0
    ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[np.concatenate([[0], np.cumsum(tokens)])]
    flat = letters[shown]
    return [flat[lo : max(lo, hi - 1)].tobytes() for lo, hi in pairwise(ends)]


def _align(texts: list[str | None], folder: str, digest: bool) -> list[pa.Array]:
    bytes_a, bytes_b = token_bytes(folder)
    length_a, length_b = token_lengths(folder)
    ids_a = [tokenizer(folder).encode_ordinary(" " + t) if t else [] for t in texts]
    ids_b = piece_tokenizer(folder).encode([t or "" for t in texts], num_threads=1)
    for k, text in enumerate(texts):
        whole = b" " + text.encode() if text else b""
        if not whole or whole != b"".join([bytes_a[i] for i in ids_a[k]]) or whole != b"".join([bytes_b[i] for i in ids_b[k]]):
            ids_a[k] = ids_b[k] = ()
    n_a, n_b = np.array([len(x) for x in ids_a]), np.array([len(x) for x in ids_b])
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    n_groups = n_links = np.zeros(len(texts), np.int64)
    shown = [b""] * len(texts)
    doc = pair = links = np.zeros(0, np.int64)
    if len(a):
        of_a, of_b = groups(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
        doc_of = np.repeat(np.arange(len(texts)), n_a)[np.unique(of_a, return_index=True)[1]]
        n_groups = np.bincount(doc_of, minlength=len(texts))
        doc, pair, links = _linked(a, b, of_a, of_b, doc_of)
        n_links = np.bincount(doc_of, np.bincount(of_a) * np.bincount(of_b), len(texts)).astype(np.int64)
        shown = _rendered(a, b, of_a, of_b, n_a + n_b)
    bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
    shown = [sha256(s).hexdigest() if s else "" for s in shown] if digest else [s.decode() for s in shown]
    return [
        *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)), pa.array(shown, pa.string()),
        pa.ListArray.from_arrays(bounds, pa.array(pair)), pa.ListArray.from_arrays(bounds, pa.array(links)),
    ]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of texts with about CHUNK_BYTES in total; a longer text stands alone."""
    lo = size = 0
    for hi, text in enumerate(texts):
        own = text.as_buffer().size if text.is_valid else 0
        if hi > lo and size + own > CHUNK_BYTES:
            yield lo, hi
            lo, size = hi, 0
        size += own
    if lo < len(texts):
        yield lo, len(texts)


def _aligned(folder: str, digest: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in _chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                columns = [part.column("doc_id"), *_align(part.column("text").to_pylist(), folder, digest)]
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def align_documents(docs: DataFrame, tokenizer_dir: str, digest: bool = False) -> DataFrame:
    """Align the tokens of two vocabularies over each document (doc_id, text).

    A space and the text are encoded by the byte-level vocabulary (A) and by the piece vocabulary (B).
    Byte offsets where tokens of both end cut them into groups, and each token of A is linked with each
    token of B in its group. Returns doc_id, n_a, n_b, n_groups, n_links; `groups`, the ids as
    `a1,a2|b1;a3|b2,b3` (with `digest` the SHA-256 of that text); n_best, the links whose id pair is linked
    in more documents than any other pair of its A id (or as many); and count_sum, the sum over all links of the
    number of documents that hold their pair.

    Null and empty texts have no tokens, nor have texts that a vocabulary can't give back (those with
    U+2581): zeros and an empty `groups`. Repeated rows count as documents of their own.

    Pairs found in most documents are looked up in a table of at most FREQUENT_PAIRS that every task has;
    the others, which no hot key can be among, are joined.
    """
    work = run_dir(docs.sparkSession, "alignment")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = rows.mapInArrow(_aligned(tokenizer_dir, digest), ALIGNED.format(groups="string"))
    found = written(found.withColumn("row", F.monotonically_increasing_id()), work, "aligned")
    linked = found.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select("row", "l.pairs", "l.links")
    own_a = F.shiftright("pairs", ID_BITS)
    counts = found.select(F.explode("pairs").alias("pairs")).groupBy("pairs").agg(F.count("*").alias("docs"))
    best = F.max("docs").over(Window.partitionBy(own_a))
    counts = written(counts.select("pairs", "docs", (F.col("docs") == best).alias("best")), work, "counts")

    level = F.floor(F.log2("docs"))
    frequent, least = 0, 63
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        frequent += row["count"]
        if frequent > FREQUENT_PAIRS:
            break
        least = row["level"]
    common, rare = F.broadcast(counts.filter(level >= least)), counts.filter(level < least)
    sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum")]
    parts = linked.join(common, "pairs").groupBy("row").agg(*sums)
    others = linked.join(common, "pairs", "left_anti").join(rare, "pairs").groupBy("row").agg(*sums)
    total = parts.union(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.drop("pairs", "links").join(total, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def token_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match over every document, the groups as a digest."""
    out = align_documents(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"], digest=True)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
