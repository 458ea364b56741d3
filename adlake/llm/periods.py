"""Periodic runs: stretches of words that repeat themselves, found as maximal pairs of a suffix tree's intervals."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlake.llm.words import utf8, window_hashes, words

LEAST_WORDS = 12
# A run of at least LEAST_WORDS words and two periods repeats this many words one period later.
SEED_WORDS = LEAST_WORDS // 2
CHUNK_BYTES = 4 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, kept string"


def repeated_seeds(ids: np.ndarray) -> np.ndarray:
    """Places whose next SEED_WORDS words occur elsewhere too."""
    seeds = window_hashes(ids.astype(np.uint64), SEED_WORDS)
    order = np.argsort(seeds)
    same = seeds[order[1:]] == seeds[order[:-1]]
    return np.sort(order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]) if len(seeds) else order


def suffix_order(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at `places` in order, and how many words each shares with the next (0 if under SEED_WORDS).

    Prefix doubling: suffixes are ranked by their first SEED_WORDS words, and ties by the rank of what
    follows, which doubles the words compared each time. Only ties are sorted again.
    """
    padded = np.concatenate([ids, np.full(2 * SEED_WORDS, -1)])
    # What follows a tie is ranked too, even if it occurs once.
    where = np.unique(np.concatenate([places, places + SEED_WORDS]))
    where = where[where < len(ids)]
    order = where[np.lexsort([padded[where + k] for k in reversed(range(SEED_WORDS))])]
    differs = np.zeros(max(len(order) - 1, 0), dtype=bool)
    for k in range(SEED_WORDS):
        differs |= padded[order[1:] + k] != padded[order[:-1] + k]
    # A rank is the first place in the order of all suffixes that tie; places without one differ from all others.
    rank = -1 - np.arange(len(ids) + 1, dtype=np.int32)
    new = np.concatenate([[True], differs])[: len(order)]
    first = np.flatnonzero(new)
    rank[order] = np.repeat(first, np.diff(np.append(first, len(order))))
    levels, width = [rank], SEED_WORDS
    while True:
        tied = np.flatnonzero(~new | ~np.append(new[1:], True)) if len(new) else new
        if not len(tied):
            break
        own = order[tied]
        key = rank[own].astype(np.int64) << 32 | (rank[np.minimum(own + width, len(ids))].astype(np.int64) + (1 << 31))
        by = np.argsort(key, kind="stable")
        own, key = own[by], key[by]
        order[tied] = own
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        new[tied] = fresh
        rank = rank.copy()
        start = np.flatnonzero(fresh)
        rank[own] = np.repeat(tied[start], np.diff(np.append(start, len(own))))
        levels.append(rank)
        width *= 2
    one, two = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(one), np.int64)
    for rank in reversed(levels):
        width //= 1 if rank is levels[-1] else 2
        same = rank[np.minimum(one + shared, len(ids))] == rank[np.minimum(two + shared, len(ids))]
        shared += width * same
    seeded = shared > 0
    more = seeded.copy()
    for _ in range(SEED_WORDS - 1):
        more &= padded[np.minimum(one + shared, len(ids))] == padded[np.minimum(two + shared, len(ids))]
        shared += more
    return order, np.append(shared * seeded, 0)


def _joined(one: list[int], two: list[int], depth: int, before: list[int], found: dict[tuple[int, int], int]) -> list[int]:
    """Two children of an interval made one list; near places of both with other words before them are runs."""
    if len(one) < len(two):
        one, two = two, one
    near = []
    for place in two:
        k = bisect_left(one, place)
        for other in one[max(k - 1, 0) : k + 1]:
            start, period = min(place, other), abs(place - other)
            if period <= depth and period + depth >= LEAST_WORDS and before[place] != before[other]:
                near.append((start, period + depth, period))
    for place in two:
        insort(one, place)
    for start, length, period in near:
        found[start, length] = min(period, found.get((start, length), period))
    return one


def maximal_runs(ids: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, smallest period), sorted by start, then period.

    `ids` numbers the words of several texts so that no two texts share a number; `firsts` are the places
    of the texts' first words. The tree of intervals of suffixes with common first words is walked from
    the leaves. Each interval has the list of its places, and `before` the class of the word to the left of each.
    Where two children of an interval of depth d meet, two places p words apart with different words before
    them are a maximal pair: the d words at both can't be extended on either side. If p is at most d the two
    copies touch or overlap, and make a run of p + d words as it stands. Places further away than the nearest of the other
    child only give multiples of a period.
    """
    order, shared = suffix_order(ids, repeated_seeds(ids))
    before = np.concatenate([[-1], ids[:-1]])
    before[firsts] = -1 - np.arange(len(firsts))
    before = before.tolist()
    found: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    useful = np.flatnonzero((shared > 0) | np.concatenate([[False], shared[:-1] > 0]))
    for place, depth in zip(order[useful].tolist(), shared[useful].tolist()):
        node = [place]
        while open_intervals and open_intervals[-1][0] >= depth:
            own, held = open_intervals.pop()
            node = _joined(held, node, own, before, found)
        if depth:
            open_intervals.append((depth, node))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=itemgetter(0, 2))


def _find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        lo = 0
        while lo < len(batch):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, "right")) - 1)
            yield _of_texts(batch.column("doc_id").slice(lo, hi - lo), data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            lo = hi


def _of_texts(doc_id: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
    starts, ends, hashes, rows = words(data, offsets)
    text = np.repeat(np.arange(len(doc_id)), np.diff(rows))
    order = np.lexsort((hashes, text))
    new = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    ids = np.empty(len(hashes), np.int64)
    ids[order] = np.concatenate([[0], np.cumsum(new)])[: len(order)]
    runs = np.array(maximal_runs(ids, rows[:-1][np.diff(rows) > 0]), dtype=np.int64).reshape(-1, 3)
    of_text = np.searchsorted(rows, runs[:, 0], "right") - 1
    bounds = np.searchsorted(of_text, np.arange(len(doc_id) + 1))
    # Words after a run's first period go: +1 where such a stretch starts, -1 where it ends.
    edge = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edge[:-1]) == 0
    # Each kept word with the blank before it, which its text's first one has not.
    letters = np.zeros(len(data) + 2, np.int64)
    np.add.at(letters, starts[stays] + 1, 1)
    np.add.at(letters, ends[stays] + 1, -1)
    number = np.concatenate([[0], np.cumsum(stays)])[rows]
    blanks = starts[stays]
    blanks[number[:-1][np.diff(number) > 0]] = -1
    held = np.concatenate([[0x20], data]).astype(np.uint8)
    mask = np.cumsum(letters)[: len(held)] > 0
    gaps = blanks[blanks >= 0]
    held[gaps], mask[gaps] = 0x20, True
    size = np.concatenate([[0], np.cumsum(mask)])
    kept = pa.LargeStringArray.from_buffers(len(doc_id), pa.py_buffer(size[np.append(offsets[:-1] + 1, len(held))].astype(np.int64)), pa.py_buffer(held[mask]))
    columns = [pa.array(runs[:, 0] - rows[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    return pa.RecordBatch.from_arrays(
        [doc_id, pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN))), kept.cast(pa.string())],
        names=["doc_id", "n_words", "runs", "kept"],
    )


def find_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of each document's words: (doc_id, n_words, runs, kept).

    A run (start, length, period) is a stretch of words in which words one period apart are equal, with
    at least 12 words and two periods, that no neighbouring word continues; its period is the smallest. `runs` is sorted by
    start, then period. `kept` has the words that no run contains after its first period, joined by one
    space. Words are separated by spaces and ASCII control blanks. Null, empty and blank texts have no words and
    no runs; repeated rows are documents of their own.
    """
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(_find, FOUND)


def summarised_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest run and digests of all its runs and of the words that are left.

    (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256); of equally long
    runs the first counts, and a document without runs has nulls there. The runs are hashed as lines `start,length,period`.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("-(1000 * longest.length div longest.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
