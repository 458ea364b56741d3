"""Finding repeated windows of tokens over all documents without moving whole texts.

Consecutive windows that share a minimiser (the smallest hash of the short token runs inside a window) form
one run, so equal windows always meet in the bucket of their minimiser. Three steps narrow down what moves:

1. Each run's minimiser and fingerprint are counted. A filter of fixed size then tells which minimisers occur
   more than once, which of them with different runs, and which have too many runs for one bucket.
2. Runs that may repeat are written down. Equal runs are settled by their fingerprints alone. Runs of hot
   minimisers are cut into single windows, which fingerprints settle too, so no bucket grows without bound.
3. Only runs that meet a different run travel as packed strings to their minimiser's bucket, where a
   comparison of windows that the caller names finds the repeated ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from adlake.llm.buckets import COUNTED, KeyFilter, whole_groups
from adlake.llm.storage import written
from adlake.llm.words import mix, powers, token_values, utf8, window_hashes

# Comparing takes about 55 bytes of memory for each packed byte, and a run packs up to two windows.
HOT_RUNS = 5_000
COMPARED_BYTES = 2 << 20
SEGMENT_TOKENS = 1 << 18
_PLACE = np.uint64(4 * SEGMENT_TOKENS - 1)
FOUND = "minimiser bigint, fingerprint bigint, doc bigint, digest bigint, at bigint, windows bigint, packed binary"

# Tokens of a batch of texts: bytes or 64-bit hashes, each text's offsets in them, and each token's start and end byte.
Tokens = tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]


@dataclass(frozen=True)
class Windows:
    """What counts as a window: `tokens` turns bytes and text offsets into tokens."""

    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    length: int
    gram: int


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    size = 1
    out = values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - size : width - size + n])


def segments(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of at most SEGMENT_TOKENS tokens: several whole texts, or a part of a long one.

    A text is only cut at multiples of SEGMENT_TOKENS from its own start, whatever other texts its batch has.
    """
    parts = np.maximum(-(-np.diff(bounds) // SEGMENT_TOKENS), 1)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    edges = np.append(np.repeat(bounds[:-1], parts) + nth * SEGMENT_TOKENS, bounds[-1])
    lo = int(bounds[0])
    while lo < bounds[-1]:
        hi = int(edges[np.searchsorted(edges, lo + SEGMENT_TOKENS, "right") - 1])
        yield lo, hi
        lo = hi


def find_runs(values: np.ndarray, bounds: np.ndarray, kind: Windows) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of each segment of tokens: text, first token in the batch, windows, minimiser and fingerprint.

    A run ends where the leftmost minimiser is another one, so equal windows of a periodic text lie in different runs.
    """
    ends = bounds[1:]
    for lo, hi in segments(bounds):
        part = token_values(values[lo : hi + kind.length - 1])
        if len(part) < kind.length:
            continue
        grams = window_hashes(part, kind.gram)
        # With its place in the low bits the leftmost of equal hashes is the smallest.
        placed = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
        where = (sliding_min(placed, kind.length - kind.gram + 1) & _PLACE).astype(np.int64)
        text = np.searchsorted(ends, np.arange(lo, lo + len(where)), "right")
        inside = np.arange(lo + kind.length, lo + kind.length + len(where)) <= ends[text]
        new = np.concatenate([[True], (where[1:] != where[:-1]) | ~inside[:-1]])
        first = np.flatnonzero(new & inside)
        if not len(first):
            continue
        last = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
        count = last - first + 1
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * powers(len(part)), out=sums[1:])
        prints = mix((sums[last + kind.length] - sums[first]) * powers(len(part), inverse=True)[first] + mix(count.astype(np.uint64)))
        yield text[first], first + lo, count, grams[where[first]], prints


def _count(kind: Windows):
    """Each segment's distinct runs, with their smallest and largest document and their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds, _, _ = kind.tokens(*utf8(batch.column("text")))
            docs = batch.column("doc").to_numpy()
            for text, _, _, minimiser, prints in find_runs(values, bounds, kind):
                doc = docs[text]
                order = np.lexsort((doc, prints, minimiser))
                minimiser, prints, doc = minimiser[order], prints[order], doc[order]
                first = np.flatnonzero(np.concatenate([[True], (minimiser[1:] != minimiser[:-1]) | (prints[1:] != prints[:-1])]))
                end = np.append(first[1:], len(doc))
                columns = (minimiser[first].view(np.int64), prints[first].view(np.int64), doc[first], doc[end - 1], end - first)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=COUNTED)

    return run


def _find(kind: Windows, shared: Broadcast):
    """Runs that may repeat; the first of equal ones in a segment that may meet different runs has its packed string."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            values, bounds, starts, ends = kind.tokens(data, offsets)
            docs, digests = batch.column("doc").to_numpy(), batch.column("digest").to_numpy()
            for text, at, count, minimiser, prints in find_runs(values, bounds, kind):
                seen, mixed, hot = shared.value.tell(minimiser)
                if hot.any():
                    each = np.where(hot, count, 1)
                    k = np.repeat(np.arange(len(at)), each)
                    step = np.arange(len(k)) - np.repeat(np.cumsum(each) - each, each)
                    single = hot[k]
                    text, at, count, minimiser, seen, mixed = text[k], at[k] + step, np.where(single, 1, count[k]), minimiser[k], seen[k], mixed[k] & ~single
                    prints = prints[k]
                    lo = at.min()
                    own = window_hashes(values[lo : at.max() + kind.length], kind.length)
                    prints[single] = own[at[single] - lo]
                keep = np.flatnonzero(seen)
                keep = keep[np.lexsort((docs[text[keep]], prints[keep]))]
                text, at, count, minimiser, prints, mixed = (x[keep] for x in (text, at, count, minimiser, prints, mixed))
                sends = mixed & np.concatenate([[True], prints[1:] != prints[:-1]])[: len(prints)]
                lo = at if starts is None else starts[at]
                hi = at + count + kind.length - 1 if ends is None else ends[at + count + kind.length - 2]
                packed = [data[a:b].tobytes() if s else None for a, b, s in zip(lo, hi, sends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(x) for x in (minimiser.view(np.int64), prints.view(np.int64), docs[text], digests[text], at - bounds[text], count)),
                        pa.array(packed, pa.binary()),
                    ],
                    names=["minimiser", "fingerprint", "doc", "digest", "at", "windows", "packed"],
                )

    return run


Compare = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _compare(kind: Windows, repeated: Compare):
    """For each distinct run the stretches of its windows that occur in another place of its bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "minimiser", COMPARED_BYTES):
            keys, prints, docs = (table[c].to_numpy() for c in ("minimiser", "fingerprint", "doc"))
            order = np.lexsort((docs, prints, keys))
            new = np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(prints[order]) != 0)])
            order = order[new]
            keys, prints, docs = keys[order], prints[order], docs[order]
            strings = table["packed"].combine_chunks().take(pa.array(order)).cast(pa.large_binary())
            values, bounds, _, _ = kind.tokens(*utf8(strings.view(pa.large_string())))
            count = np.diff(bounds) - kind.length + 1
            own = np.repeat(np.arange(len(keys)), count)
            first = np.cumsum(count) - count
            start = np.arange(len(own)) - first[own] + bounds[own]
            bucket = np.cumsum(np.concatenate([[False], np.diff(keys) != 0]))
            found = repeated(values, start, bucket[own], docs[own])
            edge = np.diff(np.concatenate([[0], found, [0]]).astype(np.int8))
            # A stretch also ends with its run.
            cuts = np.intersect1d(first[1:], np.flatnonzero(found[1:] & found[:-1]) + 1) if len(found) else first[:0]
            lo = np.sort(np.concatenate([np.flatnonzero(edge == 1), cuts]))
            hi = np.sort(np.concatenate([np.flatnonzero(edge == -1), cuts]))
            run_of = own[lo] if len(lo) else lo
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[run_of]), pa.array(prints[run_of]), pa.array(lo - first[run_of]), pa.array(hi - lo)],
                names=["minimiser", "fingerprint", "skip", "length"],
            )

    return run


def repeated_tokens(docs: DataFrame, kind: Windows, work: str, repeated: Column, whole: Column, compare: Compare) -> DataFrame:
    """Token ranges in repeated windows: (doc, digest, ranges of lo and hi), for documents that have any.

    `docs` has doc, digest and text. `repeated` tells from low, high (documents) and rows whether a
    minimiser's runs can repeat, `whole` from doc, first (the smallest document with the run) and copies
    whether a run is covered since another is equal; `compare` does the same for windows of different runs.
    """
    text_only = docs.select("doc", "text")
    shared = docs.sparkSession.sparkContext.broadcast(KeyFilter(text_only.mapInArrow(_count(kind), ", ".join(f"{c} bigint" for c in COUNTED)), repeated, HOT_RUNS))
    found = written(docs.select("doc", "digest", "text").mapInArrow(_find(kind, shared), FOUND), work, "runs")
    packed = found.filter("packed is not null").select("minimiser", "fingerprint", "doc", "packed")
    partial = (
        packed.repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_compare(kind, compare), "minimiser bigint, fingerprint bigint, skip bigint, length bigint")
        .groupBy("minimiser", "fingerprint")
        .agg(F.collect_list(F.struct("skip", "length")).alias("parts"))
    )
    places = found.select("minimiser", "fingerprint", "doc", "digest", "at", "windows")
    keys = ["minimiser", "fingerprint"]
    equal = places.groupBy(*keys).agg(F.min("doc").alias("first"), F.count("*").alias("copies")).join(partial, keys, "left")
    # Read from a table, the join below can split the places of a run that very many documents share.
    equal = written(equal, work, "equal")
    all_of_it = F.array(F.struct(F.lit(0).cast("bigint").alias("skip"), F.col("windows").alias("length")))
    parts = F.explode(F.when(whole, all_of_it).otherwise(F.col("parts"))).alias("part")
    stretches = places.join(equal, keys).select("doc", "digest", "at", parts)
    lo = F.col("at") + F.col("part.skip")
    spans = F.struct(lo.alias("lo"), (lo + F.col("part.length") + kind.length - 1).alias("hi"))
    return stretches.groupBy("doc", "digest").agg(F.sort_array(F.collect_set(spans)).alias("ranges"))


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with their order (a null id comes last), a digest of their text, and the text."""
    text = F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), last).alias("doc"), F.xxhash64(text).alias("digest"), text.alias("text"))


def merged(ranges: Iterable[dict]) -> list[tuple[int, int]]:
    """Sorted ranges with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for r in ranges:
        if out and r["lo"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], r["hi"])
        else:
            out.append((r["lo"], r["hi"]))
    return out
