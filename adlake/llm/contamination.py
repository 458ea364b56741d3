"""Benchmark decontamination: short test items found inside long documents by shingle containment.

Documents and items are partitioned by size. A document's sketch keeps the smallest shingle hash of each
of 2^k equal ranges of hash values, and so does an item's; a shared value makes a candidate. For each pair
of size classes k is the smallest number for which an item at the containment threshold goes unseen with a
probability below MISS, so long documents get long sketches and short items are compared in full.
Candidates are verified by exact containment. Items of fewer words than a shingle are looked up among the runs of as many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from adlake.llm.quality import pieces
from adlake.llm.storage import written
from adlake.llm.words import SHINGLE_WORDS, shingles, utf8, window_hashes, words
from adlake.session import run_dir
from adlake.sources.tables import read_table

CONTAINMENT = 0.8
MISS = 1e-7
BLOCK_BYTES = 8 << 20
HITS = "array<struct<item_id: bigint, containment: double>>"


@cache
def range_bits(doc_class: int, item_class: int, threshold: float = CONTAINMENT) -> int:
    """How many leading bits split the hash values for documents below 2^doc_class shingles and items from 2^item_class."""
    shared = np.ceil(threshold * 2**item_class)
    for k in range(63):
        load = (2.0**doc_class + 2.0 ** (item_class + 1)) / 2.0**k
        if shared * np.log1p(-min(-np.expm1(-load) / load, 1 - 1e-16)) <= np.log(MISS):
            return k
    return 63


def sketch(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The smallest value in each range of equal leading bits, of sorted distinct hashes."""
    ranges = hashes >> np.uint64(64 - bits) if bits else np.zeros(len(hashes), dtype=np.uint64)
    return hashes[np.concatenate([[True], ranges[1:] != ranges[:-1]])] if len(hashes) else hashes


def folded(column: pa.Array) -> pa.Array:
    """Texts in lower case, with a blank for punctuation and symbols."""
    return pc.replace_substring_regex(pc.utf8_lower(column), r"[\p{P}\p{S}]+", " ")


class Items:
    """A block of test items, ready to be searched for in documents."""

    def __init__(self, ids: list[int | None], texts: list[str | None], threshold: float = CONTAINMENT):
        self.ids, self.threshold = ids, threshold
        data, offsets = utf8(folded(pa.array(texts, pa.string())))
        _, _, hashes, rows = words(data, offsets)
        values, bounds = shingles(hashes, rows)
        self.values = [np.unique(values[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:])]
        self.classes: dict[int, list[int]] = {}
        by_width: dict[int, list[int]] = {}
        for i, (own, width) in enumerate(zip(self.values, np.diff(rows).tolist())):
            if width >= SHINGLE_WORDS:
                self.classes.setdefault(len(own).bit_length() - 1, []).append(i)
            elif width:
                by_width.setdefault(width, []).append(i)
        # For each number of words below a shingle's the hashes of its items, sorted, and the items.
        self.phrases = {}
        for width, members in by_width.items():
            own = np.concatenate([window_hashes(hashes[rows[i] : rows[i + 1]], width) for i in members])
            order = np.argsort(own, kind="stable")
            self.phrases[width] = own[order], np.array(members)[order]
        self.tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def __getstate__(self):
        return self.__dict__ | {"tables": {}}

    def table(self, item_class: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted sketch values of one size class, and the item of each."""
        if (item_class, bits) not in self.tables:
            members = self.classes[item_class]
            sketches = [sketch(self.values[i], bits) for i in members]
            values, owners = np.concatenate(sketches), np.repeat(members, [len(s) for s in sketches])
            order = np.argsort(values, kind="stable")
            self.tables[item_class, bits] = values[order], owners[order]
        return self.tables[item_class, bits]

    def found_in(self, hashes: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items contained in a document, given its sorted distinct shingle hashes."""
        doc_class = len(hashes).bit_length()
        for item_class in self.classes:
            bits = range_bits(doc_class, item_class, self.threshold)
            own = sketch(hashes, bits)
            values, owners = self.table(item_class, bits)
            low, high = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            for i in sorted({int(j) for a, b in zip(low[high > low], high[high > low]) for j in owners[a:b]}):
                at = np.searchsorted(hashes, self.values[i])
                share = float(np.mean(hashes[np.minimum(at, len(hashes) - 1)] == self.values[i]))
                if share >= self.threshold:
                    yield i, share

    def phrases_in(self, hashes: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items of fewer words than a shingle in a document, given its words' hashes."""
        for width, (values, owners) in self.phrases.items():
            own = np.unique(window_hashes(hashes, width))
            for a, b in zip(np.searchsorted(values, own), np.searchsorted(values, own, "right")):
                yield from ((int(i), 1.0) for i in owners[a:b])

    def search(self, column: pa.Array) -> pa.Array:
        """For each text the contained items."""
        data, offsets = utf8(folded(column))
        counts, items, shares = [0], [], []
        for lo, hi in pieces(offsets):
            _, _, hashes, rows = words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            values, bounds = shingles(hashes, rows)
            for a, b, first, last in zip(bounds[:-1], bounds[1:], rows[:-1], rows[1:]):
                for i, share in chain(self.found_in(np.unique(values[a:b])), self.phrases_in(hashes[first:last])) if b > a else ():
                    items.append(self.ids[i])
                    shares.append(share)
                counts.append(len(items))
        pairs = pa.StructArray.from_arrays([pa.array(items, pa.int64()), pa.array(shares, pa.float64())], ["item_id", "containment"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pairs)


def blocks(rows: Iterator[Row]) -> Iterator[list[Row]]:
    """Runs of items of at most BLOCK_BYTES of text, one item at least."""
    block, size = [], 0
    for row in rows:
        own = len(row.text or "") * 4 + 64
        if block and size + own > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += own
    if block:
        yield block


def _search(shared: Broadcast):
    @F.arrow_udf(HITS)
    def search(column: pa.Array) -> pa.Array:
        return shared.value.search(column)

    return search


def _searches(spark: SparkSession, items: DataFrame, threshold: float) -> Iterator[Callable[[Column], Column]]:
    """For each block of the items a function that gives a text column's hits."""
    for block in blocks(items.select(F.col("item_id").cast("bigint"), "text").toLocalIterator()):
        search = _search(spark.sparkContext.broadcast(Items([r.item_id for r in block], [r.text for r in block], threshold)))
        yield lambda text, search=search: search(F.make_valid_utf8(text))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """The items (item_id, text) that each whole text contains: (doc_id, item_id, containment).

    An item counts as contained if at least `threshold` of its distinct five-word shingles occur in the
    text; an item of fewer words, if these words follow each other there. Case, punctuation and symbols
    don't count. Items and texts without letters or digits, null ones included, match nothing; repeated
    items are each reported, and so are repeated documents. The items are a query set: they are sent to
    the tasks in blocks of bounded size, a task has one block, and the documents aren't shuffled.
    """
    found = [docs.select("doc_id", F.explode(search(docs["text"])).alias("hit")) for search in _searches(docs.sparkSession, items, threshold)]
    hits = reduce(DataFrame.union, found) if found else docs.limit(0).select("doc_id", F.explode(F.array().cast(HITS)).alias("hit"))
    return hits.select("doc_id", "hit.item_id", "hit.containment")


def without_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """The documents that contain none of the items, unchanged; what counts as contained is as in `contained_items`.

    Each block of items takes a pass of its own over what the one before left.
    """
    work = None
    for k, search in enumerate(_searches(docs.sparkSession, items, threshold)):
        if k:
            work = work or run_dir(docs.sparkSession, "contamination")
            docs = written(docs, work, f"pass-{k}")
        docs = docs.filter(F.size(search(docs["text"])) == 0)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: (doc_id, item_id, containment)."""
    return contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    return without_items(docs, read_table(spark, folder, "benchmark"))
