"""N-gram Jaccard join: documents whose five-word shingles overlap by 0.8 or more.

MinHash values of two documents are compared a few at a time. A pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance; the rest is verified exactly.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.quality import pieces
from adlake.llm.similar import similar_items
from adlake.llm.words import mix, shingles, utf8, words
from adlake.session import run_dir
from adlake.sources.tables import read_table

SIMILARITY = 0.8
BANDS, BAND_VALUES = 25, 5
TOLERANCE = 1e-4
STEP = 25
COLUMNS = 4096


class Shingles:
    """Jaccard similarity of the sets of five-word shingles of texts."""

    def __init__(self, threshold: float = SIMILARITY):
        self.threshold = threshold
        # If a and b are each linked to c, their distance is at most the sum of both distances.
        self.loose = 1 - 2 * (1 - threshold)

    @cached_property
    def factors(self) -> np.ndarray:
        return np.random.default_rng(5).integers(0, 1 << 32, (2, BANDS * BAND_VALUES), dtype=np.uint32) | np.uint32(1)

    def least_matches(self, compared: int, threshold: float, chance: float) -> int:
        """The smallest number of equal values for which the posterior of reaching the threshold is `chance`."""
        j = np.linspace(0, 1, 2001)
        equal = j + (1 - j) / 256  # signatures hold one byte of each value
        for m in range(compared + 1):
            with np.errstate(divide="ignore"):
                log = m * np.log(equal) + (compared - m) * np.log1p(-equal) if m < compared else m * np.log(equal)
            weight = np.exp(log - log.max())
            if weight[j >= threshold].sum() >= chance * weight.sum():
                return m
        return compared + 1

    @cached_property
    def needs(self) -> list[tuple[int, int]]:
        n = BANDS * BAND_VALUES
        return [(k, self.least_matches(k, self.loose, TOLERANCE)) for k in range(STEP, n + 1, STEP)]

    @cached_property
    def sure(self) -> int:
        return self.least_matches(BANDS * BAND_VALUES, self.threshold, 0.99)

    def sets(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8(values)
        _, _, hashes, rows = words(data, offsets)
        return shingles(hashes, rows)

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = utf8(values)
        smallest = np.zeros((len(values), BANDS * BAND_VALUES), dtype=np.uint32)
        filled = np.zeros(len(values), dtype=bool)
        for lo, hi in pieces(offsets):
            _, _, hashes, rows = words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            grams, bounds = shingles(hashes, rows)
            own = np.flatnonzero(np.diff(bounds))
            filled[lo + own] = True
            if len(own):
                low, high = grams.astype(np.uint32), (grams >> np.uint64(32)).astype(np.uint32)
                for k, (a, b) in enumerate(self.factors.T):
                    smallest[lo + own, k] = np.minimum.reduceat(low * a + high * b, bounds[own])
        smallest = smallest[filled]
        keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(smallest), axis=0)
        for k in range(BAND_VALUES):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + smallest[:, k::BAND_VALUES])
        return np.flatnonzero(filled), keys, (mix(smallest.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)

    def screen(self, lead: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, matches, before = np.arange(len(others)), np.zeros(len(others), dtype=np.int64), 0
        for compared, need in self.needs:
            matches += (others[left, before:compared] == lead[before:compared]).sum(axis=1)
            keep = matches >= need
            left, matches, before = left[keep], matches[keep], compared
        near, sure = np.zeros(len(others), dtype=bool), np.zeros(len(others), dtype=bool)
        near[left] = True
        sure[left[matches >= self.sure]] = True
        return near, sure

    def linked(self, values: pa.Array) -> np.ndarray:
        grams, bounds = self.sets(values)
        n = len(values)
        owner = np.repeat(np.arange(n), np.diff(bounds))
        _, column = np.unique(grams, return_inverse=True)
        cells = np.unique(column * n + owner)  # each shingle once for a text
        column, owner = cells // n, cells % n
        size = np.bincount(owner, minlength=n)
        shared = np.bincount(column)[column] > 1
        column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
        both = np.zeros((n, n))
        for lo in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
            a, b = np.searchsorted(column, [lo, lo + COLUMNS])
            has = np.zeros((n, min(COLUMNS, int(column[b - 1]) - lo + 1)), dtype=np.float32)
            has[owner[a:b], column[a:b] - lo] = 1
            both += has @ has.T
        return (both > 0) & (both >= self.threshold * (size[:, None] + size - both) - 1e-9)


def join_documents(docs: DataFrame, threshold: float = SIMILARITY, counts: bool = True) -> DataFrame:
    """Near-duplicate links of all documents: (doc_id, item, class_id, copies, n_links, group_id, group_item).

    Equal texts are one class, named by its smallest id; `n_links` counts the other classes whose shingle
    sets have a Jaccard similarity of at least `threshold`, and `group_id` is the smallest id reachable by
    links. `item` is the hash that tells texts apart and `group_item` names the group's kept text. A null
    text counts as empty; texts without words are linked with nothing, and shorter texts than five words
    have one shingle of all their words. Without `counts` there is no n_links, and large groups take less work.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("item"), text.alias("value"))
    found = similar_items(rows.select("item", "value"), Shingles(threshold), run_dir(docs.sparkSession, "jaccard"), counts)
    classes = rows.groupBy("item").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes = classes.join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
    groups = classes.groupBy("component").agg(F.min(F.struct(F.col("class_id").isNull(), "class_id", "item")).alias("first"))
    links = [F.coalesce("links", F.lit(0)).alias("n_links")] if counts else []
    named = classes.join(groups, "component").select(
        "item", "class_id", "copies", *links, F.col("first.class_id").alias("group_id"), F.col("first.item").alias("group_item")
    )
    return rows.select("doc_id", "item").join(named, "item")


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of equal texts, number of links and group of near duplicates."""
    out = join_documents(read_table(spark, folder, "documents"))
    return out.select("doc_id", "class_id", "copies", "n_links", "group_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, unchanged: that with the smallest id."""
    groups = join_documents(docs, counts=False)
    keepers = groups.filter("item = group_item and doc_id <=> class_id").groupBy("item", "doc_id").agg(F.count("*").alias("times"))
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["doc_id"].alias("id"), text.alias("digest"))
    kept = own.join(keepers, (F.col("digest") == F.col("item")) & F.col("id").eqNullSafe(F.col("doc_id")))
    # Rows that repeat both id and text are told apart by nothing but chance.
    repeated = kept.filter("times > 1").groupBy("item", "id").agg(F.first("row").alias("row"))
    return kept.filter("times = 1").select("row.*").union(repeated.select("row.*"))
