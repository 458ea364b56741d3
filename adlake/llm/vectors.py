"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are sorted into cells of many random projections; those that share a group of cells meet. Around
one of them as the query, a window on each projection says which others collide with it, and a pair passes
if it collides at least as often as a pair at the threshold does all but surely. Passing pairs are verified
by their cosine in double precision.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.similar import similar_items
from adlake.llm.words import mix
from adlake.session import run_dir
from adlake.sources.tables import read_table

COSINE = 0.95
GROUPS, GROUP_CELLS, CELL_WIDTH = 48, 12, 2.0
PROJECTIONS, STEP, WINDOW = 128, 0.05, 12  # projections are kept in steps; a window reaches 12 steps to each side
DEVIATIONS = 4.0


def collisions(cosine: float) -> tuple[float, float]:
    """Mean and deviation of the number of projections on which two unit vectors lie within a window."""
    chance = erf(WINDOW * STEP / sqrt(2 * (2 - 2 * cosine)) / sqrt(2))
    return PROJECTIONS * chance, sqrt(PROJECTIONS * chance * (1 - chance))


class Cosine:
    """Cosine similarity of vectors of finite numbers that aren't all zero."""

    def __init__(self, threshold: float = COSINE):
        self.threshold = threshold
        mean, deviation = collisions(threshold)
        self.near = mean - DEVIATIONS * deviation

    @staticmethod
    def unit(values: pa.Array) -> np.ndarray:
        x = values.flatten().to_numpy().reshape(len(values), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.zeros((len(values), GROUPS), dtype=np.uint64)
        signatures = np.zeros((len(values), PROJECTIONS), dtype=np.int8)
        sizes = np.diff(values.offsets.to_numpy())
        for size in np.unique(sizes):  # vectors of different lengths have no cosine and never meet
            own = np.flatnonzero(sizes == size)
            rng = np.random.default_rng(int(size))
            x = self.unit(values.take(pa.array(own)))
            cells = np.floor(x @ rng.standard_normal((size, GROUPS * GROUP_CELLS)) / CELL_WIDTH + rng.random(GROUPS * GROUP_CELLS))
            cells = cells.astype(np.int64).astype(np.uint64).reshape(len(own), GROUPS, GROUP_CELLS)
            key = np.arange(GROUPS, dtype=np.uint64) + np.uint64(int(size) * GROUPS) + np.zeros((len(own), 1), dtype=np.uint64)
            for k in range(GROUP_CELLS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, k])
            keys[own] = key
            steps = x @ rng.standard_normal((size, PROJECTIONS)) / STEP
            signatures[own] = np.clip(np.rint(steps), -127, 127).astype(np.int8)
        return np.arange(len(values)), keys, signatures

    def screen(self, lead: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = np.abs(others.view(np.int8).astype(np.int16) - lead.view(np.int8))
        # None is left out of later comparisons: being so close to the lead says too little about its own links.
        return (apart <= WINDOW).sum(axis=1) >= self.near, np.zeros(len(others), dtype=bool)

    def linked(self, values: pa.Array) -> np.ndarray:
        x = self.unit(values)
        return x @ x.T >= self.threshold


def join_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Links of all vectors (vec_id, embedding) with a cosine of at least `threshold`.

    One row for each vector: vec_id, n_links (other vectors linked directly), component_id (the smallest id
    reachable by links) and kept (whether that is its own). Vectors that are null, empty or zero or hold a
    null, infinite or undefined number link with nothing, nor do vectors of different lengths.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(sound, value).alias("value")).withColumn("item", F.when(F.col("value").isNotNull(), F.xxhash64("value")))
    known = rows.filter("item is not null")
    found = similar_items(known.select("item", "value"), Cosine(threshold), run_dir(vectors.sparkSession, "vectors"))
    classes = known.groupBy("item").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
    classes = classes.join(found, "item", "left").withColumn("component", F.coalesce("component", "item"))
    lows = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    named = classes.join(lows, "component").select("item", "component_id", (F.col("copies") - 1 + F.coalesce("linked_copies", F.lit(0))).alias("n_links"))
    out = rows.select("vec_id", "item").join(named, "item", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def vector_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and component."""
    return join_vectors(read_table(spark, folder, "embeddings"))
