"""Document quality: hashed word n-grams, logistic regression, follow-the-regularised-leader training."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.words import TOKEN_KINDS, mix, utf8, words
from adlake.sources.tables import read_table

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3
PIECE_BYTES = 1 << 20

_SAME = np.uint64(0x5D1E_7A11_0F5A_3E0D)
_SECOND = np.uint64(0xC2B2_AE3D_27D4_EB4F)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse unit vectors of word and word-pair counts: (feature, value, each row's offsets).

    Words are runs of letters and digits or runs of punctuation. A pair of equal words counts
    as one common feature, whatever the word, so that stuttering text is seen in any language.
    """
    _, _, hashes, rows = words(data, offsets, TOKEN_KINDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    inside = owner[1:] == owner[:-1]
    first, second = hashes[:-1][inside], hashes[1:][inside]
    pairs = np.where(first == second, _SAME, mix(first * _SECOND + second))
    grams = np.concatenate([hashes, pairs]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.concatenate([owner, owner[1:][inside]]).astype(np.uint64) << np.uint64(FEATURE_BITS) | grams
    keys, counts = np.unique(keys, return_counts=True)
    owner = (keys >> np.uint64(FEATURE_BITS)).astype(np.int64)
    length = np.sqrt(np.bincount(owner, counts.astype(np.float64) ** 2, minlength=len(offsets) - 1))
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), counts / length[owner], bounds


def pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about PIECE_BYTES of text, one row at least."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + PIECE_BYTES, "right")) - 1)
        yield lo, hi
        lo = hi


class FollowTheLeader:
    """Logistic regression by FTRL-proximal steps with one learning rate for each feature."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros_like(self.z)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        at, x = np.append(at, len(self.z) - 1), np.append(x, 1.0)
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def score(weights: np.ndarray, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; an empty text gets that of the intercept alone."""
    data, offsets = utf8(column)
    out = np.empty(len(column))
    for lo, hi in pieces(offsets):
        at, x, bounds = features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        sums = np.concatenate([[0.0], np.cumsum(weights[at] * x)])
        out[lo:hi] = sums[bounds[1:]] - sums[bounds[:-1]] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(out, -35, 35)))


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = FollowTheLeader()
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        labels = batch.column("label").to_numpy(zero_copy_only=False)
        for lo, hi in pieces(offsets):
            at, x, bounds = features(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
            for i in range(hi - lo):
                own = slice(bounds[i], bounds[i + 1])
                model.learn(at[own], x[own], int(labels[lo + i]))
    yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most about `max_rows` of the labelled documents, chosen by a hash of their id: (doc_id, label)."""
    total = labels.count()
    if total > max_rows:
        labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    return labels


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Feature weights, the intercept last, learned from documents with a label of 0 or 1.

    `docs` has doc_id and text, `labels` has doc_id and label. Of documents labelled several times the
    lowest label counts; null labels and ids are passed over. One task learns from about `max_rows`
    documents (the ids of this bounded sample are broadcast); without any, all scores are 0.5.
    """
    known = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = sample_labels(known, max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    order = (F.xxhash64(F.lit(1), "doc_id"), F.xxhash64("text"))
    one = rows.repartition(1).sortWithinPartitions(*order).select("text", "label")
    learned = one.mapInArrow(_train, "weights binary").collect()
    if not learned:
        return np.zeros((1 << FEATURE_BITS) + 1)
    return np.frombuffer(learned[0].weights, dtype=np.float32).astype(np.float64)


def quality_score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> F.Column:
    """A column with each whole text's probability of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(shared.value, column))

    return scored(docs[text])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fifth of all ids, and rows without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return train(docs, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted).

    A null or empty text gets the score of the intercept; repeated rows are scored alike.
    """
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, fit(spark, docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the classifier doesn't reject, unchanged."""
    weights = fit(spark, read_table(spark, folder, "documents"), folder)
    return docs.filter(quality_score(docs, weights) >= THRESHOLD)
