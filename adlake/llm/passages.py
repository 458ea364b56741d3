"""Passage deduplication: words in 50-word windows that an earlier document has are removed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.runs import Windows, keyed, merged, repeated_tokens
from adlake.llm.words import window_hashes, words
from adlake.session import run_dir
from adlake.sources.tables import read_table

WINDOW_WORDS = 50
MINIMISER_WORDS = 5
KEPT = "struct<kept: string, n_words: bigint, n_removed: bigint>"


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, hashes, bounds = words(data, offsets)
    return hashes, bounds, starts, ends


def _earlier(values: np.ndarray, start: np.ndarray, bucket: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows a document with a smaller id has too: windows are sorted and counted within their bucket."""
    hashes = window_hashes(values, WINDOW_WORDS)[start]
    order = np.lexsort((doc, hashes, bucket))
    hashes, bucket, doc = hashes[order], bucket[order], doc[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (bucket[1:] != bucket[:-1])])
    smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1] if len(doc) else doc
    out = np.zeros(len(start), dtype=bool)
    out[order] = smallest < doc
    return out


def _without(text: pa.Array, ranges: pa.Array) -> pa.Array:
    out = []
    for body, own in zip(text, ranges):
        kept = body.as_buffer().to_pybytes().split()
        n = len(kept)
        for lo, hi in reversed(merged(own.as_py() or ())):
            del kept[lo:hi]
        out.append({"kept": b" ".join(kept), "n_words": n, "n_removed": n - len(kept)})
    kept = pa.array([x["kept"] for x in out], pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays(
        [kept, *(pa.array([x[c] for x in out], pa.int64()) for c in ("n_words", "n_removed"))], ["kept", "n_words", "n_removed"]
    )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove the words of repeated 50-word windows: (doc_id, kept, n_words, n_removed).

    A word goes if a window of 50 consecutive words covers it that also starts in a document with a smaller
    id. `kept` holds the other words joined by one space. A null text counts as empty, a null id as larger
    than all others; rows with the same id never remove each other's words.
    """
    rows = keyed(docs)
    kind = Windows(_words, WINDOW_WORDS, MINIMISER_WORDS)
    work = run_dir(docs.sparkSession, "passages")
    ranges = repeated_tokens(rows, kind, work, F.col("low") < F.col("high"), F.col("doc") > F.col("first"), _earlier)
    joined = rows.join(ranges.hint("shuffle_hash"), ["doc", "digest"], "left")
    return joined.select("doc_id", F.arrow_udf(_without, KEPT)("text", "ranges").alias("out")).select("doc_id", "out.*")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: (doc_id, n_words, n_removed, kept_sha256)."""
    out = drop_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
