"""Substring deduplication: bytes in 400-byte strings that occur more than once are removed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.llm.runs import Windows, keyed, merged, repeated_tokens
from adlake.llm.words import mix, window_hashes
from adlake.session import run_dir
from adlake.sources.tables import read_table

DEPTH_BYTES = 400
DIGIT_BYTES = 100
MINIMISER_BYTES = 16
KEPT = "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>"


def _bytes(data: np.ndarray, offsets: np.ndarray):
    return data, offsets, None, None


def _repeated(values: np.ndarray, start: np.ndarray, bucket: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which suffixes share their first 400 bytes with another of their bucket.

    A radix sort from the most significant digit, and only through the depth that counts: each pass orders
    the suffixes of every group by their next 100 bytes, and those left alone need no further pass.
    """
    digits = window_hashes(values, DIGIT_BYTES)
    left, group = np.arange(len(start)), bucket.astype(np.uint64)
    for depth in range(0, DEPTH_BYTES, DIGIT_BYTES):
        key = mix(group + np.uint64(1)) + digits[start[left] + depth]
        order = np.argsort(key)
        key = key[order]
        same = key[1:] == key[:-1]
        together = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(key) else same
        left, group = left[order[together]], key[together]
    out = np.zeros(len(start), dtype=bool)
    out[left] = True
    return out


def _without(text: pa.Array, ranges: pa.Array) -> pa.Array:
    kept, sizes, removed, spans = [], [], [], []
    for body, own in zip(text, ranges):
        data = body.as_buffer().to_pybytes()
        gone = merged(own.as_py() or ())
        ends = [0, *(hi for _, hi in gone)]
        left = b"".join(data[a:b] for a, b in zip(ends, [*(lo for lo, _ in gone), len(data)]))
        kept.append(left)
        sizes.append(len(data))
        removed.append(len(data) - len(left))
        spans.append(len(gone))
    columns = [pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))]
    return pa.StructArray.from_arrays(columns, ["kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Remove all bytes of repeated 400-byte strings: (doc_id, kept, n_bytes, n_removed, n_spans).

    A byte of a text's UTF-8 form goes if a 400-byte string covers it that also starts anywhere else, in
    the same document or another; every occurrence goes, the first too. `kept` holds the other bytes and
    may begin or end within a character. A null text counts as empty; repeated rows are documents too.
    """
    rows = keyed(docs)
    kind = Windows(_bytes, DEPTH_BYTES, MINIMISER_BYTES)
    work = run_dir(docs.sparkSession, "substrings")
    ranges = repeated_tokens(rows, kind, work, F.col("rows") > 1, F.col("copies") > 1, _repeated)
    joined = rows.join(ranges.hint("shuffle_hash"), ["doc", "digest"], "left")
    return joined.select("doc_id", F.arrow_udf(_without, KEPT)("text", "ranges").alias("out")).select("doc_id", "out.*")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    out = drop_repeated_substrings(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
