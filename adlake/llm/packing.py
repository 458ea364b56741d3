"""Packing tokenised documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
CELL_DOCUMENTS = 100_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# The vocabulary's split pattern and its one special token.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}


@cache
def tokenizer(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level vocabulary in `folder`."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=_SPECIAL)


def token_ids(text: str | None, folder: str) -> array:
    """A document's ids with the end id; a special token's name in the text is that token."""
    own = tokenizer(folder)
    plain = not text or not any(name in text for name in _SPECIAL)
    ids = array("I", own.encode_ordinary(text or "") if plain else own.encode(text, allowed_special="all"))
    ids.append(END_ID)
    return ids


def token_counts(folder: str):
    """A function of a text column that counts each document's ids."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(text.as_py(), folder)) for text in texts], pa.int64())

    return count


def cut(length: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and end of each piece of a document: all but the first have the full size."""
    first = length % size or size
    return [(0, first), *((lo, lo + size) for lo in range(first, length, size))]


def _tokenise(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = memoryview(token_ids(text.as_py(), folder))
                rows += [(doc_id, k, lo, hi - lo, crc32(ids[lo:hi])) for k, (lo, hi) in enumerate(cut(len(ids)))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def pack(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and offset there.

    Pieces are placed from the longest to the shortest. A piece goes to the open sequence, of those with
    room, for which the sum over all gaps of the squared number of open sequences with that gap becomes
    smallest; a new sequence is opened only if none has room.
    """
    counts = np.zeros(size + 1, dtype=np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        own = int(lengths[i])
        before, after = counts[own:size], counts[: size - own]
        change = np.where(before > 0, after - before, np.iinfo(np.int64).max)
        if len(change) and before[0] > 0:
            change[0] = -before[0]  # a full sequence isn't open any more
        k = int(change.argmin()) if len(change) else 0
        if len(change) and before[k] > 0:
            gap = own + k
            at = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, at, opened = size, opened, opened + 1
        sequence[i], offset[i] = at, size - gap
        if gap > own:
            open_by_gap[gap - own].append(at)
            counts[gap - own] += 1
    return sequence, offset


def _pack_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches).combine_chunks()
    sequence, offset = pack(rows["length"].to_numpy())
    sequence += TaskContext.get().partitionId() << 40
    rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
    yield from rows.to_batches()


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most 2048 ids.

    One row for each piece: doc_id, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset there. A null text
    counts as empty, which leaves the end id alone. Only documents longer than a sequence are cut.
    Documents are dealt by a hash to cells of about CELL_DOCUMENTS, each packed on its own, so the work
    of a task doesn't grow with the corpus; a cell leaves a sequence or two that aren't full.
    """
    cells = max(1, round(docs.count() / CELL_DOCUMENTS))
    pieces = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_tokenise(tokenizer_dir), PIECES)
    dealt = pieces.repartition(cells, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return dealt.mapInArrow(_pack_cell, f"{PIECES}, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
