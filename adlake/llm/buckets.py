"""Buckets of rows that share a key: which are worth sending, and how a task reads them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FILTER_BITS = 27  # three filters of 2^27 bits: 48 MB
BITMAP_BITS = 15  # as Spark's bitmap functions cut them
GROUP_BYTES = 16 << 20
COUNTED = ["key", "item", "low", "high", "copies"]


class KeyFilter:
    """Which keys repeat, which do so with different items, and which have more than `hot` items to send.

    The filters have a fixed size, whatever the corpus, so they can be sent to every task. They may say yes
    in error, never no, and they tell the same for each row of a key. `counted` has a row for
    each key and item of a batch, of which one copy is sent, with its low and high document and its copies;
    `repeated` is a condition on a key's low and high, rows (all copies) and mixed (it has different items).
    """

    def __init__(self, counted: DataFrame, repeated: Column, hot: int):
        per = counted.groupBy("key").agg(
            F.min("low").alias("low"), F.max("high").alias("high"), F.sum("copies").alias("rows"), F.count("*").alias("sent"),
            (F.min("item") < F.max("item")).alias("mixed"),
        )
        slot = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
        position = slot.bitwiseAND((1 << BITMAP_BITS) - 1)
        is_hot = F.col("mixed") & (F.col("sent") > hot)
        parts = (
            per.filter(repeated)
            .groupBy(F.shiftright(slot, BITMAP_BITS).alias("part"))
            .agg(*(F.bitmap_construct_agg(F.when(c, position)).alias(n) for n, c in (("any", F.lit(True)), ("mixed", F.col("mixed")), ("hot", is_hot))))
        )
        self.bits = np.zeros((3, 1 << (FILTER_BITS - 3)), dtype=np.uint8)
        size = 1 << (BITMAP_BITS - 3)
        for row in parts.toLocalIterator():
            for k, name in enumerate(("any", "mixed", "hot")):
                self.bits[k, row.part * size : (row.part + 1) * size] = np.frombuffer(row[name], dtype=np.uint8)

    @property
    def any_hot(self) -> bool:
        return bool(self.bits[2].any())

    def tell(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slot = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        return tuple((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0 for bits in self.bits)


def _parts(table: pa.Table, keys: np.ndarray, most: int) -> Iterator[pa.Table]:
    """`table` cut between its groups into parts of about `most` bytes."""
    step = max(1, int(len(keys) * most / max(table.nbytes, 1)))
    lo = 0
    while lo < len(keys):
        hi = int(np.searchsorted(keys, keys[min(lo + step, len(keys)) - 1], "right"))
        yield table.slice(lo, hi - lo)
        lo = hi


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, most: int = GROUP_BYTES) -> Iterator[pa.Table]:
    """Rows sorted by `key` in tables of about `most` bytes that cut no group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= most:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield from _parts(table.slice(0, cut), keys[:cut], most)
            held = table.slice(cut).to_batches()
            size = 0
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield from _parts(table, table[key].to_numpy(), most)
