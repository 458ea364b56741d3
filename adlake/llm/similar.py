"""Similarity links between all distinct items of a table, without a row for each pair.

1. Items get keys such that similar items very likely share one. A filter of fixed size tells which keys
   different items share; only their items are written down, with a short signature.
2. In each bucket signatures are compared with those of leading items until all are joined or told apart,
   which yields candidate components: no link leaves them. A key with over `HOT_ROWS` items is replaced by its
   pairs with the other such keys of an item. What shares even a pair with so many agrees in so much that it is joined at once.
3. For numbers of links all pairs of a component are verified exactly, in square blocks of bounded size. Groups
   alone take fewer: each block by itself and with a few items that all blocks see, then only what stays apart
   from the largest part found. What comes out is each item's number of links and its group, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from adlake.llm.buckets import COUNTED, KeyFilter, whole_groups
from adlake.llm.components import components
from adlake.llm.storage import written
from adlake.llm.words import mix

HOT_ROWS = 50_000
BLOCK_ITEMS = 1000
COMMON_ITEMS = 16  # of each component, on average


class Measure(Protocol):
    """How items are sketched, screened and compared."""

    def sketch(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that can have links, their keys (a row each) and their signatures (a row of bytes each)."""

    def screen(self, lead: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which signatures may be linked to the lead, and which need no comparison with others any more.

        The second may be told of a signature only if all that it is linked to also pass with the lead.
        """

    def linked(self, values: pa.Array) -> np.ndarray:
        """The exact links between all pairs of values, as a symmetric matrix."""


def _pairs(keys: np.ndarray, hot: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of hot keys of each row, as keys of their own, in portions: (rows, keys)."""
    for i in range(keys.shape[1] - 1) if hot.any() else ():
        both = hot[:, i + 1 :] & hot[:, i, None]
        yield both.nonzero()[0], mix(keys[:, i, None] * np.uint64(0x9E3779B97F4A7C15) + keys[:, i + 1 :])[both]


def _shared_keys(keys: np.ndarray, shared: Broadcast, paired: Broadcast | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The keys that rows share with others, hot ones in pairs, in portions: (rows, keys, whether the pair is hot, too)."""
    _, mixed, hot = (x.reshape(keys.shape) for x in shared.value.tell(keys.ravel()))
    cold = mixed & ~hot
    yield cold.nonzero()[0], keys[cold], np.zeros(cold.sum(), dtype=bool)
    for own, pairs in _pairs(keys, hot & mixed) if paired else ():
        _, mixed_pair, hot_pair = paired.value.tell(pairs)
        yield own[mixed_pair], pairs[mixed_pair], hot_pair[mixed_pair]


def _count(measure: Measure, shared: Broadcast | None = None):
    """Each item's keys or, with a filter of these, its pairs of hot keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, _ = measure.sketch(batch.column("value"))
            items = batch.column("item").to_numpy()[rows]
            if shared is None:
                found = [(np.repeat(np.arange(len(rows)), keys.shape[1]), keys.ravel())]
            else:
                _, mixed, hot = shared.value.tell(keys.ravel())
                found = _pairs(keys, (mixed & hot).reshape(keys.shape))
            for own, known in found:
                item = items[own]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (known.view(np.int64), item, item, item, np.ones_like(item))], names=COUNTED)

    return run


def _find(measure: Measure, shared: Broadcast, paired: Broadcast | None):
    """Items by shared key; the first row of each item in a batch has its value, and those of hot pairs no signature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch.column("item").to_numpy(), return_index=True)
            batch = batch.take(pa.array(once))
            rows, keys, signatures = measure.sketch(batch.column("value"))
            items, sent = batch.column("item").to_numpy()[rows], np.zeros(len(rows), dtype=bool)
            for own, known, hot in _shared_keys(keys, shared, paired):
                first = np.concatenate([[True], own[1:] != own[:-1]])[: len(own)] & ~sent[own]
                sent[own] = True
                values = batch.column("value").take(pa.array(np.where(first, rows[own], 0), mask=~first))
                packed = [None if h else signatures[i].tobytes() for i, h in zip(own, hot)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known.view(np.int64)), pa.array(items[own]), pa.array(packed, pa.binary()), values], names=["key", "item", "signature", "value"]
                )

    return run


def _bucket_links(measure: Measure):
    """Links that span each bucket's candidate components."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            keys, items = table["key"].to_numpy(), table["item"].to_numpy()
            order = np.lexsort((items, keys))
            order = order[np.concatenate([[True], (np.diff(keys[order]) != 0) | (np.diff(items[order]) != 0)])]
            keys, items = keys[order], items[order]
            packed = table["signature"].combine_chunks().take(pa.array(order))
            signatures = np.frombuffer(b"".join(packed.to_pylist()), dtype=np.uint8).reshape(len(order), -1)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            pairs = set()
            joined = np.arange(len(keys))  # the part of its bucket that an item is known to belong to
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                left = np.arange(lo, hi)
                while len(left) > 1:
                    lead, left = left[0], left[1:]
                    apart = np.flatnonzero(joined[left] != joined[lead])
                    if not len(apart):
                        break
                    near, sure = measure.screen(signatures[lead], signatures[left[apart]])
                    parts, one = np.unique(joined[left[apart[near]]], return_index=True)
                    if len(parts):
                        pairs.update((int(i), int(items[lead])) for i in items[left[apart[near]][one]])
                        own = joined[lo:hi]
                        own[np.isin(own, parts)] = joined[lead]
                    left = np.delete(left, apart[sure])
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def _verify(measure: Measure):
    """Each item's links and linked copies within a pair of blocks, and the smallest item it reaches there."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "job"):
            jobs = table["job"].to_numpy()
            out = []
            for lo, hi in zip(*(lambda c: (c[:-1], c[1:]))(np.concatenate([[0], np.flatnonzero(np.diff(jobs)) + 1, [len(jobs)]]))):
                part = table.slice(lo, hi - lo)
                items, side, copies = (part[c].to_numpy() for c in ("item", "side", "copies"))
                links = measure.linked(part["value"].combine_chunks())
                np.fill_diagonal(links, False)
                if (side > 0).any():  # two different blocks: each has its own task for the pairs inside
                    links &= side[:, None] != side
                low = items
                while True:
                    new = np.minimum(low, np.where(links, low, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
                    if (new == low).all():
                        break
                    low = new
                out.append((items, links.sum(axis=1), links @ copies, low))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)], names=["item", "links", "linked_copies", "low"])

    return run


def _candidates(rows: DataFrame, found: DataFrame, measure: Measure, work: str) -> DataFrame:
    """Components that no link leaves, of items by shared key: (item, component)."""
    near = found.filter("signature is not null").select("key", "item", "signature").repartition("key").sortWithinPartitions("key")
    hot = found.filter("signature is null").select("key", "item")
    low = written(hot.groupBy("key").agg(F.min("item").alias("b")), work, "hot")
    pairs = near.mapInArrow(_bucket_links(measure), "a bigint, b bigint").union(hot.join(low, "key").select(F.col("item").alias("a"), "b"))
    # An item has a few leads at most; linking equal sets of leads once leaves about one link for each item.
    leads = written(pairs.filter("a != b").groupBy("a").agg(F.sort_array(F.collect_set("b")).alias("leads")), work, "leads")
    sets = leads.filter("size(leads) > 1").select("leads").distinct().select(F.explode("leads").alias("a"), F.get("leads", F.lit(0)).alias("b"))
    return components(leads.select("a", F.get("leads", F.lit(0)).alias("b")).union(sets), f"{work}/candidates")


def _blocks(items: str) -> Column:
    """How many blocks a number of items takes."""
    return F.ceil(F.col(items) / BLOCK_ITEMS).cast("int")


def similar_items(rows: DataFrame, measure: Measure, work: str, counts: bool = True) -> DataFrame:
    """Items with links: (item, links, linked_copies, component), the component being its smallest item.

    `rows` has item and value, with equal items for equal values, as often as they occur. `links` counts
    other distinct items, `linked_copies` their rows. Without `counts` there are only item and component,
    and a component's work grows with its items times those outside its largest part, not with their square.
    """
    share = rows.sparkSession.sparkContext.broadcast
    counted = ", ".join(f"{c} bigint" for c in COUNTED)
    keys = KeyFilter(rows.mapInArrow(_count(measure), counted), F.col("mixed"), HOT_ROWS)
    shared = share(keys)
    paired = share(KeyFilter(rows.mapInArrow(_count(measure, shared), counted), F.col("mixed"), HOT_ROWS)) if keys.any_hot else None
    kind = rows.schema["value"].dataType.simpleString()
    found = written(rows.mapInArrow(_find(measure, shared, paired), f"key bigint, item bigint, signature binary, value {kind}"), work, "found")
    members = _candidates(rows, found, measure, work)

    values = found.filter("value is not null").groupBy("item").agg(F.first("value").alias("value"))
    if counts:
        values = values.join(rows.groupBy("item").agg(F.count("*").alias("copies")), "item")
    else:
        values = values.withColumn("copies", F.lit(1).cast("bigint"))

    def verified(placed: DataFrame, others: Column, name: str) -> DataFrame:
        """What placed items (item, component, block) are linked to in each of the `others`, an array of blocks."""
        tasks = placed.select("item", "component", "block", F.explode(others).alias("other")).select(
            "item",
            F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("job"),
            F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
        )
        compared = tasks.join(values, "item").select("job", "item", "side", "copies", "value").repartition("job").sortWithinPartitions("job")
        return written(compared.mapInArrow(_verify(measure), "item bigint, links bigint, linked_copies bigint, low bigint"), work, name)

    def grouped(links: DataFrame, name: str) -> DataFrame:
        return components(links.select(F.col("item").alias("a"), F.col("low").alias("b")), f"{work}/{name}")

    sizes = members.groupBy("component").agg(F.count("*").alias("items")).withColumn("blocks", _blocks("items"))
    placed = members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    if counts:
        links = verified(placed, every, "verified")
        sums = links.groupBy("item").agg(F.sum("links").alias("links"), F.sum("linked_copies").alias("linked_copies"))
        return sums.join(grouped(links, "groups"), "item")

    common = F.pmod(F.xxhash64("item", F.lit("common")), F.ceil(F.col("items") / COMMON_ITEMS)) == 0
    near = verified(placed.select("item", "component", F.explode(F.when(common, every).otherwise(F.array("block"))).alias("block")), F.array("block"), "near")
    # In components of several blocks, what isn't in the largest part is compared with everything.
    parts = placed.filter("blocks > 1").select("item", "component").join(grouped(near, "parts").toDF("item", "part"), "item", "left")
    parts = written(parts.withColumn("part", F.coalesce("part", "item")), work, "parted")
    largest = parts.groupBy("component", "part").agg(F.count("*").alias("main")).groupBy("component").agg(
        F.max_by("part", F.struct("main", "part")).alias("largest"), F.max("main").alias("main"), (F.sum("main") - F.max("main")).alias("rest")
    )
    main = F.col("part") == F.col("largest")
    apart = parts.join(largest.filter("rest > 0"), "component").select(
        "item", "component", main.alias("inside"), _blocks("main").alias("first"), _blocks("rest").alias("more"), F.xxhash64("item").alias("digest")
    )
    block = F.when(F.col("inside"), F.pmod("digest", "first")).otherwise(F.col("first") + F.pmod("digest", "more")).cast("int")
    others = F.sequence(F.when(F.col("inside"), F.col("first")).otherwise(0), F.col("first") + F.col("more") - 1)
    far = verified(apart.withColumn("block", block).withColumn("others", others).select("item", "component", "block", "others"), F.col("others"), "far")
    return grouped(near.union(far), "groups")
