"""Balanced shards by vector bin packing: bytes, tokens and rows are levelled jointly."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from adlake.llm.packing import token_counts
from adlake.llm.storage import written
from adlake.session import run_dir
from adlake.sources.tables import read_table

SHARDS = 16
# A unit above this part of a shard is placed before all others; there are at most 3 * SHARDS / LARGE of them.
LARGE = 1 / 1000
CELL_ROWS = 100_000
LOADS = ("bytes", "tokens", "rows")


def place(loads: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The shard of each unit, given its loads and each shard's residual capacity, which is updated.

    From the largest unit to the smallest, each goes where the dot product of its loads with the
    residual capacity is highest.
    """
    out = np.zeros(len(loads), dtype=np.int32)
    for i in np.argsort(-loads.max(axis=1, initial=0), kind="stable"):
        out[i] = shard = int((room @ loads[i]).argmax())
        room[shard] -= loads[i]
    return out


def _place_cell(room: np.ndarray, totals: np.ndarray):
    """Place the units of one cell into its part of the room that the large units left."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            units = pa.Table.from_batches(batches)
            loads = np.stack([units[c].to_numpy() for c in LOADS], axis=1) / totals
            shard = place(loads, room * (loads.sum(axis=0) / np.maximum(room.sum(axis=0), 1e-300)))
            yield from pa.table({"unit": units["unit"], "shard": pa.array(shard)}).to_batches()

    return run


def _piece(groups: DataFrame, totals: np.ndarray, shards: int) -> Column:
    """Into which piece of its group a row goes: groups over half a shard are cut, by a hash of the id."""
    share = F.greatest(*(F.col(c) / F.lit(float(t)) for c, t in zip(LOADS, totals)))
    large = groups.select("group", share.alias("share")).filter(F.col("share") > 0.5 / shards).collect()
    if not large:
        return F.lit(0)
    counts = F.create_map(*(F.lit(x) for r in large for x in (r.group, int(np.ceil(r.share * shards * 4)))))
    return F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.element_at(counts, F.col("group"))), F.lit(0))


def shard_documents(docs: DataFrame, shards: int = SHARDS, tokens: Column | None = None) -> DataFrame:
    """Deal all documents (doc_id, text) to shards: doc_id, size, text_crc32, shard, slot.

    `size` is the text's UTF-8 bytes plus 1 and `slot` its place in the shard, from 0 without gaps. Equal
    texts form a group that stays together, unless it exceeds half a shard in bytes, tokens or rows; then
    it is cut into pieces of about a quarter. `tokens` counts a text's tokens; by default they are
    estimated as its words or a quarter of its bytes, whichever is more. A null
    text weighs as an empty one. Large units are placed first; there is a fixed bound to their number. The
    others are dealt by a hash to cells, each of which fills its part of the remaining room.
    """
    spark = docs.sparkSession
    work = run_dir(spark, "shards")
    text = F.coalesce("text", F.lit(""))
    blanks = F.octet_length(text) * 2 - F.octet_length(F.replace(text, F.lit(" "))) - F.octet_length(F.replace(text, F.lit("\n")))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.coalesce(tokens if tokens is not None else F.greatest(blanks + 1, F.ceil(F.octet_length(text) / 4)), F.lit(1)).cast("bigint").alias("tokens"),
            F.xxhash64(text).alias("group"),
        ),
        work,
        "rows",
    )
    sums = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    totals = np.array([float(x or 1) for x in rows.agg(*sums).first()])
    rows = rows.withColumn("unit", F.xxhash64("group", _piece(rows.groupBy("group").agg(*sums), totals, shards)))
    units = written(rows.groupBy("unit").agg(*sums), work, "units")

    is_large = F.greatest(*(F.col(c) / F.lit(float(t)) for c, t in zip(LOADS, totals))) > LARGE / shards
    large = units.filter(is_large).orderBy("unit").collect()
    room = np.full((shards, len(LOADS)), 1 / shards)
    placed = place(np.array([[r[c] for c in LOADS] for r in large], dtype=float).reshape(-1, len(LOADS)) / totals, room)
    first = spark.createDataFrame([(r.unit, int(s)) for r, s in zip(large, placed)], "unit bigint, shard int")
    cells = max(1, round(units.count() / CELL_ROWS))
    rest = units.filter(~is_large).repartition(cells, "unit").mapInArrow(_place_cell(np.maximum(room, 0), totals), "unit bigint, shard int")

    dealt = rows.join(first.union(rest), "unit").select("doc_id", "size", "text_crc32", "shard")
    parts = max(1, round(totals[2] / CELL_ROWS))
    dealt = written(dealt.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))), work, "dealt")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = dealt.withColumn("within", within).join(starts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"))


def balanced_shards(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The shard and slot of every document, sizes levelled; without a tokenizer's folder tokens are estimated."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    tokens = token_counts(tokenizer_dir)("text") if tokenizer_dir else None
    out = shard_documents(read_table(spark, folder, "documents"), tokens=tokens)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
