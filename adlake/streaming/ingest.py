"""Incremental ingest of landing objects as a Structured Streaming file stream.

New JSON Lines objects are picked up oldest first (by modification time) in
micro-batches. Each micro-batch is parsed against the declared insight
schema, stamped with a given instant or the batch's own time, has its NULL-key rows written to a
rejects folder, is reduced to one row per key (most recently modified object
first, then the greater path, then the latest `updated_time`, then the
greatest line text) and is upserted into the month-partitioned fact table.

The checkpoint records which objects were processed, so a restart reads only
new ones. `foreachBatch` is at-least-once: replaying a micro-batch rewrites
its rejects folder and re-applies an upsert whose result is unchanged,
because matched keys keep their stored extraction stamp and NULL-key rows
never reach the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.plans import load
from adlake.session import prepare
from adlake.sinks.fs import size_of


BUNDLE = "object_path string, line_no int, line string, updated_at timestamp"
MAX_BYTES = 64 << 30
MERGES = 4


def bytes_per_batch(spark: SparkSession, landing_dir: str, least: int) -> int:
    """Size of micro-batches that takes all files of `landing_dir` in about `MERGES` batches, but at least `least` bytes each.

    Every batch rewrites the months it touches. Batches of one fixed size would become more as the landing grows,
    each with a larger table to rewrite, so that the work would grow with the square of the landing.
    """
    size, files = size_of(spark, landing_dir)
    # A batch ends before the file that would exceed its size, so there is room for two average files more.
    return max(least, size // MERGES + 2 * size // max(files, 1))


def landing_stream(spark: SparkSession, landing_dir: str, max_bytes_per_trigger: int = MAX_BYTES, bundled: bool = False) -> DataFrame:
    """Lines of landing objects as they arrive, with their object path and modification time.

    Objects are found at any depth, as in a bucket laid out
    `<prefix>/<run>/<source>.jsonl`. Lines are split on LF only, so a legacy line
    keeps its trailing CR. With `bundled`, files are Parquet and hold the lines of
    many small objects, each line with its object's path and exact update time.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if bundled:
        return reader.schema(BUNDLE).parquet(landing_dir)
    return reader.option("lineSep", "\n").text(landing_dir).select(
        F.col("_metadata.file_path").alias("object_path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("updated_at"),
    )


def apply_micro_batch(spark: SparkSession, lines: DataFrame, batch_id: int, table: str, work: str,
                      rejects_dir: str, as_of=None) -> load.LoadReport:
    """Parse, stamp, reject, deduplicate and upsert one micro-batch; its files are read once."""
    batch = load.prepare_batch(lines, as_of or dt.datetime.now(dt.timezone.utc), order=load.by_object_order())
    return load.load_batch(spark, batch, table, f"{work}/batch-{batch_id}", f"{rejects_dir}/batch={batch_id}", "overwrite")


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    checkpoint: str,
    rejects_dir: str,
    work: str,
    max_bytes_per_trigger: int = MAX_BYTES,
    bundled: bool = False,
    as_of=None,
) -> int:
    """Process every available landing object, then stop; returns the number of micro-batches run.

    A micro-batch takes files up to `max_bytes_per_trigger`, or one file that is larger; see `landing_stream` for `bundled`.
    New keys are stamped with the instant `as_of`, or else with the time of their batch.
    """
    prepare(spark)
    seen = []

    def each(df: DataFrame, batch_id: int) -> None:
        apply_micro_batch(df.sparkSession, df, batch_id, table, work, rejects_dir, as_of)
        seen.append(batch_id)

    q = (
        landing_stream(spark, landing_dir, max_bytes_per_trigger, bundled)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return len(seen)
