"""Micro-batches of the file stream."""

import os

from pyspark.sql import functions as F

from adlake.streaming.ingest import landing_stream


def test_a_very_large_file_has_a_batch_of_its_own(spark, scratch):
    sizes = [100, 100, 100, 5000, 100, 100, 100, 100]
    os.mkdir(f"{scratch}/in")
    for k, size in enumerate(sizes):
        with open(f"{scratch}/in/{k}.jsonl", "w") as f:
            f.write("x" * (size - 1) + "\n")
        os.utime(f"{scratch}/in/{k}.jsonl", (1_700_000_000 + k,) * 2)
    batches = []

    def each(df, _):
        batches.append([r.n for r in df.groupBy("object_path").agg((F.sum(F.length("line")) + 1).alias("n")).orderBy("object_path").collect()])

    stream = landing_stream(spark, f"{scratch}/in", max_bytes_per_trigger=300)
    stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start().awaitTermination()
    assert batches == [[100, 100, 100], [5000], [100, 100, 100], [100]]
