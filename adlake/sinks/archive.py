"""A compact archive of landing objects: every distinct line once, and what it takes to restore each object.

`lines` has each line with its id (a SHA-256 digest) and its copies, `places` the ids of every object's lines, and
`objects` the listing, zero-byte objects included. All are written in few large files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def _line_id() -> Column:
    return F.unhex(F.sha2("line", 256))


def write_archive(listing: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write the archive to a new folder, check it, and return its lines.

    `copies` counts all occurrences; `first_object`, `first_seen` and `last_seen` come from the listed objects that hold the
    line, of equal update times the smaller path. Only the ids of lines meet the listing; a line's text moves
    once, after each task has reduced its own copies. Raises if the archive doesn't hold every line at its place.
    """
    spark = lines.sparkSession
    lines.select("object_path", "line_no", _line_id().alias("line_id")).hint("rebalance").write.parquet(f"{path}/places")
    listing.hint("rebalance").write.parquet(f"{path}/objects")
    places = spark.read.parquet(f"{path}/places")
    listed = F.when(F.col("updated_at").isNotNull(), F.struct("updated_at", "object_path"))
    seen = places.join(listing.select("object_path", "updated_at"), "object_path", "left").groupBy("line_id").agg(
        F.count("*").alias("copies"), F.min(listed).alias("first"), F.max("updated_at").alias("last_seen")
    )
    distinct = lines.select(_line_id().alias("line_id"), "line").distinct()
    distinct.join(seen, "line_id").select(
        "line_id", "line", "copies", F.col("first.object_path").alias("first_object"), F.col("first.updated_at").alias("first_seen"), "last_seen"
    ).hint("rebalance").write.parquet(f"{path}/lines")
    check_archive(lines, spark, path)
    return spark.read.parquet(f"{path}/lines")


def _fingerprint(places: DataFrame) -> tuple:
    """Number and summed hashes of (object, line number, line id), whatever their order."""
    each = F.xxhash64("object_path", "line_no", "line_id").cast("decimal(38,0)")
    return tuple(places.agg(F.count("*"), F.sum(each)).first())


def check_archive(lines: DataFrame, spark: SparkSession, path: str) -> None:
    """Raise unless every line has its place in the archive, and every place its text."""
    archived = spark.read.parquet(f"{path}/lines")
    wanted = _fingerprint(lines.select("object_path", "line_no", _line_id().alias("line_id")))
    placed = _fingerprint(spark.read.parquet(f"{path}/places"))
    copies, wrong = archived.agg(F.coalesce(F.sum("copies"), F.lit(0)), F.count_if(_line_id() != F.col("line_id"))).first()
    if wanted != placed or copies != wanted[0] or wrong:
        raise RuntimeError(f"the archive in {path} lacks lines: {wanted[0]} landed, {placed[0]} placed, {copies} with text, {wrong} changed")


def restore_objects(spark: SparkSession, path: str) -> DataFrame:
    """The archived objects line by line: (object_path, line_no, line); a zero-byte object has one row with NULLs."""
    places, lines, objects = (spark.read.parquet(f"{path}/{name}") for name in ("places", "lines", "objects"))
    filled = places.join(lines.select("line_id", "line"), "line_id").select("object_path", "line_no", "line")
    empty = objects.select("object_path").join(places, "object_path", "left_anti")
    return filled.unionByName(empty, allowMissingColumns=True)
