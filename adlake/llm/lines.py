"""Line deduplication: later occurrences of three consecutive lines are removed from all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adlake.sources.tables import read_table

WINDOW_LINES = 3


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _windows(lines: Column) -> Column:
    """Position and two hashes of every window of consecutive lines that aren't all blank."""
    hashed = F.transform(
        lines, lambda x: F.when(F.trim(x) != "", F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b")))
    )

    def window(h: Column, i: Column) -> Column:
        own = [F.get(h, i + k) for k in range(WINDOW_LINES)]
        return F.when(
            F.coalesce(*own).isNotNull(),
            F.struct(i.alias("at"), F.xxhash64(*(x["a"] for x in own), *(x.isNull() for x in own)).alias("a"), F.hash(*(x["b"] for x in own)).alias("b")),
        )

    starts = F.when(F.size(lines) >= WINDOW_LINES, F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES))
    return _let(hashed, lambda h: F.transform(starts, lambda i: window(h, i)))


def _covered(starts: Column) -> Column:
    """A flag for each line up to the last removed one, from the sorted starts of removed windows."""

    def stretch(start: Column, k: Column) -> Column:
        before = F.coalesce(F.get(starts, k - 1) + WINDOW_LINES, F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(False), F.greatest(start - before, F.lit(0))),
            F.array_repeat(F.lit(True), start + WINDOW_LINES - F.greatest(start, before)),
        )

    return F.flatten(F.transform(starts, stretch))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove lines that lie in a later occurrence of a three-line window: (row, n_lines, n_removed, text).

    `row` holds the input row, whatever its columns are called. Windows overlap and are compared over
    all documents; the first occurrence is that with the smallest id (null before all), then text hash,
    then line. Every distinct line stays at least once. Windows of blank lines only don't count; null,
    empty and shorter texts have no windows and stay as they are. Rows with equal id and text count as
    one document and get the same result.
    """
    own = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    key, body = F.col(f"row.{doc_id}"), F.col(f"row.{text}")
    lines = F.split(body, "\n")
    windows = (
        own.select(key.alias("id"), F.xxhash64(body).alias("digest"), _windows(lines).alias("windows"))
        .select("id", "digest", F.explode("windows").alias("w"))  # in a select of its own: no text is copied for each window
        .filter("w is not null")
        .select("id", "digest", "w.at", "w.a", "w.b")
    )
    place = F.struct("id", "digest", "at")
    firsts = windows.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    later = windows.join(firsts.drop("last"), ["a", "b"]).filter(~place.eqNullSafe(F.col("first")))
    removed = later.groupBy("id", "digest").agg(F.sort_array(F.collect_set("at")).alias("starts"))

    joined = own.join(
        removed.hint("shuffle_hash"), key.eqNullSafe(F.col("id")) & (F.xxhash64(body) == F.col("digest")), "left"
    )
    kept = _let(_covered(F.col("starts")), lambda c: F.filter(lines, lambda _, i: ~F.coalesce(F.get(c, i), F.lit(False))))
    n_lines = F.when(body != "", F.size(lines)).otherwise(0)
    return joined.select(
        "row",
        F.coalesce(n_lines, F.lit(0)).alias("n_lines"),
        F.when(F.col("starts").isNotNull(), kept).alias("kept"),
    ).select(
        "row",
        "n_lines",
        F.when(F.col("kept").isNotNull(), F.col("n_lines") - F.size("kept")).otherwise(0).alias("n_removed"),
        F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(body).alias("text"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines of repeated passages: (doc_id, n_lines, n_removed, text)."""
    out = drop_repeated_lines(read_table(spark, folder, "documents"))
    return out.select("row.doc_id", "n_lines", "n_removed", "text")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with their remaining text, and with n_chars to match; those left without any text go."""
    out = drop_repeated_lines(docs).filter("n_removed = 0 or trim(text) != ''")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return out.select(*(F.when(F.col("n_removed") > 0, new[c]).otherwise(F.col(f"row.{c}")).alias(c) if c in new else F.col(f"row.{c}") for c in docs.columns))
