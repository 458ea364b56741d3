"""Data-quality checks and audits over landed rows and the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from adlake.functions.jsonline import is_blank, is_json_object
from adlake.schemas import FACT_KEY, INSIGHT_FIELDS
from adlake.sources.landing import source_id


def any_null(keys: Sequence[str] = FACT_KEY) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def null_key_rejects(parsed: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Rows with a NULL key column, listing which keys are NULL and whether the line was malformed.

    `parsed` holds `object_path`, `line_no`, `line` and typed key columns.
    """
    names = F.array_compact(F.array(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys]))
    return parsed.filter(any_null(keys)).select(
        "object_path", "line_no", names.alias("null_columns"), (~is_json_object(F.col("line"))).alias("malformed")
    )


def duplicate_keys(parsed: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Keys carried by two or more rows, with their count of rows, distinct lines, objects and sources.

    Distinct lines are counted by their SHA-256 digest: each distinct count
    ships its own copy of the row through the shuffle, and the digest keeps
    that copy at 64 characters instead of the whole line.
    """
    ok = parsed.filter(~any_null(keys)).select(
        *keys, "object_path", F.sha2(F.col("line"), 256).alias("_v"), source_id(F.col("object_path")).alias("_src")
    )
    agg = ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_v").alias("n_versions"),
        F.count_distinct("object_path").alias("n_objects"),
        F.count_distinct("_src").alias("n_sources"),
    )
    return agg.filter(F.col("n_rows") >= 2)


def stale_updates(batch: DataFrame, target: DataFrame, keys: Sequence[str] = FACT_KEY,
                  ts: str = "updated_time") -> DataFrame:
    """Matched keys whose incoming `ts` is earlier than the stored one (both set): the upsert would still overwrite."""
    b = batch.filter(~any_null(keys)).select(*keys, F.col(ts).alias("batch_updated_time"))
    t = target.filter(~any_null(keys)).select(*keys, F.col(ts).alias("target_updated_time"))
    j = b.join(t, list(keys))
    return j.filter(F.col("batch_updated_time") < F.col("target_updated_time")).select(
        *keys, "target_updated_time", "batch_updated_time"
    )


def field_conformance(listing: DataFrame, lines: DataFrame, known: Sequence[str] = INSIGHT_FIELDS) -> DataFrame:
    """Per object: lines, blank, malformed, unknown-key, incomplete and EMPTY-marker lines.

    Each line's flags are computed once (the JSON checks sit behind a
    one-element generator so they are not re-evaluated per aggregate), summed
    per object with one grouped aggregate (combined map-side), then joined to
    the listing so zero-byte objects report zeros.
    """
    known_arr = F.array(*[F.lit(k) for k in known])
    line = F.col("line")
    checked = lines.select(
        "object_path", "line",
        F.explode(F.array(F.struct(is_blank(line).alias("blank"), is_json_object(line).alias("obj")))).alias("_c"),
    ).select("object_path", "line", "_c.blank", (~F.col("_c.blank") & F.col("_c.obj")).alias("obj"))
    keys = F.when(F.col("obj"), F.json_object_keys(line))
    flags = checked.select(
        "object_path", "blank", "obj",
        F.coalesce(F.exists(keys, lambda k: ~F.array_contains(known_arr, k)), F.lit(False)).alias("unknown"),
        F.coalesce(F.size(F.array_intersect(F.array_distinct(keys), known_arr)) < len(known), F.lit(False)).alias("incomplete"),
        (F.col("obj") & F.coalesce(F.get_json_object(line, "$.data_status") == "EMPTY", F.lit(False))).alias("marker"),
    )

    def n(c) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    per = flags.groupBy("object_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        n(F.col("blank")).alias("blank_lines"),
        n(~F.col("blank") & ~F.col("obj")).alias("malformed_lines"),
        n(F.col("unknown")).alias("unknown_key_lines"),
        n(F.col("incomplete")).alias("incomplete_lines"),
        n(F.col("marker")).alias("marker_lines"),
    )
    counts = ["line_count", "blank_lines", "malformed_lines", "unknown_key_lines", "incomplete_lines", "marker_lines"]
    out = listing.select("object_path").join(per, "object_path", "left")
    return out.select("object_path", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor exactly one JSON object, with their UTF-8 length."""
    line = F.col("line")
    bad = lines.filter(~is_blank(line) & ~is_json_object(line))
    return bad.select("object_path", "line_no", "line", F.octet_length(line).cast("int").alias("n_bytes"))


def rows_per_month(fact: DataFrame, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Rows, NULL-key rows and distinct full keys per UTC month of `date_start` (NULL month included)."""
    month = F.trunc(F.to_date("date_start"), "month")
    return fact.groupBy(month.alias("date_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(any_null(keys), 1).otherwise(0)).cast("long").alias("null_key_rows"),
        F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
    )
