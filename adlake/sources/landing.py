"""The landing bucket: object listing, object choice, raw text and JSON Lines parsing.

The listing has one row per object (`object_path`, `size_bytes`, `created_at`,
`updated_at`); the content has one row per physical line (`object_path`,
`line_no`, `line`). Two layouts exist:

* `ads2/<run start, local time with offset>/<system_user_id>.jsonl`
* `ads1/<local date>/<system_user_id>-<HHMM>.jsonl` (legacy)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from adlake.functions.instants import parse_iso_instant
from adlake.functions.jsonline import field_texts, is_blank, parse_objects
from adlake.schemas import INSIGHT_FIELDS

PREFIXES: tuple[str, ...] = ("ads1/", "ads2/")
LEGACY_OFFSET = "+07:00"

_ADS2 = r"^ads2/([^/]+)/([^/]+)\.jsonl$"
_ADS1 = r"^ads1/(\d{4}-\d{2}-\d{2})/([^/]+)-(\d{2})(\d{2})\.jsonl$"


def run_instant(path: Column) -> Column:
    """Instant of the run that wrote an object, from its path; NULL for other layouts."""
    ads2 = parse_iso_instant(F.regexp_extract(path, _ADS2, 1))
    ads1 = parse_iso_instant(
        F.concat(
            F.regexp_extract(path, _ADS1, 1), F.lit("T"),
            F.regexp_extract(path, _ADS1, 3), F.lit(":"), F.regexp_extract(path, _ADS1, 4),
            F.lit(":00" + LEGACY_OFFSET),
        )
    )
    return F.when(path.rlike(_ADS2), ads2).when(path.rlike(_ADS1), ads1)


def source_id(path: Column) -> Column:
    """The system user id in an object's name, kept as text; NULL for other layouts."""
    return (
        F.when(path.rlike(_ADS2), F.regexp_extract(path, _ADS2, 2))
        .when(path.rlike(_ADS1), F.regexp_extract(path, _ADS1, 2))
    )


def path_partitions(listing: DataFrame) -> DataFrame:
    """Partition columns of each object: prefix, run instant, source id and emptiness."""
    p = F.col("object_path")
    run = run_instant(p)
    return listing.select(
        "object_path",
        F.concat(F.substring_index(p, "/", 1), F.lit("/")).alias("prefix"),
        run.alias("run_instant"),
        F.when(run.isNotNull(), source_id(p)).alias("system_user_id"),
        (F.col("size_bytes") == 0).alias("is_empty"),
    )


def latest_per_prefix(listing: DataFrame, prefixes: Sequence[str] = PREFIXES) -> DataFrame:
    """The most recently updated object under each prefix, at any depth; ties go to the greater path.

    A prefix without objects gives no row. One grouped max per prefix, so the
    listing is reduced map-side before the shuffle.
    """
    pref = F.array(*[F.lit(p) for p in prefixes])
    matched = listing.select(
        F.explode(F.filter(pref, lambda x: F.col("object_path").startswith(x))).alias("prefix"),
        "updated_at", "object_path", "size_bytes",
    )
    best = F.max(F.struct("updated_at", "object_path", "size_bytes")).alias("b")
    return matched.groupBy("prefix").agg(best).select("prefix", "b.object_path", "b.updated_at", "b.size_bytes")


def newest_run(listing: DataFrame, prefix: str = "ads2/") -> DataFrame:
    """Every object of the newest run under `prefix` (zero-byte objects included).

    The newest instant is one aggregated row, so joining it back is a
    broadcast of a single row.
    """
    runs = listing.filter(F.col("object_path").startswith(prefix)).withColumn(
        "run_instant", run_instant(F.col("object_path"))
    )
    top = runs.agg(F.max("run_instant").alias("top"))
    return runs.join(F.broadcast(top), runs["run_instant"] == top["top"]).select(
        "object_path", "run_instant",
        source_id(F.col("object_path")).alias("system_user_id"),
        "size_bytes", "updated_at",
    )


def lines_of(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines of the chosen objects.

    The smallest and greatest chosen path become a range filter that reaches
    the Parquet scan, so row groups outside it are skipped; a semi join then
    picks the objects, however many there are.
    """
    chosen = objects.select("object_path").distinct()
    low, high = chosen.agg(F.min("object_path"), F.max("object_path")).first()
    near = lines.filter(F.col("object_path").between(F.lit(low).cast("string"), F.lit(high).cast("string")))
    return near.join(chosen, "object_path", "left_semi")


_STRIP = "[ \t\r\n]"


def raw_text_pieces(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Pieces of each object's text once stripped of surrounding whitespace and split on LF.

    An object's text is its lines in order, each followed by LF. Stripping
    removes leading and trailing whitespace-only lines and the outer
    whitespace of the first and last remaining lines; inner lines are kept as
    they are. Computed per line from each object's first and last non-blank
    line numbers, so no object's text is ever assembled in one place. A
    zero-byte or all-whitespace object gives one empty piece.
    """
    solid = ~F.col("line").rlike("^" + _STRIP + "*$")
    span = lines.groupBy("object_path").agg(
        F.min(F.when(solid, F.col("line_no"))).alias("first"),
        F.max(F.when(solid, F.col("line_no"))).alias("last"),
    )
    kept = lines.join(span, "object_path").filter(F.col("line_no").between(F.col("first"), F.col("last")))
    text = F.col("line")
    text = F.when(F.col("line_no") == F.col("first"), F.regexp_replace(text, "^" + _STRIP + "+", "")).otherwise(text)
    text = F.when(F.col("line_no") == F.col("last"), F.regexp_replace(text, _STRIP + "+$", "")).otherwise(text)
    pieces = kept.select(
        "object_path", (F.col("line_no") - F.col("first") + 1).cast("int").alias("piece_no"), text.alias("text")
    )
    has_text = span.filter(F.col("first").isNotNull()).select("object_path")
    empty = listing.select("object_path").join(has_text, "object_path", "left_anti").select(
        "object_path", F.lit(1).alias("piece_no"), F.lit("").alias("text")
    )
    return pieces.unionByName(empty)


def scan_insight_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parse non-blank landed lines into the 96 insight strings, permissively.

    Absent keys and JSON null give NULL, unknown keys are dropped, non-string
    values give their JSON text, and a line that is not exactly one JSON
    object gives a row that is NULL in every field. Blank lines give no row.
    """
    rows = parse_objects(lines.filter(~is_blank(F.col("line"))), INSIGHT_FIELDS)
    extra = ["line"] if keep_line else []
    return rows.select("object_path", "line_no", *extra, *field_texts("_j", INSIGHT_FIELDS))


def union_batches(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; columns missing from a part are NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
