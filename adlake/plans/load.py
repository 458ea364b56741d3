"""Loading landed JSON Lines into the month-partitioned fact table.

Batch preparation parses only the key and ordering fields of every line,
keeps one line per key with a grouped max (partial aggregation absorbs hot
keys), and parses the full 96 fields only for the surviving lines. A load writes
the lines with their keys once, and both its rejects and its rows come from there. The upsert
reads just the months the batch touches, writes their merged rows beside them and
switches the table to a version with the new months, so other months' files are
never rewritten and readers see a load as a whole or not at all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from adlake.functions.jsonline import field_texts, is_blank, parse_objects
from adlake.operators.dedup import keep_greatest
from adlake.operators.merge import merge_upsert
from adlake.operators.quality import any_null, null_key_rejects
from adlake.operators.shape import as_instant, parse_timestamps, with_month
from adlake.schemas import (
    FACT_COLUMNS, FACT_KEY, FACT_MONTH_SCHEMA, FACT_SCHEMA, INSIGHT_FIELDS, MONTH_COLUMN, STAMP_COLUMN, TIME_FIELDS,
)
from adlake.sinks import versions
from adlake.sinks.fs import remove_owned
from adlake.sinks.tables import overwrite_staging
from adlake.sources.landing import run_instant

_ORDER_FIELDS = (*FACT_KEY, "updated_time")


def key_rows(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their typed key and `updated_time`, keeping the raw line."""
    rows = parse_objects(lines.filter(~is_blank(F.col("line"))), _ORDER_FIELDS)
    out = rows.select(*lines.columns, *field_texts("_j", _ORDER_FIELDS))
    return parse_timestamps(out, ("date_start", "date_stop", "updated_time"))


def by_run_order() -> list[Column | str]:
    """Within one run: latest `updated_time` (NULL last), then greatest line text, then the earliest line."""
    return ["updated_time", "line", "object_path", -F.col("line_no")]


def by_object_order() -> list[Column | str]:
    """Across runs: the most recently updated object, then greater path, then as within a run."""
    return ["updated_at", "object_path", "updated_time", "line", -F.col("line_no")]


def full_rows(survivors: DataFrame, as_of, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parse surviving lines into fact rows: 96 fields, four instants, the extraction stamp.

    `as_of` is an instant (literal) or a column of the survivors.
    """
    parsed = parse_objects(survivors.select("line", *extra, as_instant(as_of).alias(STAMP_COLUMN)), INSIGHT_FIELDS)
    rows = parsed.select(*extra, *field_texts("_j", INSIGHT_FIELDS), STAMP_COLUMN)
    return parse_timestamps(rows, TIME_FIELDS).select(*extra, *FACT_COLUMNS)


@dataclass(frozen=True)
class Batch:
    """A load's lines with their typed keys; `reduce` makes deduplicated fact rows of those that may be loaded."""

    keyed: DataFrame
    reduce: Callable[[DataFrame], DataFrame]
    reject_null_keys: bool = True

    @property
    def rows(self) -> DataFrame:
        return self.reduce(self.keyed.filter(~any_null()) if self.reject_null_keys else self.keyed)

    @property
    def rejects(self) -> DataFrame:
        """Lines with a NULL key column, unless such keys are loaded."""
        return null_key_rejects(self.keyed if self.reject_null_keys else self.keyed.limit(0))

    def written(self, folder: str) -> Batch:
        """The same batch over a table of its lines and keys, so that no line is parsed for its key again."""
        self.keyed.write.parquet(folder)
        return replace(self, keyed=self.keyed.sparkSession.read.schema(self.keyed.schema).parquet(folder))


def prepare_batch(
    lines: DataFrame,
    as_of,
    listing: DataFrame | None = None,
    reject_null_keys: bool = True,
    order: list[Column | str] | None = None,
) -> Batch:
    """Parse, type and stamp landed lines and keep one line per key.

    With `listing`, ties between objects go to the most recently updated one
    (then the greater path); otherwise to the latest `updated_time`, then the
    greatest line text. With `reject_null_keys`, lines with a NULL key column
    are set aside as rejects; otherwise NULL keys group together like any key.
    """
    k = key_rows(lines)
    if listing is not None:
        k = k.join(listing.select("object_path", "updated_at"), "object_path", "left")
    if order is None:
        order = by_object_order() if listing is not None else by_run_order()

    def reduce(keyed: DataFrame) -> DataFrame:
        return full_rows(keep_greatest(keyed, FACT_KEY, order, carry=["line", "object_path", "line_no"]), as_of)

    return Batch(k, reduce, reject_null_keys)


@dataclass
class LoadReport:
    """What a load did: where the table is and the counts observed on the way."""

    target: str
    skipped: bool = False
    created: bool = False
    staged_rows: int | None = None
    rejected_rows: int | None = None
    target_rows: int | None = None
    months: list = field(default_factory=list)


def read_fact(spark: SparkSession, path: str, with_month_column: bool = False) -> DataFrame:
    """Read the newest version of the month-partitioned fact table in its declared schema."""
    df = versions.read(spark, path, FACT_MONTH_SCHEMA)
    return df if with_month_column else df.select(*FACT_COLUMNS)


def upsert_months(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys=FACT_KEY,
    preserve=(STAMP_COLUMN,),
    reject_duplicates: bool = False,
    schema=FACT_SCHEMA,
) -> tuple[bool, list]:
    """Upsert `batch` into the month-partitioned `table`, rewriting only the batch's months.

    Creates the table from the batch when it does not exist. Returns
    (created, months touched). The months' merged rows are written once, beside the old ones, and become
    visible together when the table's version is switched; if the load fails before, the table is as it was.
    """
    base = versions.newest(spark, table)
    batch = with_month(batch)
    if base is None:
        versions.replace_months(batch, table, None)
        return True, []
    months = [r[0] for r in batch.select(MONTH_COLUMN).distinct().collect()]
    if not months:
        return False, []
    target = pruned_target(spark, table, months, schema)
    merged = merge_upsert(target, batch.drop(MONTH_COLUMN), keys, preserve, reject_duplicates=reject_duplicates)
    versions.replace_months(merged, table, base)
    return False, months


def pruned_target(spark: SparkSession, table: str, months: list, schema=FACT_SCHEMA) -> DataFrame:
    """The rows of `months` (None meaning the NULL month), read with a partition filter so no other month is scanned."""
    known = [m for m in months if m is not None]
    touched = F.col(MONTH_COLUMN).isin(known) if known else F.lit(False)
    if None in months:
        touched = touched | F.col(MONTH_COLUMN).isNull()
    return versions.read(spark, table, _with_month(schema)).filter(touched).drop(MONTH_COLUMN)


def _with_month(schema):
    if MONTH_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(MONTH_COLUMN, T.DateType(), True)])


def load_batch(
    spark: SparkSession,
    batch: Batch,
    table: str,
    work: str,
    rejects_table: str | None = None,
    rejects_mode: str = "append",
) -> LoadReport:
    """Write the batch's lines with their keys, then its rejects and its staged rows from there, and create or upsert the fact table.

    Both working tables belong to the run and are dropped afterwards, on success and on
    failure.
    """
    report = LoadReport(target=table)
    stage, keyed = (f"{work}/{name}-{uuid.uuid4().hex[:8]}" for name in ("staging", "keyed"))
    try:
        if rejects_table is not None:
            batch = batch.written(keyed)
            obs_r = Observation("rejected")
            batch.rejects.observe(obs_r, F.count(F.lit(1)).alias("rows")).write.mode(rejects_mode).parquet(rejects_table)
            report.rejected_rows = int(obs_r.get.get("rows", 0))
        obs = Observation("staged")
        overwrite_staging(batch.rows, stage, obs)
        report.staged_rows = int(obs.get.get("rows", 0))
        staged = spark.read.schema(FACT_SCHEMA).parquet(stage)
        report.created, report.months = upsert_months(spark, table, staged)
    finally:
        remove_owned(spark, stage)
        remove_owned(spark, keyed)
    report.target_rows = read_fact(spark, table).count()
    return report


def seed_fact_table(fact: DataFrame, table: str) -> None:
    """Store an existing fact snapshot as the first version of the month-partitioned table."""
    versions.replace_months(fact.select(*FACT_COLUMNS), table, None)


def merge_partial_columns(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    keys,
    except_columns=(),
    work: str | None = None,
    schema=FACT_SCHEMA,
) -> tuple[bool, list]:
    """Upsert rows carrying only some columns; `except_columns` are insert-only.

    Columns absent from `rows` keep their value on a match and are NULL on
    insert. Raises when `rows` holds a key twice. A missing table is created
    empty from `schema` first. The caller's DataFrame is never modified.
    """
    types = {f.name: f.dataType for f in schema.fields}
    typed = rows.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in rows.columns])
    if versions.newest(spark, table) is None:
        versions.replace_months(spark.createDataFrame([], schema), table, None)
    work = work or f"{table}-work"
    batch = f"{work}/partial-{uuid.uuid4().hex[:8]}"
    try:
        typed.write.parquet(batch)  # read several times below
        return upsert_months(
            spark, table, spark.read.schema(typed.schema).parquet(batch), keys=keys,
            preserve=tuple(except_columns) + (STAMP_COLUMN,), reject_duplicates=True, schema=schema,
        )
    finally:
        remove_owned(spark, batch)


def replay_runs(listing: DataFrame, lines: DataFrame) -> Batch:
    """All landed runs folded into one batch, equal to applying each run's batch in run order.

    A run is the instant in an object's path. Applying per-run upserts in
    order leaves each key with the winning row of the latest run that
    carried it (within a run: latest `updated_time`, then greatest line
    text) and, for keys not yet stored, the stamp of the earliest such run.
    So one grouped pass gives the winners (max of run instant, then the
    within-run order) and the first runs (min), and a single upsert applies
    them. Rows are stamped with their key's first run; NULL-key rows are
    rejected.
    """
    runs = listing.select("object_path", run_instant(F.col("object_path")).alias("run_instant"))
    k = key_rows(lines).join(runs.filter(F.col("run_instant").isNotNull()), "object_path")
    order = ["run_instant", *by_run_order()]
    best = F.max(F.struct(*[F.col(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)],
                          "line_no"))

    def reduce(keyed: DataFrame) -> DataFrame:
        survivors = keyed.groupBy(*FACT_KEY).agg(best.alias("_b"), F.min("run_instant").alias("first_run")).select(
            *FACT_KEY, "_b.line", "_b.object_path", "_b.line_no", "first_run"
        )
        return full_rows(survivors, F.col("first_run"))

    return Batch(k, reduce)
