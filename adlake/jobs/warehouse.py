"""Jobs that load landed lines into the fact table, and audits of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.functions import localtime as lt
from adlake.functions.jsonline import field_texts, is_blank, parse_objects
from adlake.jobs.common import REPORT_AS_OF, new_run, tables
from adlake.jobs import sqlparts as _q
from adlake.operators import quality
from adlake.operators.dedup import keep_greatest
from adlake.operators.entities import normalize_campaign
from adlake.operators.merge import merge_upsert as merge_frames
from adlake.operators.shape import align_to_schema as align_op, as_fields, as_instant, normalize_for_append as normalize_op
from adlake.plans import load
from adlake.schemas import CAMPAIGN_FIELDS, FACT_COLUMNS, FACT_KEY, FACT_LEAD, FACT_SCHEMA, MONTH_COLUMN, STAMP_COLUMN
from adlake.session import ZONE
from adlake.sinks import tables as sinks
from adlake.sinks.fs import remove_owned
from adlake.sources import landing
from adlake.sources.catalog import profile_tables, register_existing, run_sql

MONTH_LEAD = (*FACT_LEAD, MONTH_COLUMN)


def _warehouse(spark: SparkSession, job: str, fact: DataFrame) -> tuple[str, str]:
    """A run folder holding the month-partitioned fact table seeded from the current snapshot."""
    run = new_run(spark, job)
    table = f"{run}/campaign_metrics"
    load.seed_fact_table(fact, table)
    return run, table


def _newest_run_batch(listing: DataFrame, lines: DataFrame, as_of) -> tuple[DataFrame, load.Batch]:
    objects = landing.newest_run(listing)
    return objects, load.prepare_batch(landing.lines_of(lines, objects), as_of)


def _load(spark, job, folder, choose, as_of) -> tuple[str, load.LoadReport | None, DataFrame]:
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    run, table = _warehouse(spark, job, fact)
    objects = choose(listing)
    if objects.isEmpty():
        return table, None, objects
    batch = load.prepare_batch(landing.lines_of(lines, objects), as_of)
    report = load.load_batch(spark, batch, table, run, rejects_table=f"{run}/rejects")
    return table, report, objects


def landing_to_warehouse(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Load the newest landing run into the fact table and return the whole table.

    Lines are parsed and typed, stamped with `as_of`, NULL-key rows go to a
    rejects table, one row per key survives (latest `updated_time`, then
    greatest line text), the batch is staged and upserted; nothing happens
    when the run has no object.
    """
    table, _, _ = _load(spark, "landing_to_warehouse", folder, landing.newest_run, as_of)
    return as_fields(load.read_fact(spark, table), FACT_LEAD)


def latest_files_load(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The load over the newest object under each prefix (at most two objects)."""
    table, _, _ = _load(spark, "latest_files_load", folder, landing.latest_per_prefix, as_of)
    return as_fields(load.read_fact(spark, table), FACT_LEAD)


def load_audit_counts(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Counts around the newest-run load: lines per source, rejected, staged and target rows."""
    table, report, objects = _load(spark, "load_audit_counts", folder, landing.newest_run, as_of)
    (lines,) = tables(spark, folder, "landing_lines")
    solid = landing.lines_of(lines, objects).filter(~is_blank(F.col("line")))
    per_obj = solid.groupBy("object_path").agg(F.count(F.lit(1)).alias("n"))
    per_src = (
        objects.join(per_obj, "object_path", "left")
        .groupBy("system_user_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"))
        .select(F.lit("source").alias("scope"), "system_user_id", "row_count")
    )
    r = report or load.LoadReport(target=table, staged_rows=0, rejected_rows=0,
                                  target_rows=load.read_fact(spark, table).count())
    totals = spark.createDataFrame(
        [("rejected", None, r.rejected_rows or 0), ("staged", None, r.staged_rows or 0),
         ("target_after", None, r.target_rows or 0)],
        "scope string, system_user_id string, row_count bigint",
    )
    return per_src.unionByName(totals)


def with_all_lines(spark: SparkSession, folder: str, job: str, as_of=REPORT_AS_OF) -> DataFrame:
    """A copy of the fact table into which every landed line is upserted, one row per key (NULL keys kept and inserted)."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    run, table = _warehouse(spark, job, fact)
    batch = load.prepare_batch(lines, as_of, listing=listing, reject_null_keys=False)
    load.load_batch(spark, batch, table, run)
    return load.read_fact(spark, table)


def merge_upsert(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Upsert every landed line, one row per key (NULL keys kept and inserted), into the fact table."""
    return as_fields(with_all_lines(spark, folder, "merge_upsert", as_of), FACT_LEAD)


def month_pruned_upsert(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Upsert the whole landing into the month-partitioned table, rewriting only the touched months."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    run, table = _warehouse(spark, "month_pruned_upsert", fact)
    batch = load.prepare_batch(lines, as_of, listing=listing)
    load.load_batch(spark, batch, table, run, rejects_table=f"{run}/rejects")
    return as_fields(load.read_fact(spark, table, with_month_column=True), MONTH_LEAD)


PARTIAL_COLUMNS = ("campaign_id", "date_start", "date_stop", "campaign_name", "spend", "impressions", STAMP_COLUMN)


def merge_partial_columns(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Upsert a few columns of the landed batch; `campaign_name` is insert-only, absent columns keep their values."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    run, table = _warehouse(spark, "merge_partial_columns", fact)
    batch = load.prepare_batch(lines, as_of, listing=listing)
    load.merge_partial_columns(spark, table, batch.rows.select(*PARTIAL_COLUMNS), FACT_KEY,
                               except_columns=("campaign_name",), work=f"{run}/work")
    return as_fields(load.read_fact(spark, table), FACT_LEAD)


def staging_overwrite(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The staging table's content after the newest-run batch is written to it twice."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    _, batch = _newest_run_batch(listing, lines, as_of)
    stage = f"{new_run(spark, 'staging_overwrite')}/staging"
    try:
        sinks.overwrite_staging(batch.rows, stage)
        sinks.overwrite_staging(batch.rows, stage)
        staged = spark.read.schema(FACT_SCHEMA).parquet(stage).checkpoint(eager=True)
    finally:
        remove_owned(spark, stage)
    return as_fields(staged, FACT_LEAD)


def create_table_as_select(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """First load: the fact table created (unpartitioned) from the newest-run batch."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    _, batch = _newest_run_batch(listing, lines, as_of)
    target = f"{new_run(spark, 'create_table_as_select')}/campaign_metrics"
    sinks.create_table_as_select(batch.rows, target)
    return as_fields(spark.read.parquet(target), FACT_LEAD)


def month_partitioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row stored partitioned by the UTC month of `date_start`, read back."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    target = f"{new_run(spark, 'month_partitioned_table')}/campaign_metrics"
    load.seed_fact_table(fact, target)
    return as_fields(load.read_fact(spark, target, with_month_column=True), MONTH_LEAD)


def _plain_copy(spark, job, fact) -> str:
    target = f"{new_run(spark, job)}/campaign_metrics"
    fact.select(*FACT_COLUMNS).write.parquet(target)
    return target


def append_load(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, if_exists: str = "append") -> DataFrame:
    """The fact table after the newest-run batch, cut to whole seconds, is appended to it."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    target = _plain_copy(spark, "append_load", fact)
    _, batch = _newest_run_batch(listing, lines, as_of)
    sinks.append_load(spark, batch.rows, target, if_exists=if_exists)
    return as_fields(spark.read.parquet(target), FACT_LEAD)


RELOAD_COLUMNS = ("campaign_id", "date_start", "date_stop", "spend", "impressions", STAMP_COLUMN)


def truncate_reload(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The fact table after all its rows are replaced by a few columns of the newest-run batch."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    target = _plain_copy(spark, "truncate_reload", fact)
    _, batch = _newest_run_batch(listing, lines, as_of)
    sinks.truncate_reload(spark, batch.rows.select(*RELOAD_COLUMNS), target)
    return as_fields(spark.read.parquet(target), FACT_LEAD)


def stale_update_report(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Newest-run batch rows older than the stored row they would overwrite."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    _, batch = _newest_run_batch(listing, lines, as_of)
    return quality.stale_updates(batch.rows, fact)


def rows_per_month_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL-key rows and distinct keys per month of `date_start`."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    return quality.rows_per_month(fact)


def normalize_for_append(spark: SparkSession, folder: str) -> DataFrame:
    """Fact instants as zoneless UTC wall times cut to whole seconds."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    cols = ["created_time", "date_start", "date_stop", "updated_time", STAMP_COLUMN]
    return normalize_op(fact.select("campaign_id", *cols), cols)


def align_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keys plus `spend` of every landed row, padded to the fact table's 97 columns."""
    lines, fact = tables(spark, folder, "landing_lines", "campaign_metrics")
    rows = load.key_rows(lines)
    part = parse_objects(rows, ["spend"]).select(*FACT_KEY, *field_texts("_j", ["spend"]))
    return as_fields(align_op(part, fact.schema), FACT_LEAD)


def month_bounds(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """First and last day of the month of each local `created_time`, time of day kept."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    loc = lt.local("created_time", zone)
    return fact.filter(F.col("created_time").isNotNull()).select(
        "campaign_id", loc.alias("created_local"),
        lt.month_first(loc).alias("month_first"), lt.month_last(loc).alias("month_last"),
    )


def history_replay_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: every landed run applied to the fact table in run order, one batch per run.

    Applying upserts in run order has a closed form, computed here in one
    pass: each key ends with the winning row of the latest run containing it
    (within a run: latest `updated_time`, then greatest line text), and keeps
    the stored extraction stamp, or else takes the instant of the earliest run
    that carried it. A single writer then applies that one batch.
    """
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    run, table = _warehouse(spark, "history_replay_load", fact)
    batch = load.replay_runs(listing, lines)
    load.load_batch(spark, batch, table, run, rejects_table=f"{run}/rejects")
    return as_fields(load.read_fact(spark, table), FACT_LEAD)


# Campaign objects fetched before this instant form the existing dimension table.
DIMENSION_SPLIT = "2026-11-01T00:00:00Z"


def campaign_dimension_upsert(spark: SparkSession, folder: str, split=DIMENSION_SPLIT) -> DataFrame:
    """The campaign table after later fetches are upserted by id; `created_time` is insert-only."""
    (payloads,) = tables(spark, folder, "campaign_payloads")
    norm = normalize_campaign(payloads, keep=("payload_id", "fetched_at"))
    cut = as_instant(split)

    def latest(df):
        return keep_greatest(df, ["id"], [F.col("fetched_at"), F.col("payload_id")])

    existing = latest(norm.filter(F.col("fetched_at") < cut))
    batch = latest(norm.filter(F.col("fetched_at") >= cut))
    cols = [*(c for c in norm.columns if c not in ("payload_id", "fetched_at")), "fetched_at"]
    merged = merge_frames(existing.select(*cols), batch.select(*cols), ["id"],
                          preserve=("created_time",), reject_duplicates=True)
    out = f"{new_run(spark, 'campaign_dimension_upsert')}/campaigns"
    merged.write.parquet(out)
    return spark.read.parquet(out)


def table_profile(spark: SparkSession, folder: str,
                  names=("campaign_metrics", "landing_files", "landing_lines", "api_pages", "campaign_metrics_tmp")) -> DataFrame:
    """Whether each named table exists, with its columns and row count."""
    register_existing(spark, folder, names)
    return profile_tables(spark, names)


def sql_query(spark: SparkSession, folder: str,
              query: str = "SELECT account_currency, count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns "
                           "FROM campaign_metrics GROUP BY account_currency") -> DataFrame:
    """Caller-supplied SQL over the fact table; errors are raised, never swallowed."""
    register_existing(spark, folder, ["campaign_metrics"])
    return run_sql(spark, query)


# Reference SQL (DuckDB dialect, session TimeZone UTC) over the tables registered as views.

ROWS_PER_MONTH_AUDIT_SQL = r"""
SELECT date_trunc('month', date_start::TIMESTAMP)::DATE AS date_month, count(*) AS row_count,
       sum(CASE WHEN campaign_id IS NULL OR date_start IS NULL OR date_stop IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_key_rows,
       count(DISTINCT campaign_id || '|' || date_start::VARCHAR || '|' || date_stop::VARCHAR) AS distinct_keys
FROM campaign_metrics GROUP BY 1
"""

NORMALIZE_FOR_APPEND_SQL = r"""
SELECT campaign_id, date_trunc('second', created_time::TIMESTAMP) AS created_time,
       date_trunc('second', date_start::TIMESTAMP) AS date_start, date_trunc('second', date_stop::TIMESTAMP) AS date_stop,
       date_trunc('second', updated_time::TIMESTAMP) AS updated_time,
       date_trunc('second', extraction_timestamp::TIMESTAMP) AS extraction_timestamp
FROM campaign_metrics
"""

MONTH_BOUNDS_SQL = r"""
WITH l AS (SELECT campaign_id, timezone('Asia/Ho_Chi_Minh', created_time) AS t FROM campaign_metrics
           WHERE created_time IS NOT NULL)
SELECT campaign_id, t AS created_local, t - (day(t) - 1) * INTERVAL 1 DAY AS month_first,
       last_day(t)::TIMESTAMP + (t - date_trunc('day', t)) AS month_last
FROM l
"""


STAGING_OVERWRITE_SQL = f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)}\n{_q.present_fact('b')}"
CREATE_TABLE_AS_SELECT_SQL = STAGING_OVERWRITE_SQL
LANDING_TO_WAREHOUSE_SQL = f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)},\n{_q.merge()}\n{_q.present_fact('m')}"
LATEST_FILES_LOAD_SQL = f"WITH {_q.batch(_q.LATEST_PER_PREFIX, by_object=False)},\n{_q.merge()}\n{_q.present_fact('m')}"
MERGE_UPSERT_SQL = f"WITH {_q.batch(None, by_object=True, reject_null_keys=False)},\n{_q.merge()}\n{_q.present_fact('m')}"
MONTH_PRUNED_UPSERT_SQL = f"WITH {_q.batch(None, by_object=True)},\n{_q.merge()}\n{_q.present_fact('m', with_month=True)}"
MERGE_PARTIAL_COLUMNS_SQL = (
    f"WITH {_q.batch(None, by_object=True)},\n"
    f"{_q.merge(preserve=('campaign_name', STAMP_COLUMN), batch_columns=PARTIAL_COLUMNS)}\n{_q.present_fact('m')}"
)
APPEND_LOAD_SQL = (
    f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)},\n"
    f"a AS ({_q.target_typed()} UNION ALL SELECT "
    + ", ".join(f"date_trunc('second', {c}) AS {c}" if c in ('created_time', 'date_start', 'date_stop', 'updated_time', STAMP_COLUMN) else c for c in FACT_COLUMNS)
    + f" FROM b)\n{_q.present_fact('a')}"
)
TRUNCATE_RELOAD_SQL = (
    f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)},\n"
    f"t AS (SELECT " + ", ".join(c if c in RELOAD_COLUMNS else f"NULL AS {c}" for c in FACT_COLUMNS) + f" FROM b)\n"
    f"{_q.present_fact('t')}"
)
STALE_UPDATE_REPORT_SQL = (
    f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)}\n"
    "SELECT b.campaign_id, b.date_start, b.date_stop, t.updated_time::TIMESTAMP AS target_updated_time, "
    "b.updated_time AS batch_updated_time FROM b JOIN campaign_metrics t ON t.campaign_id = b.campaign_id "
    "AND t.date_start::TIMESTAMP = b.date_start AND t.date_stop::TIMESTAMP = b.date_stop "
    "WHERE b.updated_time < t.updated_time::TIMESTAMP"
)

ALIGN_TO_SCHEMA_SQL = (
    f"WITH {_q.parsed_lines()},\n"
    f"k AS (SELECT object_path, line_no, line, {_q.typed()} FROM p),\n"
    "a AS (SELECT " + ", ".join(c if c in ("campaign_id", "date_start", "date_stop", "spend") else f"NULL AS {c}" for c in FACT_COLUMNS)
    + " FROM k)\n" + _q.present_fact("a")
)

MONTH_PARTITIONED_TABLE_SQL = f"WITH t AS ({_q.target_typed()})\n{_q.present_fact('t', with_month=True)}"

LOAD_AUDIT_COUNTS_SQL = (
    f"WITH {_q.batch(_q.NEWEST_RUN, by_object=False)},\n{_q.merge()},\n"
    f"o AS ({_q.NEWEST_RUN}),\n"
    r"""s AS (
  SELECT regexp_extract(o.object_path, '/([^/]+)\.jsonl$', 1) AS system_user_id,
         count(l.line_no) AS n
  FROM o LEFT JOIN landing_lines l ON l.object_path = o.object_path AND NOT regexp_matches(l.line, '^\s*$')
  GROUP BY 1)
SELECT 'source' AS scope, system_user_id, n AS row_count FROM s
UNION ALL SELECT 'rejected', NULL, count(*) FROM k WHERE NOT (""" + _q.keys_set() + """)
UNION ALL SELECT 'staged', NULL, count(*) FROM b
UNION ALL SELECT 'target_after', NULL, count(*) FROM m
"""
)

HISTORY_REPLAY_LOAD_SQL = (
    f"WITH {_q.parsed_lines()},\n"
    f"k AS (SELECT object_path, line_no, line, {_q.typed()} FROM p),\n"
    f"ru AS (SELECT object_path, ({_q.run_instant_sql()})::TIMESTAMP AS run_instant FROM landing_files),\n"
    f"kr AS (SELECT k.*, ru.run_instant FROM k JOIN ru ON ru.object_path = k.object_path "
    f"WHERE ru.run_instant IS NOT NULL AND {_q.keys_set('k')}),\n"
    "w AS (SELECT *, row_number() OVER (PARTITION BY campaign_id, date_start, date_stop ORDER BY run_instant DESC, "
    "updated_time DESC NULLS LAST, line DESC, object_path DESC, line_no ASC) AS rn, "
    "min(run_instant) OVER (PARTITION BY campaign_id, date_start, date_stop) AS first_run FROM kr),\n"
    "b AS (SELECT " + ", ".join("first_run AS extraction_timestamp" if c == STAMP_COLUMN else c for c in FACT_COLUMNS)
    + " FROM w WHERE rn = 1),\n" + _q.merge() + "\n" + _q.present_fact("m")
)

_DIM_COLUMNS = [*CAMPAIGN_FIELDS, "extras", "fetched_at"]
_DIM_CASES = ", ".join(
    f"CASE WHEN t.t__p THEN t.{c} ELSE s.{c} END AS {c}" if c in ("id", "created_time")
    else f"CASE WHEN s.s__p THEN s.{c} ELSE t.{c} END AS {c}" for c in _DIM_COLUMNS
)
CAMPAIGN_DIMENSION_UPSERT_SQL = f"""
WITH n AS ({_q.normalized_entities(CAMPAIGN_FIELDS, {},
                                     keep=("payload_id", "fetched_at::TIMESTAMP AS fetched_at"))}),
e AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM n WHERE fetched_at < TIMESTAMP '2026-11-01 00:00:00') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM n WHERE fetched_at >= TIMESTAMP '2026-11-01 00:00:00') WHERE rn = 1)
SELECT {_DIM_CASES}
FROM (SELECT *, true AS t__p FROM e WHERE id IS NOT NULL) t
FULL JOIN (SELECT *, true AS s__p FROM b WHERE id IS NOT NULL) s ON t.id = s.id
UNION ALL SELECT {', '.join(_DIM_COLUMNS)} FROM e WHERE id IS NULL
UNION ALL SELECT {', '.join(_DIM_COLUMNS)} FROM b WHERE id IS NULL
"""


def _profile_row(name: str) -> str:
    return (f"SELECT '{name}' AS table_name, true AS exists, "
            f"(SELECT list(column_name ORDER BY column_index) FROM duckdb_columns() WHERE table_name = '{name}') AS column_names, "
            f"(SELECT count(*) FROM {name}) AS row_count")


TABLE_PROFILE_SQL = (
    " UNION ALL ".join(_profile_row(n) for n in ("campaign_metrics", "landing_files", "landing_lines", "api_pages"))
    + " UNION ALL SELECT 'campaign_metrics_tmp', false, NULL, NULL"
)
