"""Reports for campaign managers and for whoever keeps the ingestion running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.jobs import warehouse
from adlake.jobs.common import REPORT_AS_OF, tables
from adlake.operators import reports
from adlake.operators.dedup import keep_greatest
from adlake.plans.load import by_object_order, full_rows, key_rows
from adlake.schemas import FACT_KEY
from adlake.sources import landing, sheet


def campaign_period_report(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and spend gained per campaign and period, with CTR, CPC and CPM."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    return reports.period_gains(fact).select(
        "campaign_id", "date_start", "date_stop", "account_id", "account_currency", "days",
        "impressions", "clicks", "spend", "ctr", "cpc", "cpm",
    )


def campaign_action_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """One row per action in the fact table's action lists."""
    (fact,) = tables(spark, folder, "campaign_metrics")
    return reports.action_rows(fact)


def entity_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that changed on an ad account or campaign from one fetch to the next."""
    accounts, campaigns = tables(spark, folder, "ad_account_payloads", "campaign_payloads")
    columns = ("payload_id", "fetched_at", "payload")
    return reports.change_log(
        accounts.select(F.lit("ad_account").alias("entity"), *columns)
        .unionByName(campaigns.select(F.lit("campaign").alias("entity"), *columns))
    )


def landing_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of scheduled runs in which a configured source landed no campaign data."""
    runs, s, listing, lines = tables(spark, folder, "dag_runs", "source_sheet", "landing_files", "landing_lines")
    with_data = key_rows(lines).filter("campaign_id is not null").select("object_path").distinct()
    path = F.col("object_path")
    objects = listing.join(with_data.withColumn("has_data", F.lit(True)), "object_path", "left").select(
        landing.source_id(path).alias("system_user_id"), landing.run_instant(path).alias("run_instant"),
        path.startswith("ads1/").alias("to_minute"), F.coalesce("has_data", F.lit(False)).alias("has_data"),
    )
    scheduled = runs.filter("run_type = 'scheduled' and state != 'running'")
    return reports.landing_gaps(scheduled, sheet.configured_sources(s).select("system_user_id"), objects)


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys missing from the table, rows that never landed, and rows that hold other values than landed last."""
    listing, lines, fact = tables(spark, folder, "landing_files", "landing_lines", "campaign_metrics")
    keyed = key_rows(lines).join(listing.select("object_path", "updated_at"), "object_path", "left").dropna(subset=list(FACT_KEY))
    last = keep_greatest(keyed, FACT_KEY, by_object_order(), carry=["line", "object_path"])
    return reports.reconcile(full_rows(last, REPORT_AS_OF, extra=("object_path",)), fact)


def spend_against_budget(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign spent per period beside the status and budget in force, after all landed lines are loaded."""
    fact = warehouse.with_all_lines(spark, folder, "spend_against_budget")
    (payloads,) = tables(spark, folder, "campaign_payloads")
    periods = reports.period_gains(fact).select(*FACT_KEY, "days", "account_currency", "spend")
    return reports.spend_with_settings(periods, payloads)


# Reference SQL (DuckDB dialect, session TimeZone UTC) over the tables registered as views.

CAMPAIGN_PERIOD_REPORT_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, date_start, date_stop
                               ORDER BY updated_time DESC NULLS LAST, extraction_timestamp DESC) AS rn
  FROM campaign_metrics WHERE campaign_id IS NOT NULL AND date_start IS NOT NULL AND date_stop IS NOT NULL),
t AS (
  SELECT campaign_id, date_start, date_stop, account_id, account_currency,
         CASE WHEN regexp_full_match(impressions, '-?\d+') THEN TRY_CAST(impressions AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(clicks, '-?\d+') THEN TRY_CAST(clicks AS BIGINT) END AS c,
         CASE WHEN regexp_full_match(spend, '-?\d+(\.\d+)?') THEN TRY_CAST(spend AS DECIMAL(38, 9)) END AS s
  FROM r WHERE rn = 1),
g AS (
  SELECT *, i - coalesce(last_value(i IGNORE NULLS) OVER w, 0) AS gi, c - coalesce(last_value(c IGNORE NULLS) OVER w, 0) AS gc,
         s - coalesce(last_value(s IGNORE NULLS) OVER w, 0) AS gs, max(date_stop) OVER w AS prev
  FROM t WINDOW w AS (PARTITION BY campaign_id, date_start ORDER BY date_stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT campaign_id, date_start, date_stop, account_id, account_currency,
       coalesce(date_diff('day', prev, date_stop), date_diff('day', date_start, date_stop) + 1)::INT AS days,
       gi::BIGINT AS impressions, gc::BIGINT AS clicks, gs::DECIMAL(38, 9) AS spend,
       100 * gc::DOUBLE / nullif(gi, 0) AS ctr, gs::DOUBLE / nullif(gc, 0) AS cpc, 1000 * gs::DOUBLE / nullif(gi, 0) AS cpm
FROM g
"""

LANDING_GAP_REPORT_SQL = r"""
WITH n AS (SELECT run_id, start_date, row_number() OVER (ORDER BY logical_date, run_id) AS n
           FROM dag_runs WHERE run_type = 'scheduled' AND state <> 'running'),
src AS (SELECT DISTINCT trim(cells[1]) AS id FROM source_sheet
        WHERE sheet_row > (SELECT min(sheet_row) FROM source_sheet) AND trim(cells[1]) <> '' AND cells[2] <> ''),
d AS (SELECT DISTINCT object_path FROM landing_lines
      WHERE json_valid(line) AND regexp_matches(line, '^\s*\{') AND json_extract_string(line, '$.campaign_id') IS NOT NULL),
o AS (SELECT f.object_path, d.object_path IS NOT NULL AS has_data, starts_with(f.object_path, 'ads1/') AS legacy,
             CASE WHEN starts_with(f.object_path, 'ads1/')
                  THEN TRY_CAST(regexp_replace(f.object_path, '^ads1/([^/]+)/.*-(\d\d)(\d\d)\.jsonl$', '\1 \2:\3:00+07:00') AS TIMESTAMPTZ)
                  ELSE TRY_CAST(split_part(f.object_path, '/', 2) AS TIMESTAMPTZ) END AS t,
             regexp_replace(split_part(f.object_path, '/', 3), CASE WHEN starts_with(f.object_path, 'ads1/') THEN '-\d{4}\.jsonl$' ELSE '\.jsonl$' END, '') AS id
      FROM landing_files f LEFT JOIN d ON d.object_path = f.object_path),
g AS (SELECT src.id, n.n, n.run_id, count(o.object_path) AS objects, coalesce(bool_or(o.has_data), false) AS has_data
      FROM src CROSS JOIN n LEFT JOIN o ON o.id = src.id
        AND o.t = CASE WHEN o.legacy THEN date_trunc('minute', n.start_date) ELSE n.start_date END
      GROUP BY ALL),
e AS (SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS island FROM g WHERE NOT has_data)
SELECT id AS system_user_id, arg_min(run_id, n) AS first_run_id, arg_max(run_id, n) AS last_run_id, count(*) AS runs,
       sum(objects)::BIGINT AS landed_objects
FROM e GROUP BY id, island
"""
