"""Jobs over scheduler runs: run configuration and reporting periods of each run."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.functions import localtime as lt
from adlake.jobs.common import REPORT_AS_OF, new_run, tables
from adlake.operators.runconf import resolve_run_conf
from adlake.operators.shape import as_instant
from adlake.plans import load
from adlake.plans.scheduled import newest_scheduled_run, run_once
from adlake.session import ZONE


def run_conf_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Which configuration entry applies to each run and whether it is flagged to run."""
    (runs,) = tables(spark, folder, "dag_runs")
    return resolve_run_conf(runs)


def parse_and_format_datetimes(spark: SparkSession, folder: str, as_of=REPORT_AS_OF, zone: str = ZONE) -> DataFrame:
    """Run times as SQL text, Z text (as_of when missing), day-first text and its ISO rewrite."""
    (runs,) = tables(spark, folder, "dag_runs")
    start = lt.local("start_date", zone)
    dayfirst = F.date_format(start, lt.DAY_FIRST)
    reparsed = F.try_to_timestamp(dayfirst, F.lit("d/M/yyyy H:m:s"))
    end = F.coalesce(F.col("end_date"), as_instant(as_of))
    return runs.select(
        "run_id",
        F.date_format(start, lt.SQL).alias("start_sql"),
        F.date_format(lt.utc_wall(end), lt.ZULU).alias("end_z"),
        dayfirst.alias("start_dayfirst"),
        F.date_format(lt.utc_wall(reparsed), lt.ISO6).alias("start_rewritten"),
    )


def day_bounds(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """Inclusive start and end of each run's local day, as instants and epoch milliseconds."""
    (runs,) = tables(spark, folder, "dag_runs")
    midnight = lt.day_start(lt.local("logical_date", zone))
    start = lt.instant(midnight, zone)
    nxt = lt.instant(lt.add_units("DAY", 1, midnight), zone)
    return runs.select(
        "run_id",
        start.alias("day_start"),
        (nxt - F.expr("INTERVAL 1 MICROSECOND")).alias("day_end"),
        lt.epoch_ms(start).alias("day_start_ms"),
        (lt.epoch_ms(nxt) - 1).alias("day_end_ms"),
    )


def hour_bounds(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """Start and end of each run's local hour as epoch milliseconds and local text."""
    (runs,) = tables(spark, folder, "dag_runs")
    h = lt.hour_start(lt.local("logical_date", zone))
    start_ms = lt.epoch_ms(lt.instant(h, zone))
    return runs.select(
        "run_id",
        start_ms.alias("hour_start_ms"),
        (start_ms + 3_599_999).alias("hour_end_ms"),
        F.date_format(h, lt.SQL).alias("hour_start_text"),
        F.date_format(lt.add_units("SECOND", 3599, h), lt.SQL).alias("hour_end_text"),
    )


def lookback_window(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """Each scheduled run's 25-hour lookback window and the landing objects updated inside it.

    The window spans 25 whole local hours, so objects are counted per local
    hour first (one small aggregate) and each run sums its 25 hours through an
    equi-join; no run-by-object pairs are ever formed.
    """
    runs, listing = tables(spark, folder, "dag_runs", "landing_files")
    sched = runs.filter(F.col("run_type") == "scheduled")
    h = lt.hour_start(lt.local("logical_date", zone))
    w = sched.select("run_id", h.alias("h"), lt.add_units("DAY", -1, h).alias("lo"))
    per_hour = listing.groupBy(lt.hour_start(lt.local("updated_at", zone)).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    hours = w.select(
        "run_id", F.explode(F.sequence(F.col("lo"), F.col("h"), F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    counts = hours.join(per_hour, "hour", "left").groupBy("run_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("objects_in_window")
    )
    return w.join(counts, "run_id", "left").select(
        "run_id",
        F.date_format("lo", lt.DAY_FIRST).alias("window_start"),
        F.date_format(lt.add_units("SECOND", 3599, F.col("h")), lt.DAY_FIRST).alias("window_end"),
        F.coalesce("objects_in_window", F.lit(0)).cast("long").alias("objects_in_window"),
    )


def calendar_shift(spark: SparkSession, folder: str, zone: str = ZONE, months: int = 1, days: int = 1) -> DataFrame:
    """Local run times shifted back and forward by calendar months then days."""
    (runs,) = tables(spark, folder, "dag_runs")
    loc = lt.local("logical_date", zone)
    return runs.select(
        "run_id", loc.alias("local_time"),
        lt.shift(loc, months=months, days=days).alias("minus_shift"),
        lt.shift(loc, months=months, days=days, plus=True).alias("plus_shift"),
    )


def scheduled_etl_run(spark: SparkSession, folder: str, run_id: str | None = None, as_of=REPORT_AS_OF) -> DataFrame:
    """One scheduled run end to end (the newest recorded one by default), summarised in one row."""
    runs, s, pages, fact = tables(spark, folder, "dag_runs", "source_sheet", "api_pages", "campaign_metrics")
    run_id = run_id or newest_scheduled_run(pages)
    root = new_run(spark, "scheduled_etl_run")
    table = f"{root}/campaign_metrics"
    load.seed_fact_table(fact, table)
    summary = run_once(spark, run_id, runs, s, pages, table, root, as_of)
    schema = ("run_id string, has_entry boolean, run_flag boolean, landed_rows bigint, failed_requests bigint, "
              "empty_sources bigint, staged_rows bigint, rejected_rows bigint, target_rows bigint")
    return spark.createDataFrame([tuple(asdict(summary).values())], schema)


# Reference SQL (DuckDB dialect, session TimeZone UTC) over the tables registered as views.

RUN_CONF_RESOLUTION_SQL = r"""
WITH c AS (
  SELECT run_id, logical_date, conf,
         coalesce(json_valid(conf) AND json_type(conf) = 'OBJECT'
                  AND json_exists(conf, '$.ad_campaign_metrics_tmp'), false) AS has_entry
  FROM dag_runs)
SELECT run_id, logical_date::TIMESTAMP AS logical_date, has_entry,
       CASE WHEN has_entry THEN coalesce(json_type(conf, '$.ad_campaign_metrics_tmp') = 'OBJECT'
                                         AND json_extract(conf, '$.ad_campaign_metrics_tmp.run')::VARCHAR = 'true', false)
            ELSE true END AS run_flag
FROM c
"""

DAY_BOUNDS_SQL = r"""
WITH d AS (SELECT run_id, timezone('Asia/Ho_Chi_Minh', logical_date)::DATE AS day FROM dag_runs)
SELECT run_id,
       timezone('Asia/Ho_Chi_Minh', day::TIMESTAMP)::TIMESTAMP AS day_start,
       (timezone('Asia/Ho_Chi_Minh', (day + 1)::TIMESTAMP) - INTERVAL 1 MICROSECOND)::TIMESTAMP AS day_end,
       epoch_ms(timezone('Asia/Ho_Chi_Minh', day::TIMESTAMP)) AS day_start_ms,
       epoch_ms(timezone('Asia/Ho_Chi_Minh', (day + 1)::TIMESTAMP)) - 1 AS day_end_ms
FROM d
"""

HOUR_BOUNDS_SQL = r"""
WITH h AS (SELECT run_id, date_trunc('hour', timezone('Asia/Ho_Chi_Minh', logical_date)) AS h FROM dag_runs)
SELECT run_id, epoch_ms(timezone('Asia/Ho_Chi_Minh', h)) AS hour_start_ms,
       epoch_ms(timezone('Asia/Ho_Chi_Minh', h)) + 3599999 AS hour_end_ms,
       strftime(h, '%Y-%m-%d %H:%M:%S') AS hour_start_text,
       strftime(h + INTERVAL 3599 SECOND, '%Y-%m-%d %H:%M:%S') AS hour_end_text
FROM h
"""

CALENDAR_SHIFT_SQL = r"""
WITH l AS (SELECT run_id, timezone('Asia/Ho_Chi_Minh', logical_date) AS t FROM dag_runs)
SELECT run_id, t AS local_time, (t - INTERVAL 1 MONTH) - INTERVAL 1 DAY AS minus_shift,
       (t + INTERVAL 1 MONTH) + INTERVAL 1 DAY AS plus_shift
FROM l
"""

LOOKBACK_WINDOW_SQL = r"""
WITH w AS (
  SELECT run_id, date_trunc('hour', timezone('Asia/Ho_Chi_Minh', logical_date)) AS h
  FROM dag_runs WHERE run_type = 'scheduled')
SELECT run_id, strftime(h - INTERVAL 1 DAY, '%d/%m/%Y %H:%M:%S') AS window_start,
       strftime(h + INTERVAL 3599 SECOND, '%d/%m/%Y %H:%M:%S') AS window_end,
       (SELECT count(*) FROM landing_files f
        WHERE f.updated_at BETWEEN timezone('Asia/Ho_Chi_Minh', h - INTERVAL 1 DAY)
                               AND timezone('Asia/Ho_Chi_Minh', h) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS objects_in_window
FROM w
"""

PARSE_AND_FORMAT_DATETIMES_SQL = r"""
WITH r AS (SELECT run_id, timezone('Asia/Ho_Chi_Minh', start_date) AS s,
                  coalesce(end_date, TIMESTAMPTZ '2026-12-01 00:00:00+00')::TIMESTAMP AS e FROM dag_runs)
SELECT run_id, strftime(s, '%Y-%m-%d %H:%M:%S') AS start_sql, strftime(e, '%Y-%m-%dT%H:%M:%SZ') AS end_z,
       strftime(s, '%d/%m/%Y %H:%M:%S') AS start_dayfirst,
       strftime(strptime(strftime(s, '%d/%m/%Y %H:%M:%S'), '%d/%m/%Y %H:%M:%S'), '%Y-%m-%dT%H:%M:%S.%f') AS start_rewritten
FROM r
"""
