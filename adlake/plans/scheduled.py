"""One scheduled run end to end: run conf, extraction replay to landing, load into the fact table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from adlake.operators.runconf import resolve_run_conf
from adlake.plans import load
from adlake.sinks import tables as sinks
from adlake.sources import api, sheet


@dataclass
class RunSummary:
    run_id: str
    has_entry: bool | None
    run_flag: bool | None
    landed_rows: int
    failed_requests: int
    empty_sources: int
    staged_rows: int
    rejected_rows: int
    target_rows: int


def newest_scheduled_run(pages: DataFrame) -> str | None:
    """The newest scheduled run that has recorded API pages."""
    r = pages.filter(F.col("run_id").startswith("scheduled__")).agg(F.max("run_id").alias("r")).first()
    return r["r"] if r else None


def run_once(
    spark: SparkSession,
    run_id: str,
    runs: DataFrame,
    source_sheet: DataFrame,
    pages: DataFrame,
    table: str,
    run_root: str,
    as_of,
) -> RunSummary:
    """Resolve the run's conf, land its extraction as JSON Lines, then load the landed lines.

    The conf's run flag is reported but, as in the scheduler, never stops
    the tasks.
    """
    conf = resolve_run_conf(runs.filter(F.col("run_id") == run_id)).first()
    run_pages = pages.filter(F.col("run_id") == run_id)
    sources = sheet.configured_sources(source_sheet)
    rows = api.landed_insights(run_pages, sources)
    landing = f"{run_root}/landing"
    obs = Observation("landed")
    sinks.write_jsonl_landing(rows.observe(obs, F.count(F.lit(1)).alias("n")), landing)
    errors = api.request_errors(run_pages)
    errors.write.mode("append").parquet(f"{run_root}/request_errors")
    markers = api.empty_markers(run_pages, sources)
    markers.write.mode("append").parquet(f"{run_root}/source_status")
    landed = (
        spark.read.option("lineSep", "\n").text(landing)
        .select(F.col("_metadata.file_path").alias("object_path"), F.lit(None).cast("int").alias("line_no"),
                F.col("value").alias("line"))
    )
    batch = load.prepare_batch(landed, as_of)
    report = load.load_batch(spark, batch, table, f"{run_root}/work", rejects_table=f"{run_root}/rejects")
    return RunSummary(
        run_id=run_id,
        has_entry=conf["has_entry"] if conf else None,
        run_flag=conf["run_flag"] if conf else None,
        landed_rows=int(obs.get.get("n", 0)),
        failed_requests=spark.read.parquet(f"{run_root}/request_errors").count(),
        empty_sources=spark.read.parquet(f"{run_root}/source_status").count(),
        staged_rows=report.staged_rows or 0,
        rejected_rows=report.rejected_rows or 0,
        target_rows=report.target_rows or 0,
    )
