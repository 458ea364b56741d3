"""Physical-plan checks: pruning reaches the scans, dedup combines map-side, no Python in the hot path."""

import datetime as dt
import os

import pytest

from adlake.jobs import landing as landing_jobs, warehouse
from adlake.operators.dedup import keep_greatest
from adlake.plans import load
from adlake.schemas import FACT_COLUMNS, FACT_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_upsert_reads_only_touched_months(spark, scratch):
    r = {c: None for c in FACT_COLUMNS}
    rows = []
    for cid, day in (("a", dt.datetime(2026, 9, 5)), ("b", dt.datetime(2026, 10, 5))):
        r.update(campaign_id=cid, date_start=day, date_stop=day)
        rows.append(tuple(r[c] for c in FACT_COLUMNS))
    table = f"{scratch}/fact"
    load.seed_fact_table(spark.createDataFrame(rows, FACT_SCHEMA), table)
    p = plan(load.pruned_target(spark, table, [dt.date(2026, 10, 1)]))
    assert "PartitionFilters: [isnotnull(date_month" in p or "PartitionFilters: [date_month" in p
    assert load.pruned_target(spark, table, [dt.date(2026, 10, 1)]).count() == 1


def test_dedup_combines_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("cast(id % 7 as string) as k", "id as v")
    p = plan(keep_greatest(df, ["k"], ["v"]))
    first_exchange = p.index("Exchange")
    assert "Aggregate" in p[first_exchange:]
    assert p.count("Aggregate") >= 2


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [
    landing_jobs.jsonl_schema_scan, landing_jobs.dedup_by_key, landing_jobs.duplicate_key_report,
    landing_jobs.landing_field_conformance, landing_jobs.raw_text_scan, warehouse.rows_per_month_audit,
    warehouse.stale_update_report,
])
def test_no_python_in_plans(spark, folder, job):
    p = plan(job(spark, folder))
    assert not any(n in p for n in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, folder):
    p = plan(warehouse.rows_per_month_audit(spark, folder))
    schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "campaign_id" in schema and "spend" not in schema
