"""Loads that fail, overlap or run beside queries leave a readable table."""

import datetime as dt
import os

import pytest

from adlake.plans import load
from adlake.schemas import FACT_SCHEMA
from adlake.sinks import versions

SEP, OCT = dt.datetime(2026, 9, 1), dt.datetime(2026, 10, 1)


def facts(spark, *specs):
    row = {f.name: None for f in FACT_SCHEMA.fields}
    return spark.createDataFrame(
        [tuple((row | {"campaign_id": k, "date_start": d, "date_stop": d, "spend": s}).values()) for k, d, s in specs], FACT_SCHEMA
    )


def spends(df):
    return sorted(r["spend"] for r in df.collect())


@pytest.fixture()
def table(spark, scratch):
    path = f"{scratch}/fact"
    load.seed_fact_table(facts(spark, ("a", SEP, "1"), ("b", OCT, "2"), (None, None, "3")), path)
    return path


@pytest.mark.parametrize("step", ["write_month_partitioned", "switch"])
def test_a_load_that_fails_halfway_changes_nothing(spark, table, monkeypatch, step):
    before = {f for _, _, files in os.walk(table) for f in files}

    def fail(*args):
        if step == "write_month_partitioned":  # some of the new files are there already
            write(*args)
        raise OSError("no space left")

    write = versions.write_month_partitioned
    with monkeypatch.context() as m:
        m.setattr(versions, step, fail)
        with pytest.raises(OSError):
            load.upsert_months(spark, table, facts(spark, ("a", SEP, "4"), ("b", OCT, "5")))
    assert spends(load.read_fact(spark, table)) == ["1", "2", "3"]
    assert {f for _, _, files in os.walk(table) for f in files} == before
    load.upsert_months(spark, table, facts(spark, ("a", SEP, "4"), ("b", OCT, "5")))
    assert spends(load.read_fact(spark, table)) == ["3", "4", "5"]


def test_a_query_keeps_the_version_it_began_with(spark, table):
    began = load.read_fact(spark, table)
    load.upsert_months(spark, table, facts(spark, ("b", OCT, "5")))
    assert spends(began) == ["1", "2", "3"] and spends(load.read_fact(spark, table)) == ["1", "3", "5"]
    assert versions.unused_loads(spark, table, keep=1) == []  # the first load's other months are still in use
    load.upsert_months(spark, table, facts(spark, ("b", OCT, "6")))
    assert len(versions.unused_loads(spark, table, keep=1)) == 1 and not versions.unused_loads(spark, table, keep=2)


def test_writers_that_overlap(spark, table):
    base = versions.newest(spark, table)
    versions.replace_months(facts(spark, ("b", OCT, "5")), table, base)
    with pytest.raises(RuntimeError, match="another writer"):
        versions.replace_months(facts(spark, ("b", OCT, "6")), table, base)
    with pytest.raises(Exception, match="exists"):
        versions.switch(spark, table, base.number + 1, {})
    assert spends(load.read_fact(spark, table)) == ["1", "3", "5"]


def test_an_unfinished_version_file_is_passed_over(spark, table):
    open(f"{table}/_versions/{2:010d}", "w").close()
    assert spends(load.read_fact(spark, table)) == ["1", "2", "3"]
    load.upsert_months(spark, table, facts(spark, ("b", OCT, "5")))
    assert spends(load.read_fact(spark, table)) == ["1", "3", "5"] and versions.newest(spark, table).number == 3


def test_rejects_and_rows_come_from_one_parse(spark, table, scratch):
    """The table of lines and keys is read by both; no plan after it parses a line for its key."""
    lines = spark.createDataFrame(
        [("o", 1, '{"campaign_id":"b","date_start":"2026-10-01","date_stop":"2026-10-01","spend":"7"}'), ("o", 2, '{"campaign_id":null}'), ("o", 3, "{")],
        "object_path string, line_no int, line string",
    )
    batch = load.prepare_batch(lines, "2026-12-01T00:00:00Z").written(f"{scratch}/keyed")
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (batch.rejects, batch.keyed)]
    assert not any("date_start,StringType" in p for p in plans)
    report = load.load_batch(spark, batch, table, scratch, rejects_table=f"{scratch}/rejects")
    assert (report.rejected_rows, report.staged_rows, report.target_rows) == (2, 1, 3)
    assert sorted((r.line_no, r.malformed) for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [(2, False), (3, True)]
    assert spends(load.read_fact(spark, table)) == ["1", "3", "7"]
