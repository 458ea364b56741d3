import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlake.plans import load
from adlake.schemas import FACT_COLUMNS, FACT_SCHEMA, INSIGHT_FIELDS, MONTH_COLUMN
from adlake.sinks import tables as sinks


def insight_rows(spark):
    base = {f: None for f in INSIGHT_FIELDS}
    r1 = {**base, "campaign_id": "c1", "campaign_name": "Chiến dịch 🎯", "actions": '[{"action_type":"x","value":"3"}]'}
    r2 = {**base, "campaign_id": "c2", "spend": "1.50"}
    rows = [("run1", "007", *[r1[f] for f in INSIGHT_FIELDS]), ("run1", "008", *[r2[f] for f in INSIGHT_FIELDS]),
            ("run:2", "007", *[r2[f] for f in INSIGHT_FIELDS])]
    schema = "run_id string, system_user_id string, " + ", ".join(f"{f} string" for f in INSIGHT_FIELDS)
    return spark.createDataFrame(rows, schema)


def test_jsonl_round_trip(spark, scratch):
    df = insight_rows(spark)
    path = f"{scratch}/landing"
    sinks.write_jsonl_landing(df, path)
    back = sinks.read_jsonl_landing(spark, path).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".json")]
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert "Chiến dịch 🎯" in text and '"ad_id":null' in text
    assert {r["system_user_id"] for r in back.collect()} == {"007", "008"}


def test_jsonl_rewrite_replaces_one_partition(spark, scratch):
    df = insight_rows(spark)
    path = f"{scratch}/landing"
    sinks.write_jsonl_landing(df, path)
    one = df.filter((F.col("run_id") == "run1") & (F.col("system_user_id") == "007")).withColumn("spend", F.lit("9"))
    sinks.write_jsonl_landing(one, path)
    back = {(r["run_id"], r["system_user_id"]): r["spend"] for r in sinks.read_jsonl_landing(spark, path).collect()}
    assert back == {("run1", "007"): "9", ("run1", "008"): "1.50", ("run:2", "007"): "1.50"}


def fact_rows(spark, specs):
    rows = []
    for cid, day, spend, stamp in specs:
        r = {c: None for c in FACT_COLUMNS}
        r.update(campaign_id=cid, date_start=day, date_stop=day, spend=spend, extraction_timestamp=stamp)
        rows.append(tuple(r[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(rows, FACT_SCHEMA)


T0 = dt.datetime(2026, 1, 1)
OCT = dt.datetime(2026, 10, 5)
SEP = dt.datetime(2026, 9, 5)


def test_upsert_rewrites_only_touched_months(spark, scratch):
    table = f"{scratch}/fact"
    load.seed_fact_table(fact_rows(spark, [("a", SEP, "1", T0), ("b", OCT, "2", T0), (None, None, "n", T0)]), table)

    def snapshot():
        out = {}
        for d, _, fs in os.walk(table):
            for f in fs:
                if f.endswith(".parquet"):
                    p = os.path.join(d, f)
                    out[p] = os.path.getmtime(p)
        return out

    before = snapshot()
    batch = fact_rows(spark, [("b", OCT, "3", T0.replace(month=2)), ("c", OCT, "4", T0.replace(month=2))])
    created, months = load.upsert_months(spark, table, batch)
    assert not created and months == [dt.date(2026, 10, 1)]
    after = snapshot()
    untouched = [p for p in before if f"{MONTH_COLUMN}=2026-09-01" in p or "__HIVE_DEFAULT_PARTITION__" in p]
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    got = {r["campaign_id"]: (r["spend"], r["extraction_timestamp"]) for r in load.read_fact(spark, table).collect()}
    assert got == {"a": ("1", T0), "b": ("3", T0), "c": ("4", T0.replace(month=2)), None: ("n", T0)}


def test_staging_ctas_append_reload(spark, scratch):
    batch = fact_rows(spark, [("a", OCT, "1", dt.datetime(2026, 1, 1, 0, 0, 0, 250000))])
    stage = f"{scratch}/stage"
    sinks.overwrite_staging(batch, stage)
    sinks.overwrite_staging(batch, stage)
    assert spark.read.parquet(stage).count() == 1
    target = f"{scratch}/ctas"
    sinks.create_table_as_select(batch, target)
    with pytest.raises(Exception):
        sinks.create_table_as_select(batch, target)
    assert spark.read.parquet(target).count() == 1
    assert sinks.append_load(spark, batch.limit(0), target) is False
    assert sinks.append_load(spark, batch, target) is True
    stamps = sorted(r["extraction_timestamp"] for r in spark.read.parquet(target).collect())
    assert stamps == [dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 0, 0, 0, 250000)]
    sinks.truncate_reload(spark, batch.select("campaign_id", "spend"), target)
    back = spark.read.parquet(target)
    assert back.columns == list(FACT_COLUMNS) and back.count() == 1 and back.first()["date_start"] is None


def test_merge_partial_columns_creates_missing_target(spark, scratch):
    rows = spark.createDataFrame([("a", OCT, OCT, "x", "5")], "campaign_id string, date_start timestamp, date_stop timestamp, campaign_name string, spend string")
    table = f"{scratch}/fact"
    load.merge_partial_columns(spark, table, rows, ["campaign_id", "date_start", "date_stop"], except_columns=["campaign_name"])
    got = load.read_fact(spark, table).collect()
    assert len(got) == 1 and got[0]["campaign_name"] == "x" and got[0]["impressions"] is None
    dup = rows.unionByName(rows)
    with pytest.raises(ValueError):
        load.merge_partial_columns(spark, table, dup, ["campaign_id", "date_start", "date_stop"])
