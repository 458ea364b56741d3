import datetime as dt
import json
import os

from pyspark.sql import functions as F

from adlake.operators import quality
from adlake.plans import load
from adlake.plans.load import key_rows, prepare_batch
from adlake.schemas import FACT_SCHEMA, INSIGHT_FIELDS
from adlake.sources import landing
from adlake.streaming.ingest import run_ingest

LISTING = "object_path string, size_bytes bigint, created_at timestamp, updated_at timestamp"
LINES = "object_path string, line_no int, line string"


def ts(minute):
    return dt.datetime(2026, 11, 1, 0, minute)


def test_latest_and_newest_run(spark):
    listing = spark.createDataFrame(
        [
            ("ads2/2026-11-01 07:00:00.000001+07:00/u1.jsonl", 5, ts(0), ts(0)),
            ("ads2/2026-11-01 07:30:00.000001+07:00/u1.jsonl", 5, ts(30), ts(30)),
            ("ads2/2026-11-01 07:30:00.000001+07:00/u4.jsonl", 0, ts(31), ts(31)),
            ("ads1/2026-10-03/007-1731.jsonl", 9, ts(1), ts(1)),
        ],
        LISTING,
    )
    latest = {r["prefix"]: r["object_path"] for r in landing.latest_per_prefix(listing, ["ads1/", "ads2/", "ads3/"]).collect()}
    assert latest == {"ads2/": "ads2/2026-11-01 07:30:00.000001+07:00/u4.jsonl", "ads1/": "ads1/2026-10-03/007-1731.jsonl"}
    newest = sorted(r["object_path"] for r in landing.newest_run(listing).collect())
    assert newest == ["ads2/2026-11-01 07:30:00.000001+07:00/u1.jsonl", "ads2/2026-11-01 07:30:00.000001+07:00/u4.jsonl"]
    parts = {r["object_path"]: r for r in landing.path_partitions(listing).collect()}
    legacy = parts["ads1/2026-10-03/007-1731.jsonl"]
    assert legacy["system_user_id"] == "007" and legacy["prefix"] == "ads1/"
    assert legacy["run_instant"] == dt.datetime(2026, 10, 3, 10, 31)


def test_raw_text_pieces(spark):
    listing = spark.createDataFrame(
        [("a", 10, ts(0), ts(0)), ("empty", 0, ts(0), ts(0)), ("ws", 3, ts(0), ts(0))], LISTING
    )
    lines = spark.createDataFrame(
        [("a", 1, "  "), ("a", 2, " {x}\r"), ("a", 3, ""), ("a", 4, "{y}\r"), ("a", 5, "\t"), ("ws", 1, " \r")], LINES
    )
    got = sorted(tuple(r) for r in landing.raw_text_pieces(listing, lines).collect())
    assert got == [("a", 1, "{x}\r"), ("a", 2, ""), ("a", 3, "{y}"), ("empty", 1, ""), ("ws", 1, "")]


def _line(**fields):
    return json.dumps(fields, ensure_ascii=False)


def test_scan_insight_lines(spark):
    lines = spark.createDataFrame(
        [
            ("o", 1, '{"campaign_id":"c1","clicks":2,"actions":[{"action_type":"x","value":"3"}],"unknown":"z","campaign_name":" Chiến dịch "}'),
            ("o", 2, "not json"),
            ("o", 3, "   "),
            ("o", 4, '{"campaign_id":"c2","spend":null}\r'),
        ],
        LINES,
    )
    got = {r["line_no"]: r for r in landing.scan_insight_lines(lines).collect()}
    assert sorted(got) == [1, 2, 4]
    assert got[1]["clicks"] == "2" and json.loads(got[1]["actions"]) == [{"action_type": "x", "value": "3"}]
    assert got[1]["campaign_name"] == " Chiến dịch "
    assert all(got[2][f] is None for f in INSIGHT_FIELDS)
    assert got[4]["campaign_id"] == "c2" and got[4]["spend"] is None


def test_rejects_and_dedup_order(spark):
    listing = spark.createDataFrame([("o1", 1, ts(0), ts(0)), ("o2", 1, ts(5), ts(5))], LISTING)
    lines = spark.createDataFrame(
        [
            ("o1", 1, _line(campaign_id="c1", date_start="2026-11-01", date_stop="2026-11-02", updated_time="2026-11-02T10:00:00+0700", spend="1")),
            ("o1", 2, _line(campaign_id="c1", date_start="2026-11-01 00:00:00", date_stop="2026-11-02", updated_time="2026-11-02T11:00:00+0700", spend="2")),
            ("o2", 1, _line(campaign_id="c1", date_start="2026-11-01", date_stop="2026-11-02", updated_time="2026-11-02T09:00:00+0700", spend="3")),
            ("o2", 2, _line(campaign_id="c2", date_start="bad", date_stop="2026-11-02")),
            ("o2", 3, '{"campaign_id": "c3", '),
        ],
        LINES,
    )
    k = key_rows(lines)
    rej = {r["line_no"]: (r["null_columns"], r["malformed"]) for r in quality.null_key_rejects(k).collect()}
    assert rej == {2: (["date_start"], False), 3: (["campaign_id", "date_start", "date_stop"], True)}
    by_run = prepare_batch(lines, "2026-12-01T00:00:00Z")
    assert [r["spend"] for r in by_run.rows.collect()] == ["2"]
    by_obj = prepare_batch(lines, "2026-12-01T00:00:00Z", listing=listing)
    assert [r["spend"] for r in by_obj.rows.collect()] == ["3"]
    assert by_obj.rows.first()["extraction_timestamp"] == dt.datetime(2026, 12, 1)


def test_conformance_and_quarantine(spark):
    listing = spark.createDataFrame([("o", 10, ts(0), ts(0)), ("z", 0, ts(0), ts(0))], LISTING)
    full = {f: None for f in INSIGHT_FIELDS}
    lines = spark.createDataFrame(
        [
            ("o", 1, json.dumps(full)),
            ("o", 2, json.dumps({**full, "_ingest_host": "w"})),
            ("o", 3, '{"campaign_id": null, "date_start": 1, "date_stop": 1, "bm_id": "1", "ad_account_id": null, "data_status": "EMPTY"}'),
            ("o", 4, ""),
            ("o", 5, "[1, 2]"),
            ("o", 6, '{"a": 1'),
        ],
        LINES,
    )
    c = {r["object_path"]: tuple(r)[1:] for r in quality.field_conformance(listing, lines).collect()}
    assert c["o"] == (6, 1, 2, 2, 1, 1)
    assert c["z"] == (0, 0, 0, 0, 0, 0)
    q = sorted((r["line_no"], r["n_bytes"]) for r in quality.malformed_lines(lines).collect())
    assert q == [(5, 6), (6, 7)]


def test_duplicate_keys(spark):
    a = _line(campaign_id="c1", date_start="2026-11-01", date_stop="2026-11-02")
    b = _line(campaign_id="c1", date_start="2026-11-01", date_stop="2026-11-02", spend="1")
    lines = spark.createDataFrame(
        [("ads2/r1/u1.jsonl", 1, a), ("ads2/r1/u1.jsonl", 2, a), ("ads2/r2/u2.jsonl", 1, b),
         ("ads1/2026-10-01/u1-0730.jsonl", 1, a)],
        LINES,
    )
    r = quality.duplicate_keys(key_rows(lines)).first()
    assert (r["n_rows"], r["n_versions"], r["n_objects"], r["n_sources"]) == (4, 2, 3, 2)


def test_lines_of_pushes_a_path_range_and_semi_joins(spark, scratch):
    spark.createDataFrame([("a", 1, "x"), ("b", 1, "y"), ("c", 1, "z"), ("a", 2, "w"), ("d", 1, "v")], LINES).write.parquet(f"{scratch}/l")
    lines = spark.read.parquet(f"{scratch}/l")
    objects = spark.createDataFrame([("a", 1, ts(0), ts(0)), ("c", 1, ts(0), ts(0))], LISTING)
    chosen = landing.lines_of(lines, objects)
    assert sorted(map(tuple, chosen.collect())) == [("a", 1, "x"), ("a", 2, "w"), ("c", 1, "z")]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(object_path,a)" in plan and "LessThanOrEqual(object_path,c)" in plan and "LeftSemi" in plan
    assert landing.lines_of(lines, objects.limit(0)).count() == 0


def test_stream_finds_objects_in_nested_folders(spark, scratch):
    root = f"{scratch}/landing"
    for run, src, cid in (("2026-11-01 07:00:00.000001+07:00", "u1", "c1"), ("2026-11-01 07:30:00.000001+07:00", "u2", "c2")):
        d = os.path.join(root, "ads2", run)
        os.makedirs(d)
        with open(os.path.join(d, f"{src}.jsonl"), "w", encoding="utf-8") as f:
            f.write(_line(campaign_id=cid, date_start="2026-10-01", date_stop="2026-11-01", spend="1") + "\n")
    table = f"{scratch}/fact"
    load.seed_fact_table(spark.createDataFrame([], FACT_SCHEMA), table)
    run_ingest(spark, root, table, f"{scratch}/ckpt", f"{scratch}/rejects", f"{scratch}/work")
    assert sorted(r["campaign_id"] for r in load.read_fact(spark, table).collect()) == ["c1", "c2"]
