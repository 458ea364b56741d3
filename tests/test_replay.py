"""The one-pass backfill equals applying each run's batch in run order."""

import datetime as dt
import json

from pyspark.sql import functions as F

from adlake.operators.merge import merge_upsert
from adlake.plans import load
from adlake.schemas import FACT_COLUMNS, FACT_KEY, FACT_SCHEMA
from adlake.sources.landing import run_instant

LISTING = "object_path string, size_bytes bigint, created_at timestamp, updated_at timestamp"
LINES = "object_path string, line_no int, line string"
RUNS = ["2026-10-01 07:00:00.000001+07:00", "2026-10-01 07:30:00.000001+07:00", "2026-10-01 08:00:00.000001+07:00"]


def line(cid, stop, ut, spend):
    return json.dumps({"campaign_id": cid, "date_start": "2026-09-01", "date_stop": stop, "updated_time": ut, "spend": spend})


def landed(spark):
    t = dt.datetime(2026, 10, 1)
    objs = [f"ads2/{RUNS[0]}/u1.jsonl", f"ads2/{RUNS[1]}/u1.jsonl", f"ads2/{RUNS[1]}/u2.jsonl",
            f"ads2/{RUNS[2]}/u1.jsonl", "ads1/2026-09-30/u1-2330.jsonl"]
    listing = spark.createDataFrame([(o, 1, t, t) for o in objs], LISTING)
    rows = [
        (objs[0], 1, line("a", "2026-10-01", "2026-10-01T06:00:00+0700", "1")),
        (objs[0], 2, line("b", "2026-10-01", "2026-10-01T06:00:00+0700", "2")),
        (objs[1], 1, line("a", "2026-10-01", "2026-10-01T07:00:00+0700", "3")),
        (objs[2], 1, line("a", "2026-10-01", "2026-10-01T07:10:00+0700", "4")),
        (objs[2], 2, line("c", "2026-10-01", None, "5")),
        (objs[3], 1, line("c", "2026-10-01", "2026-10-01T05:00:00+0700", "6")),
        (objs[3], 2, line(None, "2026-10-01", None, "7")),
        (objs[4], 1, line("z", "2026-09-30", "2026-09-30T23:00:00+0700", "8")),
        (objs[4], 2, line("a", "2026-10-01", "2026-09-30T23:00:00+0700", "9")),
    ]
    return listing, spark.createDataFrame(rows, LINES)


def target(spark):
    r = {c: None for c in FACT_COLUMNS}
    r.update(campaign_id="b", date_start=dt.datetime(2026, 9, 1), date_stop=dt.datetime(2026, 10, 1), spend="0",
             extraction_timestamp=dt.datetime(2026, 9, 1))
    return spark.createDataFrame([tuple(r[c] for c in FACT_COLUMNS)], FACT_SCHEMA)


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*FACT_COLUMNS).collect())


def test_one_pass_equals_sequential(spark):
    listing, lines = landed(spark)
    runs = [r[0] for r in listing.select(run_instant(F.col("object_path")).alias("r")).distinct().orderBy("r").collect()]
    state = target(spark)
    for r in runs:
        objs = listing.filter(run_instant(F.col("object_path")) == F.lit(r))
        run_lines = lines.join(objs.select("object_path"), "object_path", "left_semi")
        batch = load.prepare_batch(run_lines, r)
        state = merge_upsert(state, batch.rows, FACT_KEY)
        state = spark.createDataFrame(state.collect(), FACT_SCHEMA)
    folded = load.replay_runs(listing, lines)
    one_pass = merge_upsert(target(spark), folded.rows, FACT_KEY)
    assert rows(one_pass) == rows(state)
    got = {r["campaign_id"]: (r["spend"], r["extraction_timestamp"]) for r in one_pass.collect()}
    assert got["a"][0] == "4" and got["c"][0] == "6" and got["b"][1] == dt.datetime(2026, 9, 1)
    assert got["z"][1] == dt.datetime(2026, 9, 30, 16, 30)
    assert folded.rejects.count() == 1
