import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adlake.operators.dedup import keep_greatest
from adlake.operators.merge import merge_upsert

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)
D = dt.datetime(2025, 11, 1)
SCHEMA = "campaign_id string, date_start timestamp, date_stop timestamp, spend string, extraction_timestamp timestamp"
KEYS = ["campaign_id", "date_start", "date_stop"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple("" if v is None else str(v) for v in r))


def test_merge_cases(spark):
    target = spark.createDataFrame(
        [("c1", D, D, "10", T0), ("c2", D, D, "20", T0), ("c3", D, D, "30", T0), (None, D, D, "1", T0)], SCHEMA
    )
    batch = spark.createDataFrame(
        [("c1", D, D, "15", T1), ("c2", D, D, None, T1), ("c4", D, D, "40", T1), (None, D, D, "2", T1)], SCHEMA
    )
    got = rows(merge_upsert(target, batch, KEYS))
    assert got == rows(spark.createDataFrame(
        [("c1", D, D, "15", T0), ("c2", D, D, None, T0), ("c3", D, D, "30", T0), ("c4", D, D, "40", T1),
         (None, D, D, "1", T0), (None, D, D, "2", T1)], SCHEMA))


def test_merge_partial_columns(spark):
    target = spark.createDataFrame([(1, "a0", "b0", "c0")], "id int, a string, b string, c string")
    batch = spark.createDataFrame([(1, "a1", "b1"), (2, "a2", "b2")], "id int, a string, b string")
    got = rows(merge_upsert(target, batch, ["id"], preserve=["b"]))
    assert got == [(1, "a1", "b0", "c0"), (2, "a2", "b2", None)]


def test_merge_requires_keys(spark):
    target = spark.createDataFrame([(1, "x")], "id int, v string")
    with pytest.raises(ValueError):
        merge_upsert(target, target.drop("id"), ["id"])


def test_merge_rejects_duplicate_batch_keys(spark):
    target = spark.createDataFrame([(1, "x")], "id int, v string")
    batch = spark.createDataFrame([(2, "a"), (2, "b")], "id int, v string")
    with pytest.raises(ValueError):
        merge_upsert(target, batch, ["id"], preserve=(), reject_duplicates=True)


def test_keep_greatest_orders_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, None, "a"), ("k", 1, 5, "b"), ("k", 1, 5, "c"), (None, 1, 1, "x"), (None, 1, 2, "y")],
        "k string, d int, t int, line string",
    )
    got = rows(keep_greatest(df, ["k", "d"], [F.col("t"), F.col("line")]))
    assert got == [(None, 1, 2, "y"), ("k", 1, 5, "c")]


def test_keep_greatest_hot_key(spark):
    # One key carries most rows; the grouped max still returns exactly one winner.
    df = spark.range(0, 50000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"), F.col("id")
    )
    out = keep_greatest(df.repartition(16), ["k"], [F.col("id")])
    assert out.filter("k = 'hot'").first()["id"] == 49996
    assert out.count() == 1 + 15000


small = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["1", "2", None])), min_size=0, max_size=8
)


@settings(max_examples=8, deadline=None)
@given(t=small, b=small)
def test_merge_twice_adds_only_null_keys(spark, t, b):
    sch = "id string, v string"
    target = spark.createDataFrame(t, sch)
    batch = keep_greatest(spark.createDataFrame(b, sch), ["id"], [F.col("v")])
    once = merge_upsert(target, batch, ["id"], preserve=())
    twice = merge_upsert(once, batch, ["id"], preserve=())
    n_null = batch.filter(F.col("id").isNull()).count()
    assert twice.count() == once.count() + n_null
    assert rows(twice.filter(F.col("id").isNotNull())) == rows(once.filter(F.col("id").isNotNull()))
    unmatched = batch.filter(F.col("id").isNotNull()).join(target, "id", "left_anti").count()
    assert once.count() == target.count() + unmatched + n_null


def test_dedup_is_idempotent(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2), (None, 4), (None, 5)], "k string, v int")
    once = keep_greatest(df, ["k"], [F.col("v")])
    assert rows(keep_greatest(once, ["k"], [F.col("v")])) == rows(once)


def test_merge_has_one_plan_without_a_forced_broadcast(spark):
    target = spark.createDataFrame([("c1", D, D, "10", T0), (None, D, D, "1", T0)], SCHEMA)
    batch = spark.createDataFrame([("c1", D, D, "15", T1), ("c4", D, D, "40", T1)], SCHEMA)
    plan = merge_upsert(target, batch, KEYS)._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" in plan and "broadcast" not in plan
