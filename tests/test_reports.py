"""Reports against reference SQL on the tables, and on small rows made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adlake.jobs import reports
from adlake.jobs import warehouse
from adlake.operators.reports import action_rows, change_log, reconcile, spend_with_settings
from adlake.schemas import FACT_KEY

from oracle import duck, rows_of_spark, rows_of_sql

CASES = {
    "campaign_period_report": (reports.campaign_period_report, reports.CAMPAIGN_PERIOD_REPORT_SQL),
    "landing_gap_report": (reports.landing_gap_report, reports.LANDING_GAP_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, size, name):
    folder = os.path.join(data_dir, size)
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} tables")
    job, sql = CASES[name]
    df = job(spark, folder)
    assert rows_of_spark(df) == rows_of_sql(duck(folder), sql, df.columns)


def test_actions_are_object_elements_with_a_type(spark):
    text = '[{"action_type":"click","value":1.50},"{\\"action_type\\":\\"no\\"}",{"value":"2"},{"action_type":"play","value":[1,2e3]},7]'
    rows = [("k", text, "x[1]"), ("k", " [ ] ", None), (None, '[{"action_type":"a"}] tail', '[{"action_type":"b"}]')]
    fact = spark.createDataFrame(rows, "campaign_id string, actions string, note string").select(
        "*", F.lit(None).cast("timestamp").alias("date_start"), F.lit(None).cast("timestamp").alias("date_stop"))
    got = sorted(tuple(r)[3:] for r in action_rows(fact).collect())
    assert got == [("actions", 1, "click", "1.50"), ("actions", 4, "play", "[1,2e3]"), ("note", 1, "b", None)]


def test_changes_follow_each_other_across_days(spark):
    day = dt.datetime(2026, 11, 1, 12)
    rows = [
        (1, day, '{"id":"a","status":"ON","o":{"x":1,"y":2},"budget":5}'),
        (2, day, '{"o":{"y":2,"x":1},"id":"a","status":"OFF","budget":"5","gone":null}'),
        (3, day + dt.timedelta(days=9), '{"id":"a","status":"OFF","budget":5.0,"l":[2,1]}'),
        (4, day, '{"id":"b"}'), (5, day, '{"status":"ON"}'), (6, day, "no object"),
    ]
    payloads = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, payload string").withColumn("entity", F.lit("campaign"))
    got = sorted((r.payload_id, r.field, r.old_value, r.new_value) for r in change_log(payloads).collect())
    assert got == [(2, "status", "ON", "OFF"), (3, "budget", "5", "5.0"), (3, "l", None, "[2,1]"), (3, "o", '{"y":2,"x":1}', None)]


def test_a_string_that_looks_like_json_is_compared_as_text(spark):
    day = dt.datetime(2026, 11, 1)
    rows = [(1, day, '{"id":"a","note":"[1, 2]","list":[1, 2]}'), (2, day, '{"id":"a","note":"[1,2]","list":[1,2]}')]
    payloads = spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, payload string").withColumn("entity", F.lit("campaign"))
    assert [(r.field, r.old_value, r.new_value) for r in change_log(payloads).collect()] == [("note", "[1, 2]", "[1,2]")]


D, E = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 2)


def test_reconciliation_of_landed_and_stored_rows(spark):
    schema = "campaign_id string, date_start timestamp, date_stop timestamp, spend string, actions string, note string, extraction_timestamp timestamp"
    landed = [("same", D, D, "1", '[{"a":1.0,"b":"x, 2.0"}]', None, E), ("new", D, D, "1", None, None, E), ("other", D, D, "1.0", '{"a":[1]}', "N", E), (None, D, D, "1", None, None, E)]
    stored = [("same", D, D, "1", ' [{"b":"x, 2.0","a":1}]', None, D), ("old", D, E, "1", None, None, D), ("other", D, D, "1", '{"a":[2]}', "n", D),
              ("other", D, D, "1.0", '{"a": [1]}', None, D), ("same", D, None, "9", None, None, D)]
    got = reconcile(spark.createDataFrame(landed, schema).withColumn("object_path", F.lit("o")), spark.createDataFrame(stored, schema))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("missing", "new", D, D, None, "o"), ("extra", "old", D, E, None, None),
        ("differs", "other", D, D, ["spend", "actions", "note"], "o"), ("differs", "other", D, D, ["note"], "o"),
    ], key=str)


def test_after_the_load_only_extra_rows_remain(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    before = {r.status for r in reports.warehouse_reconciliation(spark, folder).select("status").distinct().collect()}
    assert "missing" in before
    loaded = warehouse.with_all_lines(spark, folder, "test")
    read = reports.tables
    monkeypatch.setattr(reports, "tables", lambda s, f, *names: [*read(s, f, *names[:-1]), loaded])
    assert {r.status for r in reports.warehouse_reconciliation(spark, folder).select("status").distinct().collect()} <= {"extra"}


def test_a_period_has_the_settings_of_its_last_day(spark):
    periods = spark.createDataFrame([("a", D, D, 1, "VND", 5), ("a", D, E, 1, "VND", 7), ("b", D, D, 1, "VND", 1)],
                                    "campaign_id string, date_start timestamp, date_stop timestamp, days int, account_currency string, spend int")
    end = D + dt.timedelta(hours=17)
    rows = [
        (1, D, '{"id":"a","status":"ON","daily_budget":"10"}'), (3, D, '{"id":"a","status":"OFF","lifetime_budget":1.50}'), (2, D, '{"id":"a","status":"no"}'),
        (4, end, '{"id":"a","status":{"s": [1]}}'), (5, D, '{"id":"b"} tail'), (6, D, '{"status":"b"}'), (7, E + dt.timedelta(days=1), '{"id":"b","status":"late"}'),
    ]
    got = spend_with_settings(periods, spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, payload string"))
    assert got.columns == [*FACT_KEY, "days", "account_currency", "spend", "payload_id", "status", "daily_budget", "lifetime_budget"]
    assert sorted(tuple(r)[5:] for r in got.collect()) == [(1, None, None, None, None), (5, 3, "OFF", None, "1.50"), (7, 4, '{"s":[1]}', None, None)]
