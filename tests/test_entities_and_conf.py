import json

from adlake.operators.entities import normalize_ad_account, normalize_campaign
from adlake.operators.runconf import resolve_run_conf


def test_campaign_overrides(spark):
    payload = json.dumps({"id": "c1", "status": "ACTIVE", "name": None, "adlabels": [{"id": "1", "name": "x"}],
                          "budget_remaining": 10, "is_adset_budget_sharing_enabled": True})
    df = spark.createDataFrame([(1, payload), (2, "not json")], "payload_id bigint, payload string")
    got = {r["payload_id"]: r for r in normalize_campaign(df, {"status": None, "budget": "5000"}).collect()}
    r = got[1]
    assert r["id"] == "c1" and r["status"] is None and r["name"] is None
    assert json.loads(r["adlabels"]) == [{"id": "1", "name": "x"}]
    assert r["budget_remaining"] == "10"
    assert r["extras"] == {"is_adset_budget_sharing_enabled": "true", "budget": "5000"}
    assert got[2]["id"] is None and got[2]["extras"] == {"budget": "5000"}


def test_account_override_wins_even_null(spark):
    df = spark.createDataFrame([(1, json.dumps({"id": "act_1", "currency": "VND"}))], "payload_id bigint, payload string")
    assert normalize_ad_account(df, {"currency": "USD"}).first()["currency"] == "USD"
    assert normalize_ad_account(df, {"currency": None}).first()["currency"] is None


def test_run_conf(spark):
    rows = [
        ("r1", "{}"), ("r2", '{"ad_campaign_metrics_tmp": {"run": false}}'), ("r3", '{"ad_campaign_metrics_tmp": {}}'),
        ("r4", '{"page_metrics_tmp": {"run": true}}'), ("r5", '{"ad_campaign_metrics_tmp": {"run": true}}'),
        ("r6", None), ("r7", "oops"), ("r8", '{"AD_CAMPAIGN_METRICS_TMP": {"run": false}}'),
        ("r9", '{"ad_campaign_metrics_tmp": 5}'),
    ]
    df = spark.createDataFrame(rows, "run_id string, conf string").selectExpr("run_id", "cast(null as timestamp) logical_date", "conf")
    got = {r["run_id"]: (r["has_entry"], r["run_flag"]) for r in resolve_run_conf(df).collect()}
    assert got == {
        "r1": (False, True), "r2": (True, False), "r3": (True, False), "r4": (False, True), "r5": (True, True),
        "r6": (False, True), "r7": (False, True), "r8": (False, True), "r9": (True, False),
    }
