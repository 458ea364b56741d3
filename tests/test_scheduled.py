"""One scheduled run end to end on pages the test builds."""

import json
import tempfile

from adlake.plans import load
from adlake.plans.scheduled import newest_scheduled_run, run_once
from adlake.schemas import FACT_COLUMNS, FACT_SCHEMA

PAGES = ("request_id string, page_index int, system_user_id string, run_id string, request_path string, url string, "
         "requested_until bigint, status int, fetched_at timestamp, body string")
RUN = "scheduled__2026-11-02T00:00:00+00:00"
OLD = "scheduled__2026-11-01T00:00:00+00:00"
# Made-up token for the test.
TOK = "tok-made-up"


def page(rid, i, path, body, status=200, user="u1", run=RUN, url=None):
    return (rid, i, user, run, path, url or f"https://x.test/{path}?access_token={TOK}", None, status, None, json.dumps(body))


def record(cid, day, spend):
    return {"campaign_id": cid, "date_start": "2026-10-01", "date_stop": day, "spend": spend,
            "updated_time": f"{day}T10:00:00+0700", "campaign_name": "Khuyến mãi"}


def test_run_once_lands_and_loads(spark):
    pages = spark.createDataFrame([
        page("m", 1, "me", {"id": "u1"}),
        page("a", 1, "me?fields=adaccounts", {"adaccounts": {"data": [{"id": "act_1"}]}}),
        page("c", 1, "act_1/campaigns", {"data": [
            {"id": "k1", "insights": {"data": [record("k1", "2026-11-02", "9")],
                                      "paging": {"next": f"https://x.test/k1/insights?access_token={TOK}&after=x"}}},
            {"id": "k2"}]}),
        page("m0", 1, "me", {"id": "u1"}, run=OLD),
        page("m2", 1, "me", {"error": {"message": "expired", "code": 190}}, status=400, user="u2"),
    ], PAGES)
    sheet = spark.createDataFrame([(1, ["system_user_id", "access_token"]), (2, ["u1", "t1"]), (3, ["u2", "t2"])],
                                  "sheet_row bigint, cells array<string>")
    runs = spark.createDataFrame([(RUN, None, '{"ad_campaign_metrics_tmp": {"run": false}}')],
                                 "run_id string, logical_date timestamp, conf string")
    assert newest_scheduled_run(pages) == RUN
    root = tempfile.mkdtemp(prefix="sched-")
    table = f"{root}/fact"
    base = {c: None for c in FACT_COLUMNS}
    load.seed_fact_table(spark.createDataFrame([tuple(base[c] for c in FACT_COLUMNS)], FACT_SCHEMA).limit(0), table)
    s = run_once(spark, RUN, runs, sheet, pages, table, root, "2026-12-01T00:00:00Z")
    assert (s.has_entry, s.run_flag) == (True, False)
    assert (s.landed_rows, s.staged_rows, s.target_rows, s.rejected_rows) == (1, 1, 1, 0)
    assert (s.failed_requests, s.empty_sources) == (1, 1)
    got = load.read_fact(spark, table).first()
    assert got["campaign_id"] == "k1" and got["spend"] == "9" and got["campaign_name"] == "Khuyến mãi"
