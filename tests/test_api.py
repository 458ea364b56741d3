import json

from pyspark.sql import functions as F

from adlake.schemas import INSIGHT_FIELDS
from adlake.sources import chain, fetch, sheet

PAGES = ("request_id string, page_index int, system_user_id string, run_id string, request_path string, url string, "
         "requested_until bigint, status int, fetched_at timestamp, body string")
RUN = "scheduled__2026-11-01T00:00:00+00:00"
# Made-up tokens for the test.
TOK = "tok-secret-1"


def page(rid, i, path, body, status=200, until=None, user="u1", url=None):
    return (rid, i, user, RUN, path, url or f"https://x.test/v1/{path}?access_token={TOK}", until, status, None,
            json.dumps(body) if not isinstance(body, str) else body)


def campaigns(ids, nxt=None, insights=True):
    data = []
    for c in ids:
        e = {"id": c}
        if insights:
            e["insights"] = {"data": [{"campaign_id": c, "date_start": "2026-11-01", "spend": 1.5, "actions": [{"a": 1}]}]}
        data.append(e)
    body = {"data": data, "paging": {"next": nxt} if nxt else {}}
    return body


def fixture_pages(spark):
    rows = [
        page("me1", 1, "me", {"id": "u1", "name": "BM"}),
        page("acc", 1, "me?fields=adaccounts", {"adaccounts": {"data": [{"id": "act_1"}, {"id": "act_2"}], "paging": {"next": f"https://x.test/acc?access_token={TOK}&after=2"}}, "id": "u1"}),
        page("acc", 2, "me?fields=adaccounts", {"data": [{"id": "act_3"}]}),
        page("c1", 1, "act_1/campaigns", campaigns(["k1"], nxt=f"https://x.test/c?access_token={TOK}&until=150")),
        page("c1", 2, "act_1/campaigns", campaigns(["k2"], insights=False)),
        page("c2", 1, "act_2/campaigns", campaigns(["k3"], nxt="https://x.test/c2?after=2")),
        page("c2", 2, "act_2/campaigns", {"error": {"message": f"bad token access_token={TOK}", "code": 190}}, status=500),
        page("me2", 1, "me", {"error": {"message": "expired", "code": 190}}, status=400, user="u2"),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_sheet(spark):
    cells = [(1, ["system_user_id", "access_token"]), (2, [" u1 ", "t1"]), (3, ["u2"]), (4, []), (5, ["", ""]),
             (6, ["u1", "t2", "note"]), (7, ["u3", ""])]
    s = spark.createDataFrame(cells, "sheet_row bigint, cells array<string>")
    cfg = [tuple(r) for r in sheet.source_config(s).orderBy("sheet_row").collect()]
    assert cfg[0] == (2, " u1 ", "t1") and cfg[1] == (3, "u2", None) and cfg[2] == (4, None, None)
    v = {r["sheet_row"]: r for r in sheet.validate_sheet(s).collect()}
    assert v[2]["padded_id"] and v[2]["usable"] and not v[2]["repeated_id"]
    assert v[6]["repeated_id"] and v[4]["blank"] and v[5]["blank"] and v[3]["missing_token"]
    assert not v[7]["usable"]
    srcs = {r["system_user_id"]: r["access_token"] for r in sheet.configured_sources(s).collect()}
    assert srcs == {"u1": "t2"}


def test_live_fetch_replays_recorded_pages(spark):
    recorded = {
        "https://x.test/p1?access_token=t": (200, json.dumps({"data": [1], "paging": {"next": "https://x.test/p2?access_token=t"}})),
        "https://x.test/p2?access_token=t": (200, json.dumps({"data": [2], "paging": {"next": "https://x.test/p3?until=900"}})),
        "https://x.test/p3?until=900": (200, json.dumps({"data": [3]})),
        "https://x.test/q1": (500, json.dumps({"error": {"message": "boom"}})),
    }

    def transport():
        return lambda url: recorded[url]

    req = spark.createDataFrame(
        [("r1", "https://x.test/p1?access_token=t", None), ("r2", "https://x.test/p1?access_token=t", 900),
         ("r3", "https://x.test/q1", None)],
        "request_id string, url string, requested_until bigint",
    )
    got = sorted((r["request_id"], r["page_index"], r["status"]) for r in fetch.fetch_pages(req, transport, partitions=2).collect())
    assert got == [("r1", 1, 200), ("r1", 2, 200), ("r1", 3, 200), ("r2", 1, 200), ("r2", 2, 200), ("r3", 1, 500)]
    urls = [r["url"] for r in fetch.fetch_pages(req, transport).collect()]
    assert all("access_token=t" not in u for u in urls)


def test_chain_asks_for_campaigns_of_every_account(spark, scratch):
    token, fields = TOK, len(INSIGHT_FIELDS)
    some, none = json.dumps(campaigns(["k1", "k2"])), json.dumps(campaigns([]))

    def transport():
        def get(url):
            assert url.endswith(f"access_token={token}")
            path = url.removeprefix("https://x.test/v1/").split("access_token")[0]
            if path == "me?":
                return 200, '{"id": "u1"}'
            if path.startswith("me?fields=adaccounts"):
                return 200, '{"adaccounts": {"data": [{"id": "act_1"}, {"id": "act_2"}, {"id": "act_3"}]}}'
            assert "limit=300" in path and path.count("%2C") == fields - 1 and "date_preset%28maximum%29" in path
            if path.startswith("act_2"):
                raise OSError(f"no route to {url}")
            return 200, some if path.startswith("act_1") else none
        return get

    sources = spark.createDataFrame([(RUN, "u1")], "run_id string, system_user_id string")
    tokens = spark.createDataFrame([("u1", TOK)], "system_user_id string, access_token string")
    answers = chain.live(tokens, transport, "https://x.test/v1", f"{scratch}/landing")
    rows = chain.extract_chain(sources, answers).collect()
    assert sorted((r.request_path, r.outcome, r.record_id or "", len(r.params)) for r in rows) == [
        ("act_1/campaigns", "ok", "k1", 2), ("act_1/campaigns", "ok", "k2", 2), ("act_2/campaigns", "failed", "", 2),
        ("act_3/campaigns", "empty", "", 2), ("me", "ok", "u1", 0), ("me?fields=adaccounts", "ok", "act_1", 0),
        ("me?fields=adaccounts", "ok", "act_2", 0), ("me?fields=adaccounts", "ok", "act_3", 0)]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
    assert not stored.filter(F.concat_ws(" ", "url", "body", "request_id").contains(TOK)).count()
