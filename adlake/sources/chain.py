"""The extraction chain: identity, accounts and campaigns requests, each built from the answers before it.

Requests are rows (`run_id`, `system_user_id`, `request_path`, `params`). What
answers them is passed in: a function from requests to their pages (the three
names, `page_index`, `status`, `body`). `recorded` answers from stored pages and
`live` from the API. Access tokens are known to `live` alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from adlake.schemas import INSIGHT_FIELDS
from adlake.sources.api import ACCOUNTS, ID_LIST, IDENTITY, listed_campaigns
from adlake.sources.fetch import Transport, fetch_pages

REQUEST = ("run_id", "system_user_id", "request_path")
PAGE_SIZE = 300
_NO_PARAMS = "cast(map() as map<string,string>)"

Answers = Callable[[DataFrame], DataFrame]


def campaign_params() -> Column:
    """What a campaigns request asks for: the 96 insight fields over the campaign's lifetime, 300 campaigns a page."""
    fields = "insights.date_preset(maximum){" + ",".join(INSIGHT_FIELDS) + "}"
    return F.create_map(F.lit("fields"), F.lit(fields), F.lit("limit"), F.lit(str(PAGE_SIZE)))


def campaign_requests(accounts: DataFrame) -> DataFrame:
    """One campaigns request per account (`run_id`, `system_user_id`, `account_id`)."""
    path = F.concat("account_id", F.lit("/campaigns"))
    return accounts.select("run_id", "system_user_id", path.alias("request_path"), campaign_params().alias("params"))


def fan_out(accounts: DataFrame, answers: Answers) -> DataFrame:
    """Request every account's campaigns and give one row per campaign listed.

    A request with any page whose status isn't 200 gives nothing, without affecting
    other accounts; nor do accounts without an answer.
    """
    pages = answers(campaign_requests(accounts))
    good = pages.groupBy(*REQUEST).agg(F.min(F.col("status") == 200).alias("ok")).filter("ok")
    return listed_campaigns(pages.join(good, list(REQUEST), "left_semi"))


def recorded(pages: DataFrame) -> Answers:
    """Answers from recorded pages; of several chains for a request the one with the greatest `request_id`."""
    newest = pages.groupBy(*REQUEST).agg(F.max("request_id").alias("request_id"))
    chosen = pages.join(newest, [*REQUEST, "request_id"], "left_semi").select(*REQUEST, "page_index", "status", "body")
    return lambda requests: chosen.join(requests.select(*REQUEST), list(REQUEST), "left_semi")


def live(tokens: DataFrame, transport_factory: Callable[[], Transport], base_url: str, landing: str,
         partitions: int | None = None) -> Answers:
    """Answers from the API at `base_url`, version included.

    `tokens` has `system_user_id` and `access_token`. The redacted pages of each
    step are written to a new folder under `landing` and read from there, so
    that no request is sent again when its answer is used twice.
    """

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.join(tokens.select("system_user_id", "access_token"), "system_user_id")
        query = F.array_join(F.transform(F.map_entries("params"), lambda p: F.concat(p["key"], F.lit("="), F.url_encode(p["value"]))), "&")
        url = F.concat(
            F.lit(base_url.rstrip("/") + "/"), "request_path", F.when(F.col("request_path").contains("?"), "&").otherwise("?"),
            query, F.when(query != "", "&").otherwise(""), F.lit("access_token="), F.url_encode("access_token"),
        )
        key = F.to_json(F.struct(*REQUEST))
        chains = asked.select(key.alias("request_id"), url.alias("url"),
                              F.when(F.col("request_path") == ACCOUNTS, "adaccounts").alias("paging_key"))
        folder = f"{landing.rstrip('/')}/pages-{uuid.uuid4().hex[:12]}"
        fetch_pages(chains, transport_factory, partitions).write.parquet(folder)
        names = F.from_json("request_id", ", ".join(f"{c} string" for c in REQUEST))
        pages = requests.sparkSession.read.parquet(folder)
        return pages.select(names.alias("r"), "page_index", "status", "body").select("r.*", "page_index", "status", "body")

    return answer


def _records(requests: DataFrame, answers: Answers) -> DataFrame:
    """One row per record with an id, or one row that says why the request has none."""
    body = F.col("body")
    listed = F.coalesce(F.get_json_object(body, "$.adaccounts.data"), F.get_json_object(body, "$.data"))
    one = F.array(F.struct(F.get_json_object(body, "$.id").alias("id")))
    items = F.when(F.col("request_path") == IDENTITY, one).otherwise(F.from_json(listed, ID_LIST))
    ids = F.filter(F.transform(items, lambda x: x["id"]), lambda x: x != "")
    pages = answers(requests).select(*REQUEST, (F.col("status") == 200).alias("ok"), F.coalesce(ids, F.expr("cast(array() as array<string>)")).alias("ids"))
    chains = pages.groupBy(*REQUEST).agg(F.min("ok").alias("ok"), F.sum(F.size("ids")).alias("n"))
    outcome = F.when(F.col("ok").isNull(), "missing").when(~F.col("ok"), "failed").when(F.col("n") == 0, "empty").otherwise("ok")
    told = requests.join(chains, list(REQUEST), "left").select(*REQUEST, "params", outcome.alias("outcome"))
    found = pages.select(*REQUEST, F.explode("ids").alias("record_id"))
    good = told.filter("outcome = 'ok'").join(found, list(REQUEST))
    return good.unionByName(told.filter("outcome != 'ok'").withColumn("record_id", F.lit(None).cast("string")))


def extract_chain(sources: DataFrame, answers: Answers) -> DataFrame:
    """Ask for each source's identity, its accounts and every account's campaigns.

    `sources` has `run_id` and `system_user_id`. Accounts are asked for only
    where the identity has an id, campaigns once per account listed. Each
    record received carries the path and parameters of its request and outcome
    `ok`; a request without records has one row instead: `failed` (a page's
    status isn't 200), `missing` (no answer) or `empty`. Requests don't affect
    each other.
    """
    source = ("run_id", "system_user_id")
    plain = F.expr(_NO_PARAMS).alias("params")
    identities = _records(sources.select(*source, F.lit(IDENTITY).alias("request_path"), plain), answers)
    known = identities.filter("outcome = 'ok'").select(*source).distinct()
    accounts = _records(known.select(*source, F.lit(ACCOUNTS).alias("request_path"), plain), answers)
    listed = accounts.filter("outcome = 'ok'").select(*source, F.col("record_id").alias("account_id")).distinct()
    campaigns = _records(campaign_requests(listed), answers)
    out = identities.unionByName(accounts).unionByName(campaigns)
    return out.select(*REQUEST, "params", "outcome", "record_id")
