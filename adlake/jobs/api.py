"""Jobs over the credential sheet and recorded API pages: extraction replay and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adlake.functions import localtime as lt
from adlake.functions.instants import parse_iso_instant
from adlake.jobs import sqlparts as _q
from adlake.jobs.common import new_run, tables
from adlake.operators.entities import normalize_ad_account as normalize_account_op, normalize_campaign as normalize_campaign_op
from adlake.operators.shape import as_fields
from adlake.schemas import CAMPAIGN_FIELDS, INSIGHT_FIELDS, INSIGHT_LEAD
from adlake.session import ZONE
from adlake.sinks import tables as sinks
from adlake.sources import api, chain, sheet

LANDED_LEAD = ("run_id", "system_user_id", *INSIGHT_LEAD)


def source_config_scan(spark: SparkSession, folder: str, body_offset: int = 1) -> DataFrame:
    """The credential sheet as positional (id, token) strings after the header row."""
    (s,) = tables(spark, folder, "source_sheet")
    return sheet.source_config(s, body_offset)


def source_sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Blank rows, missing tokens, padded ids and repeated sources of the credential sheet."""
    (s,) = tables(spark, folder, "source_sheet")
    return sheet.validate_sheet(s)


def paged_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded page with its chain status, page count and redacted next cursor."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.scan_chains(pages)


def account_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Ad-account ids of each source that passed its identity check, per run."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.discover_accounts(pages)


def campaign_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Every discovered account's campaigns, requested with their insights and answered by recorded pages; failed chains are isolated."""
    (pages,) = tables(spark, folder, "api_pages")
    return chain.fan_out(api.discover_accounts(pages), chain.recorded(pages))


def flatten_insights(spark: SparkSession, folder: str) -> DataFrame:
    """One 96-field row per insight record nested in campaigns pages."""
    (pages,) = tables(spark, folder, "api_pages")
    return as_fields(api.flatten_insights(pages), ("request_id", "page_index", *INSIGHT_LEAD))


def unwrap_page_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each successful page under its data key, or the whole body."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.unwrap_envelope(pages)


def page_cursor_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Pages kept once each chain's paging stops."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.cursor_cutoff(pages)


def request_error_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One error row per failed request, its data pages discarded."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.request_errors(pages)


def token_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Stored URLs and bodies with access tokens replaced by REDACTED."""
    (pages,) = tables(spark, folder, "api_pages")
    return api.redact_pages(pages).select("request_id", "page_index", "url", "body")


def nested_insight_cursor_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Insight records on the further pages of a campaign's insights, and a row for each cursor that led to none."""
    pages, further = tables(spark, folder, "api_pages", "insight_pages")
    found = api.follow_insight_cursors(pages, further)
    lead = [c for c in found.columns if c != "record"]
    own = [f for f in INSIGHT_FIELDS if f != "campaign_id"]  # the cursor's campaign is named already
    return as_fields(found.select(*lead, *[F.col("record")[f].alias(f) for f in own]), (*lead, "date_start", "date_stop"))


def live_extraction_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Identity, accounts and campaigns requested in turn for every configured source, answered by recorded pages."""
    s, pages = tables(spark, folder, "source_sheet", "api_pages")
    runs = pages.select("run_id", "system_user_id").distinct()
    sources = runs.join(sheet.configured_sources(s).select("system_user_id"), "system_user_id", "left_semi")
    return chain.extract_chain(sources, chain.recorded(pages))


def empty_source_marker(spark: SparkSession, folder: str) -> DataFrame:
    """EMPTY status markers for source runs that yield no campaigns, written to a status table."""
    s, pages = tables(spark, folder, "source_sheet", "api_pages")
    ids = sheet.body_rows(s).select(F.trim(F.get(F.col("cells"), 0)).alias("system_user_id"))
    out = f"{new_run(spark, 'empty_source_marker')}/source_status"
    api.empty_markers(pages, ids).write.parquet(out)
    return spark.read.parquet(out)


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    s, pages = tables(spark, folder, "source_sheet", "api_pages")
    sources = sheet.configured_sources(s)
    return api.landed_insights(pages, sources), pages, sources


def extract_to_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Replay of every recorded extraction, landed as JSON Lines and read back.

    Beside the landing folder the run writes the redacted pages, one error
    row per failed request and an EMPTY status row per source run without
    campaigns.
    """
    rows, pages, sources = _landed(spark, folder)
    run = new_run(spark, "extract_to_landing")
    api.redact_pages(pages).write.parquet(f"{run}/api_pages")
    api.request_errors(pages).write.parquet(f"{run}/request_errors")
    api.empty_markers(pages, sources).write.parquet(f"{run}/source_status")
    sinks.write_jsonl_landing(rows, f"{run}/landing")
    return as_fields(sinks.read_jsonl_landing(spark, f"{run}/landing").select(*rows.columns), LANDED_LEAD)


def jsonl_landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows written as JSON Lines per (run, source), one partition rewritten, then read back."""
    rows, _, _ = _landed(spark, folder)
    run = new_run(spark, "jsonl_landing_write")
    path = f"{run}/landing"
    rows.write.parquet(f"{run}/extraction")  # everything below reads this copy
    rows = spark.read.parquet(f"{run}/extraction")
    sinks.write_jsonl_landing(rows, path)
    first = rows.select("run_id", "system_user_id").orderBy("run_id", "system_user_id").limit(1)
    sinks.write_jsonl_landing(rows.join(first, ["run_id", "system_user_id"], "left_semi"), path)
    return as_fields(sinks.read_jsonl_landing(spark, path).select(*rows.columns), LANDED_LEAD)


def normalize_campaign(spark: SparkSession, folder: str, overrides=None) -> DataFrame:
    """Campaign objects over the 39 known fields plus extras, with overrides applied."""
    (p,) = tables(spark, folder, "campaign_payloads")
    if overrides is None:
        overrides = {"status": None, "budget": "5000"}
    return normalize_campaign_op(p, overrides)


def normalize_ad_account(spark: SparkSession, folder: str, overrides=None) -> DataFrame:
    """Ad-account objects over the 59 known fields plus extras, with overrides applied."""
    (p,) = tables(spark, folder, "ad_account_payloads")
    return normalize_account_op(p, overrides or {}, keep=("payload_id", "system_user_id", "fetched_at"))


def datetime_to_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign start times as epoch ms and s, and their date as epoch ms of local midnight (UTC+7)."""
    (p,) = tables(spark, folder, "campaign_payloads")
    text = F.get_json_object("payload", "$.start_time")
    ts = parse_iso_instant(text)
    day = parse_iso_instant(F.concat(F.substring(text, 1, 10), F.lit("T00:00:00+07:00")))
    return p.select(
        "payload_id",
        lt.epoch_ms(ts).alias("start_epoch_ms"),
        lt.epoch_s_toward_zero(ts).alias("start_epoch_s"),
        F.when(ts.isNotNull(), lt.epoch_ms(day)).alias("start_day_epoch_ms"),
    )


def epoch_to_datetime(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """Requested `until` epoch seconds rendered as local ISO and SQL text."""
    (pages,) = tables(spark, folder, "api_pages")
    loc = lt.local(F.timestamp_seconds("requested_until"), zone)
    return pages.filter(F.col("requested_until").isNotNull()).select(
        "request_id", "page_index",
        F.date_format(loc, lt.ISO6).alias("until_iso6"), F.date_format(loc, lt.SQL).alias("until_sql"),
    )


# Reference SQL (DuckDB dialect, session TimeZone UTC) over the tables registered as views.

SOURCE_CONFIG_SCAN_SQL = r"""
SELECT sheet_row, cells[1] AS system_user_id, cells[2] AS access_token FROM source_sheet
WHERE sheet_row > (SELECT min(sheet_row) FROM source_sheet)
"""

SOURCE_SHEET_VALIDATION_SQL = r"""
WITH b AS (
  SELECT sheet_row, cells, cells[1] AS c0, cells[2] AS c1, nullif(trim(cells[1]), '') AS sid
  FROM source_sheet WHERE sheet_row > (SELECT min(sheet_row) FROM source_sheet))
SELECT sheet_row, sid AS system_user_id,
       coalesce(list_bool_and(list_transform(cells, lambda c: coalesce(trim(c), '') = '')), true) AS blank,
       coalesce(c1 = '', true) AS missing_token,
       coalesce(c0 <> trim(c0), false) AS padded_id,
       coalesce(sid IS NOT NULL AND EXISTS (SELECT 1 FROM b e WHERE e.sid = b.sid AND e.sheet_row < b.sheet_row), false) AS repeated_id,
       NOT coalesce(list_bool_and(list_transform(cells, lambda c: coalesce(trim(c), '') = '')), true)
         AND NOT coalesce(c1 = '', true) AND sid IS NOT NULL AS usable
FROM b
"""

TOKEN_REDACTION_SQL = r"""
SELECT request_id, page_index, regexp_replace(url, '(access_token=)[^&"\s]+', '\1REDACTED', 'g') AS url,
       regexp_replace(body, '(access_token=)[^&"\s]+', '\1REDACTED', 'g') AS body
FROM api_pages
"""

REQUEST_ERROR_ROWS_SQL = r"""
WITH f AS (SELECT request_id, min(page_index) AS fp FROM api_pages WHERE status <> 200 GROUP BY 1)
SELECT p.request_id, p.run_id, p.system_user_id, p.request_path, p.page_index AS failed_page, p.status,
       CASE WHEN json_valid(p.body) THEN TRY_CAST(json_extract(p.body, '$.error.code') AS BIGINT) END AS error_code,
       regexp_replace(CASE WHEN json_valid(p.body) THEN json_extract_string(p.body, '$.error.message') END,
                      '(access_token=)[^&"\s]+', '\1REDACTED', 'g') AS error_message,
       (SELECT count(*) FROM api_pages q WHERE q.request_id = p.request_id AND q.page_index < f.fp)::INT AS discarded_pages
FROM f JOIN api_pages p ON p.request_id = f.request_id AND p.page_index = f.fp
"""

EPOCH_TO_DATETIME_SQL = r"""
SELECT request_id, page_index,
       strftime(timezone('Asia/Ho_Chi_Minh', to_timestamp(requested_until)), '%Y-%m-%dT%H:%M:%S.%f') AS until_iso6,
       strftime(timezone('Asia/Ho_Chi_Minh', to_timestamp(requested_until)), '%Y-%m-%d %H:%M:%S') AS until_sql
FROM api_pages WHERE requested_until IS NOT NULL
"""

PAGED_API_SCAN_SQL = f"""
WITH c AS (SELECT request_id, bool_and(status = 200) AS chain_ok, count(*)::INT AS pages_in_chain
           FROM api_pages GROUP BY request_id)
SELECT p.request_id, p.page_index, p.status, c.chain_ok, c.pages_in_chain, {_q.redact(_q.cursor('p'))} AS next_url, p.body
FROM api_pages p JOIN c ON c.request_id = p.request_id
"""

ACCOUNT_DISCOVERY_SQL = _q.ACCOUNTS

CAMPAIGN_FANOUT_SQL = f"""
SELECT run_id, system_user_id, account_id, json_extract_string(e, '$.id') AS campaign_id,
       coalesce(json_array_length(json_extract(e, '$.insights.data')) > 0, false) AS has_insights, page_index
FROM ({_q.CAMPAIGN_ELEMENTS})
"""

PAGE_CURSOR_CUTOFF_SQL = rf"""
WITH p AS (SELECT request_id, page_index, status, requested_until, {_q.cursor()} AS nxt FROM api_pages),
s AS (SELECT *, nxt IS NULL OR coalesce(requested_until IS NOT NULL
        AND TRY_CAST(nullif(regexp_extract(nxt, 'until=(\d+)', 1), '') AS BIGINT) >= requested_until, false) AS stop
      FROM p),
c AS (SELECT request_id, min(CASE WHEN stop THEN page_index END) AS cut FROM s GROUP BY request_id)
SELECT s.request_id, s.page_index, s.status FROM s JOIN c ON c.request_id = s.request_id
WHERE c.cut IS NULL OR s.page_index <= c.cut
"""

UNWRAP_PAGE_ENVELOPE_SQL = r"""
WITH p AS (
  SELECT request_id, page_index,
         CASE WHEN regexp_matches(request_path, '^act_[^/]+/campaigns$') THEN json_extract(body, '$.data')
              WHEN request_path = 'me?fields=adaccounts' THEN json_extract(body, '$.adaccounts')
              ELSE body::JSON END AS payload
  FROM api_pages WHERE status = 200),
i AS (
  SELECT request_id, page_index,
         CASE WHEN payload IS NULL THEN ['{}'::JSON] WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]')
              ELSE [payload] END AS items
  FROM p)
SELECT request_id, page_index, unnest(range(1, len(items) + 1))::INT AS item_no, unnest(items)::VARCHAR AS item FROM i
"""

FLATTEN_INSIGHTS_SQL = f"""
WITH c AS (SELECT request_id, page_index, unnest(json_extract(body, '$.data[*]')) AS e FROM api_pages
           WHERE regexp_matches(request_path, '^act_[^/]+/campaigns$') AND status = 200),
r AS (SELECT request_id, page_index, unnest(json_extract(e, '$.insights.data[*]')) AS r FROM c
      WHERE json_type(e, '$.insights.data') = 'ARRAY'),
f AS (SELECT request_id, page_index, {_q.insight_record_cols()} FROM r)
{_q.present_scan('f', ('request_id', 'page_index'))}
"""

_LANDED = f"""
WITH c AS (SELECT * FROM ({_q.CAMPAIGN_ELEMENTS}) WHERE system_user_id IN ({_q.CONFIGURED})),
r AS (SELECT run_id, system_user_id, unnest(json_extract(e, '$.insights.data[*]')) AS r FROM c
      WHERE json_type(e, '$.insights.data') = 'ARRAY'),
f AS (SELECT run_id, system_user_id, {_q.insight_record_cols()} FROM r)
{_q.present_scan('f', ('run_id', 'system_user_id'))}
"""
EXTRACT_TO_LANDING_SQL = _LANDED
JSONL_LANDING_WRITE_SQL = _LANDED

EMPTY_SOURCE_MARKER_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, system_user_id FROM api_pages WHERE system_user_id IN ({_q.SHEET_IDS})),
y AS (SELECT DISTINCT run_id, system_user_id FROM ({_q.CAMPAIGN_ELEMENTS}))
SELECT s.run_id, NULL::VARCHAR AS campaign_id,
       TRY_CAST(regexp_extract(s.run_id, '__(.+)$', 1) AS TIMESTAMPTZ)::TIMESTAMP AS date_start,
       TRY_CAST(regexp_extract(s.run_id, '__(.+)$', 1) AS TIMESTAMPTZ)::TIMESTAMP AS date_stop,
       s.system_user_id AS bm_id, NULL::VARCHAR AS ad_account_id, 'EMPTY' AS data_status
FROM s ANTI JOIN y ON y.run_id = s.run_id AND y.system_user_id = s.system_user_id
"""

DATETIME_TO_EPOCH_SQL = f"""
WITH p AS (SELECT payload_id, CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.start_time') END AS s
           FROM campaign_payloads),
t AS (SELECT payload_id, {_q.iso('s')} AS ts, {_q.iso("substr(s, 1, 10) || 'T00:00:00+07:00'")} AS day FROM p)
SELECT payload_id, epoch_ms(ts) AS start_epoch_ms, trunc(epoch_us(ts) / 1000000)::BIGINT AS start_epoch_s,
       CASE WHEN ts IS NOT NULL THEN epoch_ms(day) END AS start_day_epoch_ms
FROM t
"""

NORMALIZE_CAMPAIGN_SQL = _q.normalized_entities(
    CAMPAIGN_FIELDS, {"status": None, "budget": "5000"}
)
