"""Builders of the reference SQL (DuckDB dialect) for the landing scans and warehouse loads.

The statements are generated from the declared field lists, so they track
the schema; tests run them over the same tables as the jobs and compare.
"""

from __future__ import annotations

from adlake.schemas import FACT_COLUMNS, FACT_KEY, FACT_LEAD, INSIGHT_FIELDS, INSIGHT_LEAD, STAMP_COLUMN, TIME_FIELDS

AS_OF = "TIMESTAMP '2026-12-01 00:00:00'"
ISO_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?([+-]\d{2}:?\d{2}|Z)?)?$"
IS_OBJ = r"json_valid(line) AND regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$')"
NOT_BLANK = r"NOT regexp_matches(line, '^\s*$')"
NEWEST_RUN = r"""
  SELECT object_path FROM landing_files
  WHERE starts_with(object_path, 'ads2/')
    AND TRY_CAST(regexp_extract(object_path, '^ads2/([^/]+)/([^/]+)\.jsonl$', 1) AS TIMESTAMPTZ) = (
      SELECT max(TRY_CAST(regexp_extract(object_path, '^ads2/([^/]+)/([^/]+)\.jsonl$', 1) AS TIMESTAMPTZ))
      FROM landing_files WHERE starts_with(object_path, 'ads2/'))"""
LATEST_PER_PREFIX = r"""
  SELECT object_path FROM (
    SELECT f.object_path, row_number() OVER (PARTITION BY p.prefix ORDER BY f.updated_at DESC, f.object_path DESC) AS rn
    FROM (SELECT unnest(['ads1/', 'ads2/']) AS prefix) p JOIN landing_files f ON starts_with(f.object_path, p.prefix))
  WHERE rn = 1"""


def iso(c: str) -> str:
    """ISO date or date-time text to a UTC TIMESTAMP; anything else NULL."""
    return (
        f"CASE WHEN regexp_matches({c}, '{ISO_RE}') "
        f"THEN TRY_CAST(regexp_replace(CASE WHEN length({c}) = 10 THEN {c} || 'T00:00:00+00:00' "
        rf"WHEN regexp_matches({c}, '([+-]\d{{2}}:?\d{{2}}|Z)$') THEN {c} ELSE {c} || '+00:00' END, "
        rf"'([+-]\d{{2}})(\d{{2}})$', '\1:\2') AS TIMESTAMPTZ)::TIMESTAMP END"
    )


def parsed_lines(where: str = "TRUE") -> str:
    """CTEs `l` (non-blank lines with `is_obj`) and `p` (the 96 fields as text)."""
    cols = ",\n         ".join(f"CASE WHEN is_obj THEN json_extract_string(line, '$.{f}') END AS {f}" for f in INSIGHT_FIELDS)
    return f"""l AS (
  SELECT object_path, line_no, line, coalesce({IS_OBJ}, false) AS is_obj
  FROM landing_lines WHERE {NOT_BLANK} AND ({where})),
p AS (
  SELECT object_path, line_no, line,
         {cols}
  FROM l)"""


def typed(src: str = "p", stamp: str = AS_OF) -> str:
    """Select list of fact columns from `src`, the four time fields parsed, plus the stamp."""
    out = [iso(f) + f" AS {f}" if f in TIME_FIELDS else f for f in INSIGHT_FIELDS]
    return ", ".join(out) + f", {stamp} AS {STAMP_COLUMN}"


def keys_set(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return " AND ".join(f"{a}{k} IS NOT NULL" for k in FACT_KEY)


def fields_map(columns, lead) -> str:
    rest = [c for c in columns if c not in lead]
    keys = ", ".join(f"'{c}'" for c in rest)
    vals = ", ".join(f"CAST({c} AS VARCHAR)" for c in rest)
    return f"MAP([{keys}], [{vals}])"


def present_fact(src: str, with_month: bool = False) -> str:
    lead = list(FACT_LEAD) + (["date_month"] if with_month else [])
    sel = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" if c in TIME_FIELDS or c == STAMP_COLUMN else c for c in FACT_LEAD)
    month = ", date_trunc('month', CAST(date_start AS TIMESTAMP))::DATE AS date_month" if with_month else ""
    return f"SELECT {sel}{month}, {fields_map(FACT_COLUMNS, lead)} AS fields FROM {src}"


def present_scan(src: str, lead_before=("object_path", "line_no")) -> str:
    lead = list(lead_before) + list(INSIGHT_LEAD)
    return f"SELECT {', '.join(lead)}, {fields_map(INSIGHT_FIELDS, lead)} AS fields FROM {src}"


def batch(objects: str | None, by_object: bool, reject_null_keys: bool = True) -> str:
    """CTE chain ending in `b`: one parsed, typed, stamped row per key."""
    where = f"object_path IN ({objects})" if objects else "TRUE"
    order = (
        "f.updated_at DESC, k.object_path DESC, k.updated_time DESC NULLS LAST, k.line DESC, k.line_no ASC"
        if by_object else "k.updated_time DESC NULLS LAST, k.line DESC, k.object_path DESC, k.line_no ASC"
    )
    keep = f"WHERE {keys_set('k')}" if reject_null_keys else ""
    cols = ", ".join(f"r.{c}" for c in FACT_COLUMNS)
    return f"""{parsed_lines(where)},
k AS (SELECT object_path, line_no, line, {typed()} FROM p),
r AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.campaign_id, k.date_start, k.date_stop ORDER BY {order}) AS rn
  FROM k LEFT JOIN landing_files f ON f.object_path = k.object_path {keep}),
b AS (SELECT {cols} FROM r WHERE rn = 1)"""


def target_typed(src: str = "campaign_metrics") -> str:
    cols = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" if c in TIME_FIELDS or c == STAMP_COLUMN else c for c in FACT_COLUMNS)
    return f"SELECT {cols} FROM {src}"


def merge(batch_src: str = "b", preserve=(STAMP_COLUMN,), batch_columns=FACT_COLUMNS) -> str:
    """CTE `m`: the target after upserting `batch_src` on the fact key (NULL keys never match)."""
    keep = set(FACT_KEY) | set(preserve)
    have = set(batch_columns)
    cols = []
    for c in FACT_COLUMNS:
        sv = f"s.{c}" if c in have else "NULL"
        if c in keep or c not in have:
            cols.append(f"CASE WHEN t.t__p THEN t.{c} ELSE {sv} END AS {c}")
        else:
            cols.append(f"CASE WHEN s.s__p THEN {sv} ELSE t.{c} END AS {c}")
    on = " AND ".join(f"t.{k} = s.{k}" for k in FACT_KEY)
    null_batch = ", ".join(c if c in have else f"NULL AS {c}" for c in FACT_COLUMNS)
    return f"""tg AS ({target_typed()}),
m AS (
  SELECT {', '.join(cols)}
  FROM (SELECT *, true AS t__p FROM tg WHERE {keys_set()}) t
  FULL JOIN (SELECT *, true AS s__p FROM {batch_src} WHERE {keys_set()}) s ON {on}
  UNION ALL SELECT * FROM tg WHERE NOT ({keys_set()})
  UNION ALL SELECT {null_batch} FROM {batch_src} WHERE NOT ({keys_set()}))"""


def redact(expr: str) -> str:
    return rf"""regexp_replace({expr}, '(access_token=)[^&"\s]+', '\1REDACTED', 'g')"""


def cursor(alias: str = "") -> str:
    a = f"{alias}." if alias else ""
    return (
        f"CASE WHEN json_valid({a}body) THEN CASE WHEN {a}request_path = 'me?fields=adaccounts' "
        f"THEN json_extract_string({a}body, '$.adaccounts.paging.next') "
        f"ELSE json_extract_string({a}body, '$.paging.next') END END"
    )


OK_CHAINS = "SELECT request_id FROM api_pages GROUP BY request_id HAVING bool_and(status = 200)"

QUALIFIED = """SELECT DISTINCT run_id, system_user_id FROM api_pages
  WHERE request_path = 'me' AND status = 200 AND json_valid(body)
    AND coalesce(json_extract_string(body, '$.id'), '') <> ''"""

ACCOUNTS = f"""SELECT DISTINCT a.run_id, a.system_user_id, a.account_id FROM (
    SELECT run_id, system_user_id,
           unnest(CASE WHEN json_extract(body, '$.adaccounts.data') IS NOT NULL
                       THEN json_extract_string(body, '$.adaccounts.data[*].id')
                       ELSE json_extract_string(body, '$.data[*].id') END) AS account_id
    FROM api_pages WHERE request_path = 'me?fields=adaccounts' AND request_id IN ({OK_CHAINS})) a
  JOIN ({QUALIFIED}) q ON q.run_id = a.run_id AND q.system_user_id = a.system_user_id
  WHERE a.account_id IS NOT NULL"""

CAMPAIGN_ELEMENTS = f"""SELECT c.run_id, c.system_user_id, c.account_id, c.page_index, c.e FROM (
    SELECT run_id, system_user_id, regexp_extract(request_path, '^([^/]+)/campaigns$', 1) AS account_id, page_index,
           unnest(json_extract(body, '$.data[*]')) AS e
    FROM api_pages WHERE regexp_matches(request_path, '^act_[^/]+/campaigns$') AND request_id IN ({OK_CHAINS})) c
  JOIN ({ACCOUNTS}) d ON d.run_id = c.run_id AND d.system_user_id = c.system_user_id AND d.account_id = c.account_id"""

SHEET_IDS = """SELECT DISTINCT trim(cells[1]) AS system_user_id FROM source_sheet
  WHERE sheet_row > (SELECT min(sheet_row) FROM source_sheet)"""

CONFIGURED = """SELECT DISTINCT trim(cells[1]) AS system_user_id FROM source_sheet
  WHERE sheet_row > (SELECT min(sheet_row) FROM source_sheet) AND trim(cells[1]) <> '' AND cells[2] <> ''"""


def insight_record_cols(src: str = "r") -> str:
    return ", ".join(f"json_extract_string({src}, '$.{f}') AS {f}" for f in INSIGHT_FIELDS)


def run_instant_sql(path: str = "object_path") -> str:
    """Instant of the run that wrote an object, from its path (ads2 folder, or ads1 date plus HHMM at +07:00)."""
    return (
        rf"CASE WHEN regexp_matches({path}, '^ads2/[^/]+/[^/]+\.jsonl$') "
        rf"THEN TRY_CAST(regexp_extract({path}, '^ads2/([^/]+)/', 1) AS TIMESTAMPTZ) "
        rf"WHEN regexp_matches({path}, '^ads1/\d{{4}}-\d{{2}}-\d{{2}}/[^/]+-\d{{4}}\.jsonl$') "
        rf"THEN TRY_CAST(regexp_extract({path}, '^ads1/(\d{{4}}-\d{{2}}-\d{{2}})/', 1) || ' ' "
        rf"|| regexp_extract({path}, '-(\d{{2}})\d{{2}}\.jsonl$', 1) || ':' "
        rf"|| regexp_extract({path}, '-\d{{2}}(\d{{2}})\.jsonl$', 1) || ':00+07:00' AS TIMESTAMPTZ) END"
    )


def normalized_entities(known, overrides: dict, src: str = "campaign_payloads", keep=("payload_id",)) -> str:
    """Entity payloads over `known` plus an extras map, overrides applied (values are JSON text or NULL)."""
    def lit(v):
        return "NULL" if v is None else "'" + str(v).replace("'", "''") + "'"

    cols = []
    for f in known:
        if f in overrides:
            cols.append(f"{lit(overrides[f])}::VARCHAR AS {f}")
        else:
            cols.append(f"CASE WHEN ok THEN json_extract_string(payload, '$.\"{f}\"') END AS {f}")
    excluded = "[" + ", ".join(f"'{k}'" for k in list(known) + [k for k in overrides if k not in known]) + "]"
    payload_extras = (
        f"CASE WHEN ok THEN list_transform(list_filter(json_keys(payload), lambda k: NOT list_contains({excluded}, k)), "
        f"lambda k: struct_pack(key := k, value := json_extract_string(payload, '$.\"' || k || '\"'))) ELSE [] END"
    )
    over = [k for k in overrides if k not in known]
    over_list = "[" + ", ".join(f"struct_pack(key := '{k}', value := {lit(overrides[k])}::VARCHAR)" for k in over) + "]"
    extras = f"map_from_entries(list_concat({payload_extras}, {over_list}))" if over else f"map_from_entries({payload_extras})"
    return (
        f"SELECT {', '.join(keep)}, {', '.join(cols)}, {extras} AS extras "
        f"FROM (SELECT *, coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false) AS ok FROM {src})"
    )
