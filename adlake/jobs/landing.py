"""Jobs over the landing bucket: listing, raw text, parsing, keyed dedup and line checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from adlake.functions import localtime as lt
from adlake.jobs.common import REPORT_AS_OF, new_run, tables
from adlake.jobs import sqlparts as _q
from adlake.operators import quality, shape
from adlake.operators.dedup import keep_greatest
from adlake.operators.shape import as_fields, as_instant, parse_timestamps, stamp_extraction_time
from adlake.plans.load import by_object_order, key_rows
from adlake.schemas import FACT_KEY, INSIGHT_LEAD
from adlake.session import ZONE
from adlake.sinks.archive import write_archive
from adlake.sources import landing

SCAN_LEAD = ("object_path", "line_no", *INSIGHT_LEAD)


def jsonl_schema_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landed line parsed against the 96-string insight schema."""
    (lines,) = tables(spark, folder, "landing_lines")
    return as_fields(landing.scan_insight_lines(lines), SCAN_LEAD)


def parse_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with their four time columns typed as instants (NULL on bad text)."""
    (lines,) = tables(spark, folder, "landing_lines")
    rows = parse_timestamps(landing.scan_insight_lines(lines))
    return rows.select("object_path", "line_no", "campaign_id", "created_time", "date_start", "date_stop", "updated_time")


def stamp_extraction_time_job(spark: SparkSession, folder: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Landed rows stamped with one extraction instant."""
    (lines,) = tables(spark, folder, "landing_lines")
    rows = stamp_extraction_time(landing.scan_insight_lines(lines), as_of)
    return rows.select("object_path", "line_no", "extraction_timestamp")


def raw_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing object's text, stripped and split on LF, one row per piece."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    return landing.raw_text_pieces(listing, lines)


def latest_file_per_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently updated object under `ads1/` and under `ads2/`."""
    (listing,) = tables(spark, folder, "landing_files")
    return landing.latest_per_prefix(listing)


def newest_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every object of the newest `ads2/` run."""
    (listing,) = tables(spark, folder, "landing_files")
    return landing.newest_run(listing)


def landing_path_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix, run instant, source id and emptiness of every landing object."""
    (listing,) = tables(spark, folder, "landing_files")
    return landing.path_partitions(listing)


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows of the newest object under each prefix, concatenated with duplicates kept."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    chosen = landing.latest_per_prefix(listing)
    parts = [
        landing.scan_insight_lines(landing.lines_of(lines, chosen.filter(F.col("prefix") == p)))
        for p in landing.PREFIXES
    ]
    return as_fields(landing.union_batches(parts), SCAN_LEAD)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving line per fact key over all landed lines (NULL keys group together)."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    k = key_rows(lines).join(listing.select("object_path", "updated_at"), "object_path", "left")
    best = keep_greatest(k, FACT_KEY, by_object_order(), carry=["object_path", "line_no"])
    return best.select(*FACT_KEY, "object_path", "line_no")


def null_key_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with a NULL key column, written to their own rejects table."""
    (lines,) = tables(spark, folder, "landing_lines")
    out = f"{new_run(spark, 'null_key_rejects')}/rejects"
    quality.null_key_rejects(key_rows(lines)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys carried by several landed rows, with versions, objects and sources."""
    (lines,) = tables(spark, folder, "landing_lines")
    return quality.duplicate_keys(key_rows(lines))


def landing_field_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing object: blank, malformed, unknown-key, incomplete and marker line counts."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    return quality.field_conformance(listing, lines)


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that are not one JSON object, written to a quarantine table."""
    (lines,) = tables(spark, folder, "landing_lines")
    out = f"{new_run(spark, 'quarantine')}/quarantine"
    quality.malformed_lines(lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Target types of the coerced columns.
COERCED_TYPES = {
    "campaign_id": T.StringType(),
    "impressions": T.LongType(),
    "reach": T.LongType(),
    "clicks": T.LongType(),
    "spend": T.DecimalType(38, 9),
    "ctr": T.DecimalType(38, 9),
    "cpm": T.DecimalType(38, 9),
    "frequency": T.DecimalType(38, 9),
    "date_start": T.TimestampType(),
    "updated_time": T.TimestampType(),
    "account_name": T.StringType(),
    "objective": T.StringType(),
}


def coerce_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Landed strings cast to numeric, decimal and instant types; bad text and `nan` become NULL."""
    (lines,) = tables(spark, folder, "landing_lines")
    return shape.coerce_to_schema(landing.scan_insight_lines(lines), COERCED_TYPES, keep=("object_path", "line_no"))


def landing_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The landing rewritten as a checked archive in few files: each distinct line with its copies and when it was seen."""
    listing, lines = tables(spark, folder, "landing_files", "landing_lines")
    archive = write_archive(listing, lines, f"{new_run(spark, 'landing_compaction')}/archive")
    return archive.select("line", "copies", "first_object", "first_seen", "last_seen")


def localize_timestamps(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """Object update instants as local wall time, typed and as ISO and SQL text."""
    (listing,) = tables(spark, folder, "landing_files")
    loc = lt.local("updated_at", zone)
    return listing.select(
        "object_path", loc.alias("updated_local"),
        F.date_format(loc, lt.ISO6).alias("updated_iso6"), F.date_format(loc, lt.SQL).alias("updated_sql"),
    )


def hour_partition_key(spark: SparkSession, folder: str, zone: str = ZONE) -> DataFrame:
    """The local `yyyy/MM/dd/HH` key of each object's update time."""
    (listing,) = tables(spark, folder, "landing_files")
    return listing.select("object_path", F.date_format(lt.local("updated_at", zone), lt.HOUR_KEY).alias("hour_key"))


def off_hours_flag(spark: SparkSession, folder: str, zone: str = ZONE, from_hour: int = 7, to_hour: int = 22) -> DataFrame:
    """Objects written outside local working hours (08:00 to 21:59)."""
    (listing,) = tables(spark, folder, "landing_files")
    h = F.hour(lt.local("updated_at", zone))
    return listing.select("object_path", h.alias("local_hour"), lt.off_hours(h, from_hour, to_hour).alias("off_hours"))


# Run time stamped by the audit columns job (a quarter second past the as-of instant).
AUDIT_AS_OF = "2026-12-01T00:00:00.250000Z"


def audit_time_columns(spark: SparkSession, folder: str, as_of=AUDIT_AS_OF, zone: str = ZONE) -> DataFrame:
    """Each object stamped with the run time as epoch ms, UTC, local, Z text, SQL text and local date."""
    (listing,) = tables(spark, folder, "landing_files")
    ts = as_instant(as_of)
    loc = lt.local(ts, zone)
    return listing.select(
        "object_path",
        lt.epoch_ms(ts).alias("run_epoch_ms"),
        ts.alias("run_utc"),
        loc.alias("run_local"),
        F.date_format(lt.utc_wall(ts), lt.ZULU).alias("run_z"),
        F.date_format(loc, lt.SQL).alias("run_sql"),
        F.to_date(loc).alias("run_local_date"),
    )


# Reference SQL (DuckDB dialect, session TimeZone UTC) over the tables registered as views.

LATEST_FILE_PER_PREFIX_SQL = r"""
WITH p AS (SELECT unnest(['ads1/', 'ads2/']) AS prefix),
m AS (
  SELECT p.prefix, f.object_path, f.updated_at, f.size_bytes,
         row_number() OVER (PARTITION BY p.prefix ORDER BY f.updated_at DESC, f.object_path DESC) AS rn
  FROM p JOIN landing_files f ON starts_with(f.object_path, p.prefix))
SELECT prefix, object_path, updated_at::TIMESTAMP AS updated_at, size_bytes FROM m WHERE rn = 1
"""

NEWEST_RUN_FILES_SQL = r"""
WITH r AS (
  SELECT object_path, size_bytes, updated_at,
         TRY_CAST(regexp_extract(object_path, '^ads2/([^/]+)/([^/]+)\.jsonl$', 1) AS TIMESTAMPTZ) AS run_instant,
         regexp_extract(object_path, '^ads2/([^/]+)/([^/]+)\.jsonl$', 2) AS system_user_id
  FROM landing_files WHERE starts_with(object_path, 'ads2/'))
SELECT object_path, run_instant::TIMESTAMP AS run_instant, system_user_id, size_bytes, updated_at::TIMESTAMP AS updated_at
FROM r WHERE run_instant = (SELECT max(run_instant) FROM r)
"""

LANDING_PATH_PARTITIONS_SQL = r"""
WITH f AS (
  SELECT object_path, size_bytes,
         regexp_matches(object_path, '^ads2/[^/]+/[^/]+\.jsonl$') AS is2,
         regexp_matches(object_path, '^ads1/\d{4}-\d{2}-\d{2}/[^/]+-\d{4}\.jsonl$') AS is1
  FROM landing_files),
g AS (
  SELECT *,
    CASE WHEN is2 THEN TRY_CAST(regexp_extract(object_path, '^ads2/([^/]+)/', 1) AS TIMESTAMPTZ)
         WHEN is1 THEN TRY_CAST(regexp_extract(object_path, '^ads1/(\d{4}-\d{2}-\d{2})/', 1) || ' '
                                || regexp_extract(object_path, '-(\d{2})\d{2}\.jsonl$', 1) || ':'
                                || regexp_extract(object_path, '-\d{2}(\d{2})\.jsonl$', 1) || ':00+07:00' AS TIMESTAMPTZ)
    END AS run_instant
  FROM f)
SELECT object_path, split_part(object_path, '/', 1) || '/' AS prefix, run_instant::TIMESTAMP AS run_instant,
       CASE WHEN run_instant IS NULL THEN NULL
            WHEN is2 THEN regexp_extract(object_path, '/([^/]+)\.jsonl$', 1)
            ELSE regexp_extract(object_path, '/([^/]+)-\d{4}\.jsonl$', 1) END AS system_user_id,
       size_bytes = 0 AS is_empty
FROM g
"""

LOCALIZE_TIMESTAMPS_SQL = r"""
SELECT object_path, timezone('Asia/Ho_Chi_Minh', updated_at) AS updated_local,
       strftime(timezone('Asia/Ho_Chi_Minh', updated_at), '%Y-%m-%dT%H:%M:%S.%f') AS updated_iso6,
       strftime(timezone('Asia/Ho_Chi_Minh', updated_at), '%Y-%m-%d %H:%M:%S') AS updated_sql
FROM landing_files
"""

HOUR_PARTITION_KEY_SQL = r"""
SELECT object_path, strftime(timezone('Asia/Ho_Chi_Minh', updated_at), '%Y/%m/%d/%H') AS hour_key FROM landing_files
"""

OFF_HOURS_FLAG_SQL = r"""
SELECT object_path, hour(timezone('Asia/Ho_Chi_Minh', updated_at))::INT AS local_hour,
       NOT (hour(timezone('Asia/Ho_Chi_Minh', updated_at)) > 7 AND hour(timezone('Asia/Ho_Chi_Minh', updated_at)) < 22) AS off_hours
FROM landing_files
"""

# Landed lines with typed keys: a line counts as an object only when it is valid
# JSON shaped as one object; key text is parsed as ISO date or date-time.
_KEYED_LINES = r"""
WITH l AS (
  SELECT object_path, line_no, line,
         json_valid(line) AND regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$') AS is_obj
  FROM landing_lines WHERE NOT regexp_matches(line, '^\s*$')),
t AS (
  SELECT object_path, line_no, line, is_obj,
         CASE WHEN is_obj THEN json_extract_string(line, '$.campaign_id') END AS campaign_id,
         CASE WHEN is_obj THEN json_extract_string(line, '$.date_start') END AS ds,
         CASE WHEN is_obj THEN json_extract_string(line, '$.date_stop') END AS de,
         CASE WHEN is_obj THEN json_extract_string(line, '$.updated_time') END AS ut,
         CASE WHEN is_obj THEN json_extract_string(line, '$.created_time') END AS ct
  FROM l),
k AS (
  SELECT object_path, line_no, line, is_obj, campaign_id,
    @ds AS date_start, @de AS date_stop, @ut AS updated_time, @ct AS created_time
  FROM t)
"""


def _iso(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?([+-]\\d{{2}}:?\\d{{2}}|Z)?)?$') "
        f"THEN TRY_CAST(regexp_replace(CASE WHEN length({c}) = 10 THEN {c} || 'T00:00:00+00:00' "
        f"WHEN regexp_matches({c}, '([+-]\\d{{2}}:?\\d{{2}}|Z)$') THEN {c} ELSE {c} || '+00:00' END, "
        f"'([+-]\\d{{2}})(\\d{{2}})$', '\\1:\\2') AS TIMESTAMPTZ)::TIMESTAMP END"
    )


KEYED_LINES_SQL = (
    _KEYED_LINES.replace("@ds", _iso("ds")).replace("@de", _iso("de")).replace("@ut", _iso("ut")).replace("@ct", _iso("ct"))
)

PARSE_TIMESTAMPS_SQL = KEYED_LINES_SQL + r"""
SELECT object_path, line_no, campaign_id, created_time, date_start, date_stop, updated_time FROM k
"""

DEDUP_BY_KEY_SQL = KEYED_LINES_SQL + r"""
, o AS (
  SELECT k.*, row_number() OVER (
      PARTITION BY campaign_id, date_start, date_stop
      ORDER BY f.updated_at DESC, k.object_path DESC, updated_time DESC NULLS LAST, line DESC, line_no ASC) AS rn
  FROM k LEFT JOIN landing_files f USING (object_path))
SELECT campaign_id, date_start, date_stop, object_path, line_no FROM o WHERE rn = 1
"""

NULL_KEY_REJECTS_SQL = KEYED_LINES_SQL + r"""
SELECT object_path, line_no,
       list_filter([CASE WHEN campaign_id IS NULL THEN 'campaign_id' END,
                    CASE WHEN date_start IS NULL THEN 'date_start' END,
                    CASE WHEN date_stop IS NULL THEN 'date_stop' END], lambda x: x IS NOT NULL) AS null_columns,
       NOT is_obj AS malformed
FROM k WHERE campaign_id IS NULL OR date_start IS NULL OR date_stop IS NULL
"""

DUPLICATE_KEY_REPORT_SQL = KEYED_LINES_SQL + r"""
SELECT campaign_id, date_start, date_stop, count(*) AS n_rows, count(DISTINCT line) AS n_versions,
       count(DISTINCT object_path) AS n_objects,
       count(DISTINCT CASE WHEN regexp_matches(object_path, '^ads2/[^/]+/[^/]+\.jsonl$')
                           THEN regexp_extract(object_path, '/([^/]+)\.jsonl$', 1)
                           WHEN regexp_matches(object_path, '^ads1/\d{4}-\d{2}-\d{2}/[^/]+-\d{4}\.jsonl$')
                           THEN regexp_extract(object_path, '/([^/]+)-\d{4}\.jsonl$', 1) END) AS n_sources
FROM k WHERE campaign_id IS NOT NULL AND date_start IS NOT NULL AND date_stop IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

MALFORMED_LINE_QUARANTINE_SQL = r"""
SELECT object_path, line_no, line, strlen(line)::INT AS n_bytes FROM landing_lines
WHERE NOT regexp_matches(line, '^\s*$')
  AND NOT coalesce(json_valid(line) AND regexp_matches(line, '^\s*\{') AND regexp_matches(line, '\}\s*$'), false)
"""


JSONL_SCHEMA_SCAN_SQL = f"WITH {_q.parsed_lines()}\n{_q.present_scan('p')}"
UNION_BATCHES_SQL = f"WITH {_q.parsed_lines('object_path IN (' + _q.LATEST_PER_PREFIX + ')')}\n{_q.present_scan('p')}"
STAMP_EXTRACTION_TIME_SQL = f"WITH {_q.parsed_lines()}\nSELECT object_path, line_no, {_q.AS_OF} AS extraction_timestamp FROM p"

AUDIT_TIME_COLUMNS_SQL = r"""
SELECT object_path, epoch_ms(TIMESTAMPTZ '2026-12-01 00:00:00.25+00') AS run_epoch_ms,
       TIMESTAMP '2026-12-01 00:00:00.25' AS run_utc,
       timezone('Asia/Ho_Chi_Minh', TIMESTAMPTZ '2026-12-01 00:00:00.25+00') AS run_local,
       '2026-12-01T00:00:00Z' AS run_z, '2026-12-01 07:00:00' AS run_sql, DATE '2026-12-01' AS run_local_date
FROM landing_files
"""

RAW_TEXT_SCAN_SQL = r"""
WITH t AS (
  SELECT f.object_path,
         regexp_replace(regexp_replace(coalesce(string_agg(l.line || chr(10), '' ORDER BY l.line_no), ''),
                                       '^[ \t\r\n]+', ''), '[ \t\r\n]+$', '') AS text
  FROM landing_files f LEFT JOIN landing_lines l ON l.object_path = f.object_path GROUP BY f.object_path),
s AS (SELECT object_path, string_split(text, chr(10)) AS pieces FROM t)
SELECT object_path, unnest(range(1, len(pieces) + 1))::INT AS piece_no, unnest(pieces) AS text FROM s
"""

_KNOWN_LIST = "[" + ", ".join(f"'{f}'" for f in _q.INSIGHT_FIELDS) + "]"

LANDING_FIELD_CONFORMANCE_SQL = rf"""
WITH l AS (
  SELECT object_path, regexp_matches(line, '^\s*$') AS blank,
         NOT regexp_matches(line, '^\s*$') AND coalesce({_q.IS_OBJ}, false) AS obj, line
  FROM landing_lines),
c AS (
  SELECT object_path, count(*) AS line_count,
         sum(CASE WHEN blank THEN 1 ELSE 0 END) AS blank_lines,
         sum(CASE WHEN NOT blank AND NOT obj THEN 1 ELSE 0 END) AS malformed_lines,
         sum(CASE WHEN obj AND len(list_filter(json_keys(line), lambda k: NOT list_contains({_KNOWN_LIST}, k))) > 0
                  THEN 1 ELSE 0 END) AS unknown_key_lines,
         sum(CASE WHEN obj AND len(list_intersect(list_distinct(json_keys(line)), {_KNOWN_LIST})) < {len(_q.INSIGHT_FIELDS)}
                  THEN 1 ELSE 0 END) AS incomplete_lines,
         sum(CASE WHEN obj AND coalesce(json_extract_string(line, '$.data_status') = 'EMPTY', false) THEN 1 ELSE 0 END) AS marker_lines
  FROM l GROUP BY object_path)
SELECT f.object_path, coalesce(line_count, 0)::BIGINT AS line_count, coalesce(blank_lines, 0)::BIGINT AS blank_lines,
       coalesce(malformed_lines, 0)::BIGINT AS malformed_lines, coalesce(unknown_key_lines, 0)::BIGINT AS unknown_key_lines,
       coalesce(incomplete_lines, 0)::BIGINT AS incomplete_lines, coalesce(marker_lines, 0)::BIGINT AS marker_lines
FROM landing_files f LEFT JOIN c ON c.object_path = f.object_path
"""


def _coerce_sql(c: str, kind: str) -> str:
    if kind == "bigint":
        return rf"CASE WHEN regexp_matches({c}, '^[+-]?\d+$') THEN TRY_CAST({c} AS BIGINT) END"
    if kind == "decimal":
        return (rf"CASE WHEN regexp_matches({c}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN "
                rf"CASE WHEN regexp_matches({c}, '[eE]') THEN TRY_CAST(TRY_CAST({c} AS DOUBLE) AS DECIMAL(38,9)) "
                rf"ELSE TRY_CAST({c} AS DECIMAL(38,9)) END END")
    if kind == "timestamp":
        return _q.iso(c)
    return f"CASE WHEN {c} <> 'nan' THEN {c} END"


_COERCE_KINDS = {"campaign_id": "string", "impressions": "bigint", "reach": "bigint", "clicks": "bigint",
                 "spend": "decimal", "ctr": "decimal", "cpm": "decimal", "frequency": "decimal",
                 "date_start": "timestamp", "updated_time": "timestamp", "account_name": "string", "objective": "string"}

COERCE_TO_SCHEMA_SQL = (
    f"WITH {_q.parsed_lines()}\nSELECT object_path, line_no, "
    + ", ".join(f"{_coerce_sql(c, k)} AS {c}" for c, k in _COERCE_KINDS.items())
    + " FROM p"
)
