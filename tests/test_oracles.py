"""Jobs against their reference SQL on the sf0.01 tables and on the odd tables."""

import os

import pytest

from adlake.jobs import api, landing, runs, warehouse

from oracle import duck, rows_of_spark, rows_of_sql

CASES = {
    "latest_file_per_prefix": (landing.latest_file_per_prefix, landing.LATEST_FILE_PER_PREFIX_SQL),
    "newest_run_files": (landing.newest_run_files, landing.NEWEST_RUN_FILES_SQL),
    "landing_path_partitions": (landing.landing_path_partitions, landing.LANDING_PATH_PARTITIONS_SQL),
    "localize_timestamps": (landing.localize_timestamps, landing.LOCALIZE_TIMESTAMPS_SQL),
    "hour_partition_key": (landing.hour_partition_key, landing.HOUR_PARTITION_KEY_SQL),
    "off_hours_flag": (landing.off_hours_flag, landing.OFF_HOURS_FLAG_SQL),
    "parse_timestamps": (landing.parse_timestamps_job, landing.PARSE_TIMESTAMPS_SQL),
    "dedup_by_key": (landing.dedup_by_key, landing.DEDUP_BY_KEY_SQL),
    "null_key_rejects": (landing.null_key_rejects, landing.NULL_KEY_REJECTS_SQL),
    "duplicate_key_report": (landing.duplicate_key_report, landing.DUPLICATE_KEY_REPORT_SQL),
    "malformed_line_quarantine": (landing.malformed_line_quarantine, landing.MALFORMED_LINE_QUARANTINE_SQL),
    "run_conf_resolution": (runs.run_conf_resolution, runs.RUN_CONF_RESOLUTION_SQL),
    "day_bounds": (runs.day_bounds, runs.DAY_BOUNDS_SQL),
    "hour_bounds": (runs.hour_bounds, runs.HOUR_BOUNDS_SQL),
    "calendar_shift": (runs.calendar_shift, runs.CALENDAR_SHIFT_SQL),
    "lookback_window": (runs.lookback_window, runs.LOOKBACK_WINDOW_SQL),
    "rows_per_month_audit": (warehouse.rows_per_month_audit, warehouse.ROWS_PER_MONTH_AUDIT_SQL),
    "normalize_for_append": (warehouse.normalize_for_append, warehouse.NORMALIZE_FOR_APPEND_SQL),
    "month_bounds": (warehouse.month_bounds, warehouse.MONTH_BOUNDS_SQL),
    "source_config_scan": (api.source_config_scan, api.SOURCE_CONFIG_SCAN_SQL),
    "source_sheet_validation": (api.source_sheet_validation, api.SOURCE_SHEET_VALIDATION_SQL),
    "token_redaction": (api.token_redaction, api.TOKEN_REDACTION_SQL),
    "request_error_rows": (api.request_error_rows, api.REQUEST_ERROR_ROWS_SQL),
    "epoch_to_datetime": (api.epoch_to_datetime, api.EPOCH_TO_DATETIME_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    assert rows_of_spark(df) == rows_of_sql(duck(folder), sql, df.columns)


LOAD_CASES = {
    "jsonl_schema_scan": (landing.jsonl_schema_scan, landing.JSONL_SCHEMA_SCAN_SQL),
    "union_batches": (landing.union_batches, landing.UNION_BATCHES_SQL),
    "stamp_extraction_time": (landing.stamp_extraction_time_job, landing.STAMP_EXTRACTION_TIME_SQL),
    "staging_overwrite": (warehouse.staging_overwrite, warehouse.STAGING_OVERWRITE_SQL),
    "create_table_as_select": (warehouse.create_table_as_select, warehouse.CREATE_TABLE_AS_SELECT_SQL),
    "landing_to_warehouse": (warehouse.landing_to_warehouse, warehouse.LANDING_TO_WAREHOUSE_SQL),
    "latest_files_load": (warehouse.latest_files_load, warehouse.LATEST_FILES_LOAD_SQL),
    "merge_upsert": (warehouse.merge_upsert, warehouse.MERGE_UPSERT_SQL),
    "month_pruned_upsert": (warehouse.month_pruned_upsert, warehouse.MONTH_PRUNED_UPSERT_SQL),
    "merge_partial_columns": (warehouse.merge_partial_columns, warehouse.MERGE_PARTIAL_COLUMNS_SQL),
    "append_load": (warehouse.append_load, warehouse.APPEND_LOAD_SQL),
    "truncate_reload": (warehouse.truncate_reload, warehouse.TRUNCATE_RELOAD_SQL),
    "stale_update_report": (warehouse.stale_update_report, warehouse.STALE_UPDATE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_load_matches_reference_sql(spark, folder, name):
    job, sql = LOAD_CASES[name]
    df = job(spark, folder)
    assert rows_of_spark(df) == rows_of_sql(duck(folder), sql, df.columns)


MORE_CASES = {
    "paged_api_scan": (api.paged_api_scan, api.PAGED_API_SCAN_SQL),
    "account_discovery": (api.account_discovery, api.ACCOUNT_DISCOVERY_SQL),
    "campaign_fanout": (api.campaign_fanout, api.CAMPAIGN_FANOUT_SQL),
    "page_cursor_cutoff": (api.page_cursor_cutoff, api.PAGE_CURSOR_CUTOFF_SQL),
    "unwrap_page_envelope": (api.unwrap_page_envelope, api.UNWRAP_PAGE_ENVELOPE_SQL),
    "flatten_insights": (api.flatten_insights, api.FLATTEN_INSIGHTS_SQL),
    "extract_to_landing": (api.extract_to_landing, api.EXTRACT_TO_LANDING_SQL),
    "jsonl_landing_write": (api.jsonl_landing_write, api.JSONL_LANDING_WRITE_SQL),
    "empty_source_marker": (api.empty_source_marker, api.EMPTY_SOURCE_MARKER_SQL),
    "datetime_to_epoch": (api.datetime_to_epoch, api.DATETIME_TO_EPOCH_SQL),
    "parse_and_format_datetimes": (runs.parse_and_format_datetimes, runs.PARSE_AND_FORMAT_DATETIMES_SQL),
    "audit_time_columns": (landing.audit_time_columns, landing.AUDIT_TIME_COLUMNS_SQL),
    "raw_text_scan": (landing.raw_text_scan, landing.RAW_TEXT_SCAN_SQL),
    "landing_field_conformance": (landing.landing_field_conformance, landing.LANDING_FIELD_CONFORMANCE_SQL),
    "coerce_to_schema": (landing.coerce_to_schema, landing.COERCE_TO_SCHEMA_SQL),
}


@pytest.mark.parametrize("name", sorted(MORE_CASES))
def test_more_match_reference_sql(spark, folder, name):
    job, sql = MORE_CASES[name]
    df = job(spark, folder)
    assert rows_of_spark(df) == rows_of_sql(duck(folder), sql, df.columns)


LAST_CASES = {
    "align_to_schema": (warehouse.align_to_schema, warehouse.ALIGN_TO_SCHEMA_SQL),
    "month_partitioned_table": (warehouse.month_partitioned_table, warehouse.MONTH_PARTITIONED_TABLE_SQL),
    "load_audit_counts": (warehouse.load_audit_counts, warehouse.LOAD_AUDIT_COUNTS_SQL),
    "history_replay_load": (warehouse.history_replay_load, warehouse.HISTORY_REPLAY_LOAD_SQL),
    "campaign_dimension_upsert": (warehouse.campaign_dimension_upsert, warehouse.CAMPAIGN_DIMENSION_UPSERT_SQL),
    "table_profile": (warehouse.table_profile, warehouse.TABLE_PROFILE_SQL),
    "normalize_campaign": (api.normalize_campaign, api.NORMALIZE_CAMPAIGN_SQL),
}


@pytest.mark.parametrize("name", sorted(LAST_CASES))
def test_last_match_reference_sql(spark, folder, name):
    job, sql = LAST_CASES[name]
    df = job(spark, folder)
    assert rows_of_spark(df) == rows_of_sql(duck(folder), sql, df.columns)
