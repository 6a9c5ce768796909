"""Log-topic jobs against their DuckDB statements on the generated tables."""

from __future__ import annotations

import pytest

from logroll.plans import logs
from tests.compare import assert_same

CASES = {
    "log_decode": (logs.log_decode, logs.LOG_DECODE_SQL, ()),
    "log_rejects": (logs.log_rejects, logs.LOG_REJECTS_SQL, ("reason",)),
    "message_dedupe": (logs.message_dedupe, logs.MESSAGE_DEDUPE_SQL, ()),
    "offset_gaps": (logs.offset_gaps, logs.OFFSET_GAPS_SQL, ()),
    "rollup_backfill": (logs.rollup_backfill_frame, logs.ROLLUP_BACKFILL_SQL, ()),
    "rollup_sql": (logs.rollup_sql, logs.ROLLUP_BACKFILL_SQL, ()),
    "time_keys": (logs.time_keys, logs.TIME_KEYS_SQL, ()),
    "window_counts": (logs.window_counts, logs.WINDOW_COUNTS_SQL, ()),
    "status_class_counts": (logs.status_class_counts, logs.STATUS_CLASS_COUNTS_SQL, ()),
    "status_count_by_name": (logs.status_count_by_name, logs.STATUS_COUNT_BY_NAME_SQL, ()),
    "status_histogram": (logs.status_histogram, logs.STATUS_HISTOGRAM_SQL, ()),
    "endpoint_inventory": (logs.endpoint_inventory, logs.ENDPOINT_INVENTORY_SQL, ()),
    "top_error_endpoints": (logs.top_error_endpoints, logs.TOP_ERROR_ENDPOINTS_SQL, ()),
    "top_slow_endpoints": (logs.top_slow_endpoints, logs.TOP_SLOW_ENDPOINTS_SQL, ()),
    "largest_responses": (logs.largest_responses, logs.LARGEST_RESPONSES_SQL, ()),
    "log_field_null_audit": (logs.log_field_null_audit, logs.LOG_FIELD_NULL_AUDIT_SQL, ()),
    "client_server_mismatch": (logs.client_server_mismatch, logs.CLIENT_SERVER_MISMATCH_SQL, ()),
    "clock_skew_summary": (logs.clock_skew_summary, logs.CLOCK_SKEW_SUMMARY_SQL, ()),
    "traffic_gaps": (logs.traffic_gaps, logs.TRAFFIC_GAPS_SQL, ()),
    "daily_counts_by_zone": (logs.daily_counts_by_zone, logs.DAILY_COUNTS_BY_ZONE_SQL, ()),
    "late_messages": (logs.late_messages, logs.LATE_MESSAGES_SQL, ()),
    "late_rows_per_window": (logs.late_rows_per_window, logs.LATE_ROWS_PER_WINDOW_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql, ignore = CASES[name]
    assert assert_same(job(spark, sf001), sql, sf001, ignore=ignore) > 0


@pytest.mark.parametrize("name", ["log_decode", "log_rejects", "rollup_backfill", "late_messages", "traffic_gaps"])
def test_odd_rows_match_duckdb(spark, odd, name):
    job, sql, ignore = CASES[name]
    assert_same(job(spark, odd), sql, odd, ignore=ignore)
