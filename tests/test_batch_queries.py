"""Metric, archive, scoring, count and profile jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from logroll.plans import archive, counts, metrics, profiles, scores
from tests.compare import assert_same

CASES = {
    "rollup_merge": (metrics.rollup_merge, metrics.ROLLUP_MERGE_SQL, ()),
    "hourly_rollup": (metrics.hourly_rollup, metrics.HOURLY_ROLLUP_SQL, ()),
    "collector_emit_lag": (metrics.collector_emit_lag, metrics.COLLECTOR_EMIT_LAG_SQL, ()),
    "rollup_archive": (archive.rollup_archive, archive.ROLLUP_ARCHIVE_SQL, ()),
    "app_daily_totals": (archive.app_daily_totals, archive.APP_DAILY_TOTALS_SQL, ()),
    "error_minutes_zscore": (archive.error_minutes_zscore, archive.ERROR_MINUTES_ZSCORE_SQL, ()),
    "score_parse": (scores.score_parse, scores.SCORE_PARSE_SQL, ()),
    "score_rejects": (scores.score_rejects, scores.SCORE_REJECTS_SQL, ("reason",)),
    "player_season_counts": (scores.player_season_counts, scores.PLAYER_SEASON_COUNTS_SQL, ()),
    "player_career_averages": (scores.player_career_averages, scores.PLAYER_CAREER_AVERAGES_SQL, ()),
    "leaderboard": (scores.leaderboard, scores.LEADERBOARD_SQL, ()),
    "score_file_summary": (scores.score_file_summary, scores.SCORE_FILE_SUMMARY_SQL, ()),
    "table_row_count": (counts.table_row_count, counts.TABLE_ROW_COUNT_SQL, ()),
    "catalog_row_counts": (counts.catalog_row_counts, counts.CATALOG_ROW_COUNTS_SQL, ()),
    "requested_table_counts": (counts.requested_table_counts, counts.REQUESTED_TABLE_COUNTS_SQL, ()),
    "count_request_rejects": (counts.count_request_rejects, counts.COUNT_REQUEST_REJECTS_SQL, ()),
    "api_decode": (profiles.api_decode, profiles.API_DECODE_SQL, ()),
    "api_decode_rejects": (profiles.api_decode_rejects, profiles.API_DECODE_REJECTS_SQL, ("error",)),
    "api_decode_collections": (profiles.api_decode_collections, profiles.API_DECODE_COLLECTIONS_SQL, ()),
    "api_fetch_outcomes": (profiles.api_fetch_outcomes, profiles.API_FETCH_OUTCOMES_SQL, ()),
    "user_profile_upsert": (profiles.user_profile_upsert, profiles.USER_PROFILE_UPSERT_SQL, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql, ignore = CASES[name]
    assert assert_same(job(spark, sf001), sql, sf001, ignore=ignore) > 0


@pytest.mark.parametrize("name", ["rollup_merge", "score_parse", "score_rejects", "player_career_averages", "api_decode", "count_request_rejects"])
def test_odd_rows_match_duckdb(spark, odd, name):
    job, sql, ignore = CASES[name]
    assert_same(job(spark, odd), sql, odd, ignore=ignore)
