"""Service reports, stored summaries and weekly patterns against DuckDB and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logroll.plans import patterns, services, summaries
from logroll.plans.logs import VALID_MESSAGES_SQL
from tests.compare import assert_same, duck_rows, spark_rows

CASES = {
    "endpoint_baseline_comparison": (services.endpoint_baseline_comparison, services.ENDPOINT_BASELINE_COMPARISON_SQL),
    "service_totals_by_level": (services.service_totals_by_level, services.SERVICE_TOTALS_BY_LEVEL_SQL),
    "error_incidents": (services.error_incidents, services.ERROR_INCIDENTS_SQL),
    "endpoint_churn": (summaries.endpoint_churn, summaries.ENDPOINT_CHURN_SQL),
    "endpoint_weekly_pattern": (patterns.endpoint_weekly_pattern, patterns.ENDPOINT_WEEKLY_PATTERN_SQL),
    "traffic_pattern_alerts": (patterns.traffic_pattern_alerts, patterns.TRAFFIC_PATTERN_ALERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, odd, name):
    job, sql = CASES[name]
    assert assert_same(job(spark, sf001), sql, sf001) > 0
    assert_same(job(spark, odd), sql, odd)


def test_percentiles_from_minute_summaries(spark, sf001):
    exact = defaultdict(list)
    sql = "SELECT {period}, date_trunc({period}, rowtime), serverAppId, serverInterface, serverMethod, processTime FROM valid WHERE processTime IS NOT NULL"
    for period in ("'hour'", "'day'"):
        for *key, value in duck_rows(VALID_MESSAGES_SQL + sql.format(period=period), sf001)[1]:
            exact[tuple(key)].append(value)
    found = spark_rows(summaries.latency_percentiles_by_period(spark, sf001))
    assert len(found) == len(exact) and max(map(len, exact.values())) > summaries.QUANTILE_SIZE / 10
    for *key, timed, p50, p95, p99 in found:
        values = exact[tuple(key)]
        assert timed == len(values)
        for q, v in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * timed and sum(x < v for x in values) <= (q + 0.01) * timed


def test_merged_summaries_of_many_values_stay_within_one_percent(spark, tmp_path):
    start = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")
    rows = spark.range(200_000).select(
        F.timestamp_seconds(F.unix_seconds(start) + F.col("id") % 86_400).alias("rowtime"), F.pmod(F.xxhash64("id"), F.lit(10**6)).alias("processTime"),
        *(F.lit(None).cast("string").alias(c) for c in ("serverAppId", "serverInterface", "serverMethod")))
    summaries.write_latency_summaries(rows, f"{tmp_path}/latency")
    day = summaries.latency_percentiles(spark.read.parquet(f"{tmp_path}/latency"), "day").collect()
    assert len(day) == 1 and day[0].timed == 200_000
    for name, q in summaries.PERCENTILES.items():
        assert abs(rows.where(F.col("processTime") <= day[0][name]).count() / 200_000 - q) <= 0.01


def test_incidents_end_after_a_gap(spark, tmp_path):
    """Errors exactly one gap apart belong together; a microsecond more parts them."""
    at = [0, 60_000_000, 120_000_001, 120_000_001 + 59_999_999, 400_000_000]
    rows = [("a", "i", "m", t, 500) for t in at] + [("a", "i", "n", 30_000_000, 200), (None, None, None, 5, 3)]
    messages = spark.createDataFrame(rows, "serverAppId string, serverInterface string, serverMethod string, us long, status int")
    found = services.error_incidents(spark, "", messages=messages.withColumn("rowtime", F.timestamp_micros("us"))).orderBy("serverAppId", "first_error")
    assert [(r.serverAppId, r.errors, r.endpoints, r.messages) for r in found.collect()] == [(None, 1, 1, 1), ("a", 2, 1, 3), ("a", 2, 1, 2), ("a", 1, 1, 1)]
